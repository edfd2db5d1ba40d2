"""The command-line jobs run end to end and write their outputs."""

from __future__ import annotations

import glob
import json
import os

from quarry.jobs import main
from quarry.streaming import common as C
from quarry.streaming.messages import DAILY_SENTIMENT_SCHEMA


def _text_lines(folder):
    out = []
    for p in sorted(glob.glob(f"{folder}/part-*")):
        if not p.endswith(".crc"):
            with open(p) as f:
                out.extend(f.read().splitlines())
    return out


def _last_json(capsys):
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_service_report_job(spark, small_dir, tmp_dir, capsys):
    assert main(["service-report", "--request-log", f"{small_dir}/request_log.parquet",
                 "--settings", f"{small_dir}/job_settings.parquet", "--output", f"{tmp_dir}/r"]) == 0
    lines = _text_lines(f"{tmp_dir}/r/report")
    assert lines == sorted(lines) and all(len(x.split("\t")) == 2 for x in lines)
    assert _last_json(capsys)["metrics"] == len(lines)
    assert os.path.isdir(f"{tmp_dir}/r/quarantine")


def test_exception_jobs(spark, small_dir, tmp_dir, capsys):
    assert main(["exception-records", "--server-log", f"{small_dir}/server_log.parquet",
                 "--settings", f"{small_dir}/job_settings.parquet", "--output", f"{tmp_dir}/x",
                 "--count-report", f"{tmp_dir}/counts"]) == 0
    n = _last_json(capsys)["records"]
    counts = _text_lines(f"{tmp_dir}/counts")
    assert counts[-1] == f"Total\t{n}"
    assert main(["exception-counts", "--records", f"{tmp_dir}/x/records", "--output", f"{tmp_dir}/c2"]) == 0
    assert _text_lines(f"{tmp_dir}/c2") == counts


def test_word_search_and_upsert_jobs(spark, small_dir, tmp_dir, capsys):
    assert main(["word-search", "--lines", f"{small_dir}/prose_lines.parquet", "--word", "ember",
                 "--output", f"{tmp_dir}/w"]) == 0
    out = _last_json(capsys)
    assert out["word"] == "ember" and out["occurrences"] == len(_text_lines(f"{tmp_dir}/w/matches"))
    assert main(["word-index", "--lines", f"{small_dir}/prose_lines.parquet", "--output", f"{tmp_dir}/index"]) == 0
    assert main(["word-lookup", "--index", f"{tmp_dir}/index", "--word", "ember"]) == 0
    found = capsys.readouterr().out.splitlines()[1:]
    assert sum(int(line.split()[1]) for line in found[:-1]) == out["occurrences"]
    args = ["service-log-upsert", "--request-log", f"{small_dir}/request_log.parquet", "--target", f"{tmp_dir}/t"]
    assert main(args) == 0 and _last_json(capsys)["inserted"] > 0
    assert main(args) == 0 and _last_json(capsys)["inserted"] == 0


def test_properties_file_settings(spark, small_dir, tmp_dir, capsys):
    # A made-up properties file for the test.
    with open(f"{tmp_dir}/job.properties", "w") as f:
        f.write("# word search\nsearch_word = ember\ntrack_keywords=lumaphone\nstream_lang=en\n")
    assert main(["word-search", "--lines", f"{small_dir}/prose_lines.parquet",
                 "--settings", f"{tmp_dir}/job.properties", "--output", f"{tmp_dir}/w"]) == 0
    assert _last_json(capsys)["word"] == "ember"
    assert main(["keyword-stream", "--messages", f"{small_dir}/message_stream.parquet",
                 "--settings", f"{tmp_dir}/job.properties", "--output", f"{tmp_dir}/k",
                 "--checkpoint", f"{tmp_dir}/kc", "--available-now"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/k").count() > 0


def test_daily_and_recover_only_report_jobs(spark, small_dir, tmp_dir, capsys):
    args = ["--request-log", f"{small_dir}/request_log.parquet", "--settings", f"{small_dir}/job_settings.parquet"]
    assert main(["daily-report", *args, "--output", f"{tmp_dir}/daily"]) == 0
    assert _last_json(capsys)["dates"] == len(glob.glob(f"{tmp_dir}/daily/event_date=*"))
    assert main(["recover-only-report", *args, "--output", f"{tmp_dir}/rdd"]) == 0
    lines = _text_lines(f"{tmp_dir}/rdd")
    assert lines == sorted(lines) and all(x.startswith("(SVC.RECOVER.") and x.endswith(")") for x in lines)


def test_exploratory_report_job_prints_sections(spark, small_dir, tmp_dir, capsys):
    assert main(["exploratory-report", "--request-log", f"{small_dir}/request_log.parquet",
                 "--settings", f"{small_dir}/job_settings.parquet", "--output", f"{tmp_dir}/x"]) == 0
    out = capsys.readouterr().out
    for section in ["totals", "generation", "family", "mac_total", "os_name", "os_version"]:
        assert f"== {section}" in out
    assert json.loads(out.strip().splitlines()[-1])["rows"] > 0


def test_jobs_read_raw_text_files(spark, small_dir, tmp_dir, capsys):
    from quarry.sources.tables import read_table

    lines = read_table(spark, small_dir, "request_log").orderBy("file_name", "line_no").select("value")
    lines.coalesce(1).write.text(f"{tmp_dir}/raw")
    common = ["--settings", f"{small_dir}/job_settings.parquet"]
    assert main(["service-report", "--request-log", f"{tmp_dir}/raw", "--input-format", "text", *common,
                 "--output", f"{tmp_dir}/from_text"]) == 0
    assert main(["service-report", "--request-log", f"{small_dir}/request_log.parquet", *common,
                 "--output", f"{tmp_dir}/from_table"]) == 0
    assert _text_lines(f"{tmp_dir}/from_text/report") == _text_lines(f"{tmp_dir}/from_table/report")


def test_vector_jobs_on_libsvm_text(spark, tmp_dir, capsys):
    # Made-up body measurements in LIBSVM form: height, weight, age.
    rows = ["0 1:150 2:60 3:25", "1 1:300 2:80 3:40", "# a comment", "0 1:160 2:55", "1 1:290 2:85 3:35"]
    with open(f"{tmp_dir}/people.libsvm", "w") as f:
        f.write("\n".join(rows) + "\n")
    assert main(["vector-stats", "--points", f"{tmp_dir}/people.libsvm", "--input-format", "text",
                 "--output", f"{tmp_dir}/v"]) == 0
    out = _last_json(capsys)
    assert (out["n_rows"], out["n_cols"]) == (4, 3)
    assert spark.read.parquet(f"{tmp_dir}/v/quarantine").count() == 1
    assert main(["logistic-training", "--points", f"{tmp_dir}/people.libsvm", "--input-format", "text",
                 "--model-output", f"{tmp_dir}/lr"]) == 0
    assert _last_json(capsys)["training_accuracy"] == 1.0


def test_stream_jobs_resume_from_their_checkpoints(spark, small_dir, tmp_dir, capsys):
    from quarry.sources.tables import read_table
    from quarry.streaming.service import METRIC_SCHEMA

    src = f"{tmp_dir}/src"
    lines = read_table(spark, small_dir, "request_log")
    files = [r["file_name"] for r in lines.select("file_name").distinct().collect()]
    half = set(files[: len(files) // 2])
    args = ["recover-totals-stream", "--source", src, "--settings", f"{small_dir}/job_settings.parquet",
            "--output", f"{tmp_dir}/out", "--checkpoint", f"{tmp_dir}/cp", "--available-now"]
    lines.where(lines.file_name.isin(half)).write.mode("append").parquet(src)
    assert main(args) == 0
    lines.where(~lines.file_name.isin(half)).write.mode("append").parquet(src)
    assert main(args) == 0
    got = {r["metric"]: r["value"] for r in C.read_latest_snapshot(spark, f"{tmp_dir}/out", METRIC_SCHEMA).collect()}
    from quarry.plans.servicelog import recover_kpi_totals

    assert got == {r["metric"]: r["value"] for r in recover_kpi_totals(spark, small_dir).collect()}
    assert main(["exception-counts-stream", "--source", f"{small_dir}/server_log.parquet",
                 "--settings", f"{small_dir}/job_settings.parquet", "--output", f"{tmp_dir}/ex",
                 "--checkpoint", f"{tmp_dir}/excp", "--available-now"]) == 0


def test_scoring_with_saved_models(spark, small_dir, tmp_dir, capsys):
    settings = ["--settings", f"{small_dir}/job_settings.parquet"]
    messages = f"{small_dir}/message_stream.parquet"
    assert main(["sentiment-training", "--labelled", f"{small_dir}/labelled_messages.parquet", *settings,
                 "--output", f"{tmp_dir}/s"]) == 0
    model = ["--model", f"{tmp_dir}/s/model"]
    assert main(["sentiment-scoring", "--messages", messages, *model, "--output", f"{tmp_dir}/all"]) == 0
    assert _last_json(capsys)["scored"] == spark.read.parquet(messages).select("msg_id").distinct().count()
    assert main(["sentiment-stream", "--source", messages, *settings, *model, "--output", f"{tmp_dir}/live",
                 "--checkpoint", f"{tmp_dir}/cp", "--available-now", "--max-files", "1"]) == 0
    live = spark.read.parquet(f"{tmp_dir}/live")
    assert live.count() > 0 and live.exceptAll(spark.read.parquet(f"{tmp_dir}/all")).count() == 0
    assert main(["daily-sentiment-stream", "--source", messages, *settings, *model, "--output", f"{tmp_dir}/days",
                 "--checkpoint", f"{tmp_dir}/dcp", "--available-now", "--max-files", "1"]) == 0
    days = C.read_latest_snapshot(spark, f"{tmp_dir}/days", DAILY_SENTIMENT_SCHEMA).groupBy().sum().first()
    assert tuple(days) == (live.count(), live.where("prediction = 1").count(), live.where("prediction = 0").count())

    points = ["--points", f"{small_dir}/libsvm_points.parquet"]
    assert main(["logistic-training", *points, "--model-output", f"{tmp_dir}/m"]) == 0
    capsys.readouterr()
    # Made-up vectors; the model knows three columns.
    with open(f"{tmp_dir}/new.txt", "w") as f:
        f.write("1:170 2:70 3:30\n1:170 2:70 3:30 9:5\n2:55\n1 1:170\n1:x\n\n")
    assert main(["vector-scoring", "--points", f"{tmp_dir}/new.txt", "--input-format", "text", "--model", f"{tmp_dir}/m",
                 "--output", f"{tmp_dir}/v"]) == 0
    scores = [r["probability"] for r in spark.read.parquet(f"{tmp_dir}/v").orderBy("line_no").collect()]
    assert len(scores) == 3 and scores[0] == scores[1]


def test_message_preview_job(spark, small_dir, tmp_dir, capsys):
    assert main(["message-preview", "--messages", f"{small_dir}/message_stream.parquet", "--settings",
                 f"{small_dir}/job_settings.parquet", "--checkpoint", f"{tmp_dir}/cp", "--available-now"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[0] == "-- batch 0" and len(lines) > 2
