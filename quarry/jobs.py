"""Batch and streaming entry points with input and output locations.

Usage: ``python -m quarry.jobs <job> --help``. Every job reads its inputs
with explicit schemas, takes its parameters from a settings table (parquet,
``setting, value``) or a properties file, and writes to the given locations.
"""

from __future__ import annotations

import argparse
import json
import sys

from quarry.session import build_session
from quarry.sources.settings import load_settings_from
from quarry.sources.tables import read_lines


def _service_report(spark, a) -> dict:
    from quarry.plans.servicelog import run_service_report

    report = run_service_report(spark, a.request_log, load_settings_from(spark, a.settings), a.output,
                                a.input_format)
    return {"metrics": report.count(), "report": f"{a.output}/report"}


def _daily_report(spark, a) -> dict:
    from quarry.operators.servicelog import parse_service_log
    from quarry.plans.servicelog import run_daily_report

    parsed = parse_service_log(read_lines(spark, a.request_log, a.input_format))
    daily = run_daily_report(parsed, load_settings_from(spark, a.settings), a.output)
    return {"dates": daily.select("event_date").distinct().count(), "output": a.output}


def _recover_only_report(spark, a) -> dict:
    from quarry.operators.kpis import rdd_style_report
    from quarry.operators.servicelog import parse_service_log
    from quarry.operators.sinks import write_metric_tuples

    s = load_settings_from(spark, a.settings)
    parsed = parse_service_log(read_lines(spark, a.request_log, a.input_format))
    write_metric_tuples(rdd_style_report(parsed, s.label_marker, s.error_code, s.metric_prefix), a.output)
    return {"report": a.output}


def _exploratory_report(spark, a) -> dict:
    from pyspark.sql import functions as F

    from quarry.operators.kpis import exploratory_report
    from quarry.operators.servicelog import parse_service_log

    s = load_settings_from(spark, a.settings)
    parsed = parse_service_log(read_lines(spark, a.request_log, a.input_format))
    report = exploratory_report(parsed, s.metric_prefix, s.error_code)
    report.write.mode("overwrite").parquet(a.output)
    written = spark.read.parquet(a.output)
    sections = ["totals", "generation", "family", "mac_total", "os_name", "os_version"]
    for section in sections:
        print(f"== {section}")
        for row in written.where(F.col("section") == section).orderBy("key").select("key", "value").toLocalIterator():
            print(row["key"], row["value"], sep="\t")
    return {"rows": written.count(), "output": a.output}


def _exception_records(spark, a) -> dict:
    from quarry.plans.exceptions import run_count_report, run_extraction

    categories = load_settings_from(spark, a.settings).categories
    if a.categories:
        categories = tuple(c.strip() for c in a.categories.split(",") if c.strip())
    records = run_extraction(spark, a.server_log, categories, a.output, a.input_format)
    out = {"records": records.count(), "records_file": f"{a.output}/records"}
    if a.count_report:
        run_count_report(spark, f"{a.output}/records", a.count_report)
        out["count_report"] = a.count_report
    return out


def _exception_counts(spark, a) -> dict:
    from quarry.plans.exceptions import run_count_report

    counts = run_count_report(spark, a.records, a.output)
    return {"names": counts.count() - 1, "report": a.output}


def _word_search(spark, a) -> dict:
    from quarry.plans.text import run_word_search

    word = a.word or load_settings_from(spark, a.settings).search_word
    row = run_word_search(spark, a.lines, word, a.output, a.input_format).first()
    return {"word": row["word"], "occurrences": row["occurrences"]}


def _word_index(spark, a) -> dict:
    from quarry.operators.text import write_word_index

    write_word_index(read_lines(spark, a.lines, a.input_format), a.output)
    return {"index": a.output}


def _word_lookup(spark, a) -> dict:
    """Print the files and lines that hold a word, from a written index."""
    from quarry.operators.text import look_up

    files = 0
    for row in look_up(spark.read.parquet(a.index), a.word).orderBy("file_name").toLocalIterator():
        print(row["file_name"], row["occurrences"], *row["lines"])
        files += 1
    return {"word": a.word, "files": files}


def _phrase_search(spark, a) -> dict:
    """Print where phrases, separated by commas, begin, from a written index."""
    from quarry.operators.text import find_phrases

    phrases, places = [p for p in a.phrases.split(",") if p.strip()], 0
    for row in find_phrases(spark.read.parquet(a.index), phrases).orderBy("phrase", "file_name", "line_no", "word_no").toLocalIterator():
        print(*row, sep="\t")
        places += 1
    return {"phrases": len(phrases), "places": places}


def _daily_users(spark, a) -> dict:
    """Add new request-log lines to the stored daily users."""
    from quarry.operators import kpis as K
    from quarry.operators.periods import add_daily_users
    from quarry.operators.servicelog import parse_service_log

    s = load_settings_from(spark, a.settings)
    parsed = parse_service_log(read_lines(spark, a.request_log, a.input_format))
    add_daily_users(K.recover_lines(parsed, s.label_marker, s.error_code), a.summaries)
    return {"summaries": a.summaries}


def _users_between(spark, a) -> dict:
    """Distinct users of one period, from the stored daily users."""
    from quarry.operators.periods import read_daily_users, users_between

    return users_between(read_daily_users(spark, a.summaries), a.first_day, a.last_day).first().asDict()


def _pseudonymise(spark, a) -> dict:
    """Write a copy of the request log without user ids. The secret comes from a file, so that no process list shows it."""
    from pathlib import Path

    from quarry.operators.pseudonyms import pseudonymised
    from quarry.operators.sinks import write_table

    secret = Path(a.secret_file).read_bytes().strip()
    write_table(pseudonymised(read_lines(spark, a.request_log, a.input_format), secret), a.output)
    return {"output": a.output}


def _sentiment_update(spark, a) -> dict:
    """Teach the model in a folder newly labelled messages; the same --name again replaces what it taught before."""
    from quarry.plans.sentiment import run_model_update
    from quarry.sources.tables import LABELLED_SCHEMA, read_labelled_csv

    labelled = read_labelled_csv(spark, a.labelled) if a.input_format == "csv" else spark.read.schema(LABELLED_SCHEMA).parquet(a.labelled)
    model = run_model_update(spark, labelled, load_settings_from(spark, a.settings).num_features, a.model, a.name)
    return {"classes": model.select("label").distinct().count(), "model": f"{a.model}/model"}


def _sentiment_training(spark, a) -> dict:
    from quarry.plans.sentiment import run_sentiment_training
    from quarry.sources.tables import LABELLED_SCHEMA, read_labelled_csv

    if a.input_format == "csv":
        labelled = read_labelled_csv(spark, a.labelled)
    else:
        labelled = spark.read.schema(LABELLED_SCHEMA).parquet(a.labelled)
    return run_sentiment_training(spark, labelled, load_settings_from(spark, a.settings), a.output)


def _sentiment_scoring(spark, a) -> dict:
    """Score messages (msg_id, text) with a saved model."""
    from quarry.plans.sentiment import score_messages
    from quarry.sources.tables import MESSAGE_SCHEMA

    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(a.messages)
    score_messages(spark, messages, a.model).write.mode("overwrite").parquet(a.output)
    return {"scored": spark.read.parquet(a.output).count(), "output": a.output}


def _vector_stats(spark, a) -> dict:
    from quarry.operators import sinks
    from quarry.operators import vectors as V

    lines = read_lines(spark, a.points, a.input_format)
    sinks.write_table(V.invalid_libsvm(lines), f"{a.output}/quarantine")
    sinks.write_table(V.parse_libsvm(lines), f"{a.output}/points")
    points = spark.read.parquet(f"{a.output}/points")
    sinks.write_table(V.column_stats(points), f"{a.output}/column_stats")
    shape = V.shape(points).first()
    return {"n_rows": shape["n_rows"], "n_cols": shape["n_cols"], "output": a.output}


def _logistic_training(spark, a) -> dict:
    from pyspark.sql import functions as F

    from quarry.operators import vectors as V

    points = V.parse_libsvm(read_lines(spark, a.points, a.input_format))
    frame = V.to_training_frame(points, V.width_of(points)).cache()
    model = V.fit_logistic(frame)
    model.write().overwrite().save(a.model_output)
    acc = V.logistic_scores(model, frame).agg(
        F.count("*").alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return {"n_train": acc["n"], "training_accuracy": acc["acc"], "model": a.model_output}


def _vector_scoring(spark, a) -> dict:
    """Score vectors, lines of index:value pairs without a label, with a saved logistic model."""
    from pyspark.ml.classification import LogisticRegressionModel

    from quarry.operators import vectors as V

    points = V.parse_unlabelled(read_lines(spark, a.points, a.input_format))
    V.score_points(LogisticRegressionModel.load(a.model), points).write.mode("overwrite").parquet(a.output)
    return {"scored": spark.read.parquet(a.output).count(), "output": a.output}


def _service_log_upsert(spark, a) -> dict:
    from quarry.operators.upsert import upsert_new_keys

    source = read_lines(spark, a.request_log, a.input_format)
    return {"inserted": upsert_new_keys(source, a.target, ["file_name", "line_no"])}


def _live_source(spark, path: str, table: str, max_files: int | None, input_format: str = "parquet"):
    """A stream of the files of ``path``, at most ``max_files`` a batch."""
    from quarry.sources.tables import SCHEMAS
    from quarry.streaming.common import read_text_stream, stream_source_path

    if input_format == "text":
        return read_text_stream(spark, path, max_files)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(spark, path))


def _message_preview(spark, a) -> dict:
    from quarry.streaming.messages import LIVE_TRIGGER, PREVIEW_SECONDS, run_preview

    s = load_settings_from(spark, a.settings)
    seconds = None if a.available_now else a.seconds or PREVIEW_SECONDS
    run_preview(_live_source(spark, a.messages, "message_stream", a.max_files), s.track_keywords, s.stream_lang,
                a.checkpoint, seconds=seconds, trigger={"availableNow": True} if a.available_now else LIVE_TRIGGER)
    return {"checkpoint": a.checkpoint}


def _keyword_stream(spark, a) -> dict:
    from quarry.streaming.messages import LIVE_TRIGGER, start_keyword_stream

    s = load_settings_from(spark, a.settings)
    messages = _live_source(spark, a.messages, "message_stream", a.max_files)
    trigger = {"availableNow": True} if a.available_now else LIVE_TRIGGER
    q = start_keyword_stream(messages, s.track_keywords, s.stream_lang, a.output, a.checkpoint, trigger)
    q.awaitTermination(a.seconds) if a.seconds else q.awaitTermination()
    if q.isActive:
        q.stop()
    return {"output": a.output, "checkpoint": a.checkpoint}


def _stream_job(starter, table: str):
    """A streaming job reading ``--source`` (a folder of parquet files) as ``table``."""
    def run(spark, a) -> dict:
        settings = load_settings_from(spark, a.settings) if a.settings else None
        source = _live_source(spark, a.source, table, a.max_files, getattr(a, "input_format", "parquet"))
        trigger = {"availableNow": True} if a.available_now else {"processingTime": a.trigger}
        q = starter(source, settings, a.output, a.checkpoint, trigger)
        q.awaitTermination(a.seconds) if a.seconds else q.awaitTermination()
        if q.isActive:
            q.stop()
        return {"output": a.output, "checkpoint": a.checkpoint}
    return run


def _recover_totals_starter(source, s, out, cp, trigger):
    from quarry.streaming.service import start_recover_totals_stream
    return start_recover_totals_stream(source, s, out, cp, trigger)


def _hourly_starter(source, s, out, cp, trigger):
    from quarry.streaming.service import start_hourly_recover_stream
    return start_hourly_recover_stream(source, s, out, cp, trigger)


def _exception_counts_starter(source, s, out, cp, trigger):
    from quarry.streaming.exceptions import start_exception_counts_stream
    return start_exception_counts_stream(source, s.categories, out, cp, trigger)


def _dedup_starter(source, s, out, cp, trigger):
    from quarry.streaming.messages import start_dedup_stream
    return start_dedup_stream(source, out, cp, trigger)


def _minute_starter(source, s, out, cp, trigger):
    from quarry.streaming.messages import start_minute_counts_stream
    return start_minute_counts_stream(source, s.track_keywords, s.stream_lang, out, cp, trigger)


def _live_service_report(spark, a) -> dict:
    """Keep the service report current while log files arrive."""
    from quarry.streaming.service import start_service_report_stream

    def starter(source, s, out, cp, trigger):
        return start_service_report_stream(source, s, out, cp, trigger, numbers_lines=a.input_format == "text")
    return _stream_job(starter, "request_log")(spark, a)


def _changing_keywords(spark, a) -> dict:
    """Match messages with a table of keywords that may change meanwhile."""
    from quarry.streaming.messages import start_changing_keywords_stream

    def starter(source, s, out, cp, trigger):
        return start_changing_keywords_stream(source, a.keywords, s.stream_lang, out, cp, trigger)
    return _stream_job(starter, "message_stream")(spark, a)


def _saved_model_stream(start_name: str):
    """A job over matching messages as they arrive, with a saved sentiment model."""
    def run(spark, a) -> dict:
        from quarry.operators import naive_bayes as NB
        from quarry.streaming import messages

        model = NB.NaiveBayesModel.from_table(NB.load_model(spark, a.model))

        def starter(source, s, out, cp, trigger):
            start = getattr(messages, start_name)
            return start(source, model, s.track_keywords, s.stream_lang, out, cp, trigger)
        return _stream_job(starter, "message_stream")(spark, a)
    return run


STREAM_JOBS = {
    "recover-totals-stream": (_recover_totals_starter, "request_log"),
    "hourly-recover-stream": (_hourly_starter, "request_log"),
    "exception-counts-stream": (_exception_counts_starter, "server_log"),
    "message-dedup-stream": (_dedup_starter, "message_stream"),
    "keyword-minute-stream": (_minute_starter, "message_stream"),
}

JOBS = {
    "service-report": (_service_report, [("--request-log", True), ("--settings", True), ("--output", True)]),
    "daily-report": (_daily_report, [("--request-log", True), ("--settings", True), ("--output", True)]),
    "recover-only-report": (_recover_only_report, [("--request-log", True), ("--settings", True),
                                                   ("--output", True)]),
    "exploratory-report": (_exploratory_report, [("--request-log", True), ("--settings", True),
                                                 ("--output", True)]),
    "exception-records": (_exception_records, [("--server-log", True), ("--settings", True), ("--output", True),
                                               ("--categories", False), ("--count-report", False)]),
    "exception-counts": (_exception_counts, [("--records", True), ("--output", True)]),
    "word-search": (_word_search, [("--lines", True), ("--output", True), ("--word", False), ("--settings", False)]),
    "word-index": (_word_index, [("--lines", True), ("--output", True)]),
    "word-lookup": (_word_lookup, [("--index", True), ("--word", True)]),
    "phrase-search": (_phrase_search, [("--index", True), ("--phrases", True)]),
    "daily-users": (_daily_users, [("--request-log", True), ("--settings", True), ("--summaries", True)]),
    "users-between": (_users_between, [("--summaries", True), ("--first-day", True), ("--last-day", True)]),
    "pseudonymise": (_pseudonymise, [("--request-log", True), ("--secret-file", True), ("--output", True)]),
    "sentiment-update": (_sentiment_update, [("--labelled", True), ("--settings", True), ("--model", True), ("--name", True)]),
    "live-service-report": (_live_service_report, [("--source", True), ("--settings", True), ("--output", True), ("--checkpoint", True)]),
    "changing-keywords-stream": (_changing_keywords, [("--source", True), ("--settings", True), ("--keywords", True),
                                                      ("--output", True), ("--checkpoint", True)]),
    "sentiment-training": (_sentiment_training, [("--labelled", True), ("--settings", True), ("--output", True)]),
    "sentiment-scoring": (_sentiment_scoring, [("--messages", True), ("--model", True), ("--output", True)]),
    "vector-stats": (_vector_stats, [("--points", True), ("--output", True)]),
    "logistic-training": (_logistic_training, [("--points", True), ("--model-output", True)]),
    "vector-scoring": (_vector_scoring, [("--points", True), ("--model", True), ("--output", True)]),
    "service-log-upsert": (_service_log_upsert, [("--request-log", True), ("--target", True)]),
    **{name: (_stream_job(starter, table), [("--source", True), ("--settings", False), ("--output", True),
                                            ("--checkpoint", True)])
       for name, (starter, table) in STREAM_JOBS.items()},
    **{name: (_saved_model_stream(start), [("--source", True), ("--settings", True), ("--model", True),
                                           ("--output", True), ("--checkpoint", True)])
       for name, start in {"sentiment-stream": "start_sentiment_stream",
                           "daily-sentiment-stream": "start_daily_sentiment_stream"}.items()},
    "keyword-stream": (_keyword_stream, [("--messages", True), ("--settings", True), ("--output", True),
                                         ("--checkpoint", True)]),
    "message-preview": (_message_preview, [("--messages", True), ("--settings", True), ("--checkpoint", True)]),
}


# Input formats each job accepts; the first is the default.
FORMATS = {
    "service-report": ["parquet", "text"], "daily-report": ["parquet", "text"],
    "recover-only-report": ["parquet", "text"], "exploratory-report": ["parquet", "text"],
    "exception-records": ["parquet", "text"], "word-search": ["parquet", "text"],
    "word-index": ["parquet", "text"],
    "live-service-report": ["text", "parquet"], "recover-totals-stream": ["parquet", "text"],
    "hourly-recover-stream": ["parquet", "text"], "exception-counts-stream": ["parquet", "text"],
    "daily-users": ["parquet", "text"], "pseudonymise": ["parquet", "text"], "sentiment-update": ["parquet", "csv"],
    "service-log-upsert": ["parquet", "text"], "sentiment-training": ["parquet", "csv"],
    "vector-stats": ["parquet", "text"], "logistic-training": ["parquet", "text"],
    "vector-scoring": ["parquet", "text"],
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry.jobs")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, args) in JOBS.items():
        p = sub.add_parser(name)
        for flag, required in args:
            p.add_argument(flag, required=required)
        if name in FORMATS:
            p.add_argument("--input-format", choices=FORMATS[name], default=FORMATS[name][0],
                           help="format of the input lines")
        if ("--checkpoint", True) in args:
            p.add_argument("--max-files", type=int, default=None, help="most new files in one micro-batch")
            p.add_argument("--seconds", type=float, default=None, help="stop after this many seconds")
            p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        if ("--source", True) in args:
            p.add_argument("--trigger", default="1 minute", help="micro-batch interval of the live stream")
    a = parser.parse_args(argv)
    spark = build_session(f"quarry-{a.job}", a.master)
    result = JOBS[a.job][0](spark, a)
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
