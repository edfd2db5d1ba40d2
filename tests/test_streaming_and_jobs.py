"""Streams restarted from their checkpoints, idempotent loads, partition reruns, estimates and jobs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from quarry.operators import kpis as K
from quarry.operators import servicelog as SL
from quarry.operators.upsert import read_target, upsert_new_keys
from quarry.plans.reference_sql import reference_sql
from quarry.sources.settings import load_settings
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import common as C
from quarry.streaming import exceptions as SE
from quarry.streaming import messages as SM
from quarry.streaming import service as SS


def _split_into_files(spark, data_dir, table, parts, out):
    """Write a table as ``parts`` files (grouped by file or message) and return the row groups."""
    df = read_table(spark, data_dir, table)
    key = "file_name" if "file_name" in df.columns else "msg_id"
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def _stream(spark, folder, table):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_totals_stream_restart_equals_batch(spark, small_dir, tmp_dir):
    settings = load_settings(spark, small_dir)
    src = f"{tmp_dir}/src"
    pieces = _split_into_files(spark, small_dir, "request_log", 4, src)
    for p in pieces[:2]:
        p.write.mode("append").parquet(src)
    q = SS.start_recover_totals_stream(_stream(spark, src, "request_log"), settings, f"{tmp_dir}/out", f"{tmp_dir}/cp")
    C.run_to_completion(q)
    for p in pieces[2:]:
        p.write.mode("append").parquet(src)
    q = SS.start_recover_totals_stream(_stream(spark, src, "request_log"), settings, f"{tmp_dir}/out", f"{tmp_dir}/cp")
    C.run_to_completion(q)
    got = C.read_latest_snapshot(spark, f"{tmp_dir}/out", SS.METRIC_SCHEMA)
    expected = duck(small_dir).execute(reference_sql()["recover_kpi_totals"]).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_hourly_and_exception_streams_restart(spark, small_dir, tmp_dir):
    settings = load_settings(spark, small_dir)
    for table, start, name, schema in [
        ("request_log", lambda s, o, c: SS.start_hourly_recover_stream(s, settings, o, c),
         "hourly_recover_requests_stream", SS.HOURLY_SCHEMA),
        ("server_log", lambda s, o, c: SE.start_exception_counts_stream(s, settings.categories, o, c),
         "exception_counts_stream", SE.COUNT_SCHEMA),
    ]:
        base = f"{tmp_dir}/{table}"
        pieces = _split_into_files(spark, small_dir, table, 3, f"{base}/src")
        for i, p in enumerate(pieces):
            p.write.mode("append").parquet(f"{base}/src")
            C.run_to_completion(start(_stream(spark, f"{base}/src", table), f"{base}/out", f"{base}/cp"))
        got = C.read_latest_snapshot(spark, f"{base}/out", schema)
        expected = duck(small_dir).execute(reference_sql()[name]).fetchall()
        assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_dedup_stream_never_emits_an_id_twice(spark, small_dir, tmp_dir):
    msgs = read_table(spark, small_dir, "message_stream")
    src = f"{tmp_dir}/src"
    msgs.write.mode("append").parquet(src)
    C.run_to_completion(SM.start_dedup_stream(_stream(spark, src, "message_stream"), f"{tmp_dir}/out", f"{tmp_dir}/cp"))
    # Redeliver every message again after the restart.
    msgs.write.mode("append").parquet(src)
    C.run_to_completion(SM.start_dedup_stream(_stream(spark, src, "message_stream"), f"{tmp_dir}/out", f"{tmp_dir}/cp"))
    out = spark.read.parquet(f"{tmp_dir}/out")
    assert out.count() == out.select("msg_id").distinct().count() == msgs.select("msg_id").distinct().count()


def test_keyword_and_minute_streams_match_batch(spark, small_dir, tmp_dir):
    s = load_settings(spark, small_dir)
    src = C.read_stream(spark, small_dir, "message_stream")
    C.run_to_completion(SM.start_keyword_stream(src, s.track_keywords, s.stream_lang, f"{tmp_dir}/kw",
                                                f"{tmp_dir}/kw_cp", {"availableNow": True}))
    expected = duck(small_dir).execute(reference_sql()["english_keyword_messages_stream"]).fetchall()
    assert_same_rows([tuple(r) for r in spark.read.parquet(f"{tmp_dir}/kw").collect()], expected)
    C.run_to_completion(SM.start_minute_counts_stream(C.read_stream(spark, small_dir, "message_stream"),
                                                      s.track_keywords, s.stream_lang, f"{tmp_dir}/min",
                                                      f"{tmp_dir}/min_cp"))
    got = C.read_latest_snapshot(spark, f"{tmp_dir}/min", SM.MINUTE_SCHEMA)
    expected = duck(small_dir).execute(reference_sql()["keyword_messages_per_minute"]).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_stream_sentiment_scores_recompute_from_model(spark, small_dir):
    from quarry.operators import naive_bayes as NB
    from quarry.operators.messages import english_keyword_messages

    got = {r["msg_id"]: r["prediction"] for r in SM.stream_sentiment_scores(spark, small_dir).collect()}
    s = load_settings(spark, small_dir)
    model = NB.NaiveBayesModel.from_table(NB.fit(NB.usable_messages(read_table(spark, small_dir, "labelled_messages")),
                                                 s.num_features))
    batch = english_keyword_messages(read_table(spark, small_dir, "message_stream"), s.track_keywords, s.stream_lang)
    expected = {r["msg_id"]: r["p"] for r in batch.dropDuplicates(["msg_id"]).select(
        "msg_id", model.predict(F.col("text")).alias("p")).collect()}
    assert got == expected and got


def test_upsert_is_idempotent(spark, small_dir, tmp_dir):
    src = read_table(spark, small_dir, "request_log")
    first_files = [r["file_name"] for r in src.select("file_name").distinct().orderBy("file_name").limit(2).collect()]
    part = src.where(F.col("file_name").isin(first_files))
    n_part = part.select("file_name", "line_no").distinct().count()
    assert upsert_new_keys(part, f"{tmp_dir}/t", ["file_name", "line_no"]) == n_part
    assert upsert_new_keys(part, f"{tmp_dir}/t", ["file_name", "line_no"]) == 0
    n_all = src.select("file_name", "line_no").distinct().count()
    assert upsert_new_keys(src, f"{tmp_dir}/t", ["file_name", "line_no"]) == n_all - n_part
    target = read_target(spark, f"{tmp_dir}/t", src.schema)
    assert target.count() == n_all == target.select("file_name", "line_no").distinct().count()
    assert target.exceptAll(src.dropDuplicates(["file_name", "line_no"])).count() == 0


def test_daily_report_rerun_touches_only_its_dates(spark, small_dir, tmp_dir):
    from quarry.plans.servicelog import run_daily_report

    s = load_settings(spark, small_dir)
    parsed = SL.parse_service_log(read_table(spark, small_dir, "request_log"))
    out = f"{tmp_dir}/daily"
    run_daily_report(parsed, s, out)
    schema = "metric string, value bigint, event_date string"
    before = {(r["event_date"], r["metric"]): r["value"] for r in spark.read.schema(schema).parquet(out).collect()}
    dates = sorted({d for d, _ in before})
    one_day = parsed.where(F.col("event_date") == dates[0]).limit(5)
    run_daily_report(one_day, s, out)
    after = {(r["event_date"], r["metric"]): r["value"] for r in spark.read.schema(schema).parquet(out).collect()}
    assert {k: v for k, v in after.items() if k[0] != dates[0]} == {k: v for k, v in before.items() if k[0] != dates[0]}
    assert {k: v for k, v in after.items() if k[0] == dates[0]} != {k: v for k, v in before.items() if k[0] == dates[0]}


@pytest.mark.parametrize("dataset", ["sf0.01"])
def test_estimates_within_tolerance(spark, dataset):
    from conftest import data_root
    from quarry.plans import servicelog as svc
    from quarry.plans import text as txt

    d = os.path.join(data_root(), dataset)
    est = svc.recover_unique_users_approx(spark, d).first()
    exact = {r[0]: r[1] for r in duck(d).execute(reference_sql()["recover_kpi_totals"]).fetchall()}
    for col, metric in [("users", "SVC.RECOVER.UU"), ("success_users", "SVC.RECOVER.SUCCESS.UU"),
                        ("failure_users", "SVC.RECOVER.FAILURE.UU")]:
        assert abs(est[col] - exact[metric]) <= 0.02 * exact[metric]
    daily = {r["event_date"]: r["users_estimate"] for r in svc.daily_recover_users_approx(spark, d).collect()}
    rec = K.recover_lines(SL.parse_service_log(read_table(spark, d, "request_log")), "svc.record", "-6015")
    exact_daily = {r["event_date"]: r["n"] for r in rec.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    assert set(daily) == set(exact_daily)
    assert all(abs(daily[k] - v) <= 0.05 * v for k, v in exact_daily.items())
    words = txt.distinct_words_approx(spark, d).first()["distinct_tokens"]
    n_words = txt.word_counts(spark, d).count()
    assert abs(words - n_words) <= 0.03 * n_words


def test_sentiment_training_job(spark, tmp_dir):
    from conftest import data_root
    from quarry.plans.sentiment import run_sentiment_training

    d = os.path.join(data_root(), "sf0.01")
    summary = run_sentiment_training(spark, read_table(spark, d, "labelled_messages"), load_settings(spark, d), tmp_dir)
    usable = summary["train_rows"] + summary["test_rows"]
    assert summary["train_rows"] >= 500
    assert abs(summary["train_rows"] - 0.4 * usable) <= 0.02 * usable
    assert summary["accuracy"] >= 0.85
    saved = json.loads(spark.read.text(f"{tmp_dir}/summary.json").first()["value"])
    assert saved["train_rows"] == summary["train_rows"] and saved["train_seconds"] >= 0


def test_empty_server_log_stream_reports_total_zero(spark, small_dir, tmp_dir):
    read_table(spark, small_dir, "server_log").limit(0).write.parquet(f"{tmp_dir}/server_log.parquet")
    read_table(spark, small_dir, "job_settings").write.parquet(f"{tmp_dir}/job_settings.parquet")
    rows = [(r["exception"], r["n"]) for r in SE.exception_counts_stream(spark, tmp_dir).collect()]
    assert rows == [("Total", 0)]


def test_stream_preview_prints_at_most_ten_matching_messages(spark, small_dir, capsys):
    s = load_settings(spark, small_dir)
    out = SM.stream_message_preview(spark, small_dir).collect()
    matching = {r["msg_id"] for r in SM.M.english_keyword_messages(
        read_table(spark, small_dir, "message_stream"), s.track_keywords, s.stream_lang).collect()}
    per_batch = {}
    for r in out:
        per_batch.setdefault(r["batch_id"], []).append(json.loads(r["rendered"]))
    assert per_batch and all(len(v) <= 10 for v in per_batch.values())
    assert all(m["msg_id"] in matching for v in per_batch.values() for m in v)
    assert "-- batch 0" in capsys.readouterr().out
