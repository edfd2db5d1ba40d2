"""Inputs that arrive over time: raw log files, batches that are merged, model updates, keywords that change."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from quarry.operators import kpis as K
from quarry.operators import naive_bayes as NB
from quarry.operators import periods as P
from quarry.operators import servicelog as SL
from quarry.plans import sentiment as sen
from quarry.plans import servicelog as svc
from quarry.sources.settings import load_settings
from quarry.sources.tables import read_table
from quarry.streaming import common as C
from quarry.streaming.messages import KEYWORD_MATCH_SCHEMA, KEYWORD_SCHEMA, start_changing_keywords_stream
from quarry.streaming.runs import FAN, BatchRuns, runs_up_to
from quarry.streaming.service import METRIC_SCHEMA, start_recover_totals_stream, start_service_report_stream


def test_runs_cover_all_batches_and_stay_few():
    for batch in [*range(700), FAN ** 5 - 1, FAN ** 5]:
        runs = runs_up_to(batch)
        assert runs[0][0] == 0 and runs[-1][1] == batch
        assert all(a[1] + 1 == b[0] for a, b in zip(runs, runs[1:], strict=False))
        assert len(runs) <= (FAN - 1) * len(str(batch)) * 2


def counted(spark, n):
    return spark.createDataFrame([(f"k{i % 3}", 1) for i in range(n)], "key string, n long")


def test_a_stop_during_a_merge_loses_nothing(spark, tmp_dir):
    broken = {"at": 2 * FAN - 1, "now": 0}

    def merge(parts):
        if broken and broken["at"] == broken["now"]:
            broken.clear()
            raise RuntimeError("stopped")
        return parts.groupBy("key").agg(F.sum("n").alias("n"))

    runs, total = BatchRuns(tmp_dir, merge), 0
    for batch in range(2 * FAN + 3):
        if broken:
            broken["now"] = batch
        try:
            got = runs.add(counted(spark, batch + 1), batch)
        except RuntimeError:
            runs = BatchRuns(tmp_dir, merge)  # as after a restart, which replays the batch
            got = runs.add(counted(spark, batch + 1), batch)
        total += batch + 1
        assert got.agg(F.sum("n")).first()[0] == total
        assert runs.add(counted(spark, batch + 1), batch).agg(F.sum("n")).first()[0] == total
    assert not broken
    assert f"{FAN:012d}-{FAN:012d}" in os.listdir(tmp_dir), "folders of the stopped run stay"
    assert f"{2 * FAN - 1:012d}-{2 * FAN - 1:012d}" not in os.listdir(tmp_dir), "merged folders of this run go"


def test_a_batch_counts_only_its_own_users_again(spark, tmp_dir):
    # Requests made up for the test: user, label, success, weight.
    batches = [[("1", "a", True, 2), ("2", "a", False, 3), ("3", "b", True, 1)],
               [("1", "a", False, 5), ("1", "b", False, 1), ("1", "b", False, 1)],
               [("2", "a", False, 4), ("4", "a", True, 0)], [("1", "a", True, 7), ("2", "a", True, 1)]]

    def lines(rows):
        return spark.createDataFrame(rows, "user_id string, label string, is_success boolean, weight long").withColumns(
            {"is_recover": F.lit(True), "is_pc_failure": ~F.col("is_success") & (F.col("weight") > 3)})

    users, metrics = BatchRuns(f"{tmp_dir}/users", K.merged_counted_metrics), BatchRuns(f"{tmp_dir}/metrics", K.summed_metrics)
    for i, rows in enumerate(batches):
        now, before = users.add_and_match(K.counted_metrics(lines(rows), "P"), i, "user_id")
        seen = {r[0] for b in batches[:i] for r in b}
        assert {r["user_id"] for r in before.collect()} == {r[0] for r in rows} & seen
        got = metrics.add(K.metric_changes(now, before, "P"), i)
        expected = K.recover_totals(lines([r for b in batches[:i + 1] for r in b]), "P")
        assert rows_of(map(tuple, got.collect())) == rows_of(map(tuple, expected.collect()))


def write_raw(rows, folder, names):
    """Raw log files as collectors drop them, complete on arrival."""
    for name in names:
        path = f"{folder}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(f"{path}.part", "w", encoding="utf-8", newline="") as f:
            f.writelines(r["value"] + "\n" for r in rows if r["file_name"] == name)
        os.rename(f"{path}.part", path)


def test_raw_files_give_the_batch_reports_across_restarts(spark, small_dir, tmp_dir):
    settings = load_settings(spark, small_dir)
    rows = sorted(read_table(spark, small_dir, "request_log").collect(), key=lambda r: (r["file_name"], r["line_no"]))
    names = sorted({r["file_name"] for r in rows}, key=lambda n: n[::-1])
    for half in (names[::2], names[1::2]):
        write_raw(rows, f"{tmp_dir}/in", half)
        for _ in range(2):  # the second start finds nothing new
            lines = C.read_text_stream(spark, f"{tmp_dir}/in", max(1, len(names) // 4))
            C.run_to_completion(start_service_report_stream(lines, settings, f"{tmp_dir}/out", f"{tmp_dir}/cp", numbers_lines=True))
    got = C.read_latest_snapshot(spark, f"{tmp_dir}/out/report", METRIC_SCHEMA)
    assert rows_of(map(tuple, got.collect())) == rows_of(map(tuple, svc.service_kpi_report(spark, small_dir).collect()))

    short = spark.read.parquet(f"{tmp_dir}/out/quarantine/{C.SNAPSHOT_PREFIX}*").collect()
    parsed = SL.quarantined_lines(SL.parse_service_log(read_table(spark, small_dir, "request_log")))
    assert len(short) == parsed.count() and all(r["line_no"] and r["file_name"].startswith("file:") for r in short)

    lines = C.read_text_stream(spark, f"{tmp_dir}/in")
    C.run_to_completion(start_recover_totals_stream(lines, settings, f"{tmp_dir}/totals", f"{tmp_dir}/cp2"))
    totals = C.read_latest_snapshot(spark, f"{tmp_dir}/totals", METRIC_SCHEMA)
    assert rows_of(map(tuple, totals.collect())) == rows_of(map(tuple, svc.recover_kpi_totals(spark, small_dir).collect()))


def test_only_a_line_feed_ends_a_raw_line(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/a.tsv", "w", newline="") as f:
        f.write("one\rstill one\ntwo\n\nfour")
    q = C.read_text_stream(spark, f"{tmp_dir}/in").writeStream.format("parquet").option("path", f"{tmp_dir}/out").option(
        "checkpointLocation", f"{tmp_dir}/cp").trigger(availableNow=True).start()
    C.run_to_completion(q)
    assert sorted(r["value"] for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == ["", "four", "one\rstill one", "two"]


def test_updates_in_any_order_equal_one_training(spark, small_dir, tmp_dir):
    labelled = read_table(spark, small_dir, "labelled_messages")
    feeds = [r[0] for r in labelled.select("sentiment_source").distinct().collect()]
    expected = rows_of(map(tuple, NB.fit(NB.usable_messages(labelled), 1000).collect()))
    for order in (feeds, feeds[::-1]):
        for feed in [*order, order[0]]:  # an update that was stopped runs again
            part = labelled.where(F.col("sentiment_source") == feed)
            model = sen.run_model_update(spark, part, 1000, f"{tmp_dir}/{order[0].strip()}", feed)
        assert rows_of(map(tuple, model.collect())) == expected


def test_a_new_keyword_counts_from_the_next_batch_on(spark, tmp_dir):
    # Messages made up for the test.
    def arrive(*rows):
        spark.createDataFrame([(i, datetime(2026, 3, d), "en", text) for i, d, text in rows],
                              "msg_id long, received_at timestamp_ntz, lang string, text string").coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")

    def keywords(*rows):
        spark.createDataFrame(rows, KEYWORD_SCHEMA).write.mode("append").parquet(f"{tmp_dir}/keywords")

    arrive((1, 1, "a Lamp and a lamp"), (2, 1, "a desk"), (3, 1, None))
    keywords(("lamp", None, datetime(2026, 3, 5)))
    source = spark.readStream.schema("msg_id long, received_at timestamp_ntz, lang string, text string").parquet(f"{tmp_dir}/in")
    q = start_changing_keywords_stream(source, f"{tmp_dir}/keywords", "en", f"{tmp_dir}/out", f"{tmp_dir}/cp", {"processingTime": "0 seconds"})
    try:
        q.processAllAvailable()
        keywords(("Desk", datetime(2026, 3, 2), None))
        arrive((1, 1, "a Lamp and a lamp"), (4, 5, "lamp on a desk"), (5, 4, "lamp, desk"), (6, 1, "desk too early"))
        q.processAllAvailable()
    finally:
        q.stop()
    got = spark.read.schema(KEYWORD_MATCH_SCHEMA).parquet(f"{tmp_dir}/out/{C.SNAPSHOT_PREFIX}*")
    assert sorted((r["msg_id"], r["keyword"]) for r in got.collect()) == [(1, "lamp"), (4, "desk"), (5, "desk"), (5, "lamp")]


def test_late_lines_join_stored_days(spark, small_dir, tmp_dir):
    s = load_settings(spark, small_dir)
    lines = K.recover_lines(SL.parse_service_log(read_table(spark, small_dir, "request_log")), s.label_marker, s.error_code)
    for part in (1, 0, 1):  # the last load repeats the first one
        P.add_daily_users(lines.where(F.pmod(F.xxhash64("file_name", "line_no"), F.lit(2)) == part), tmp_dir)
    stored = P.read_daily_users(spark, tmp_dir)
    periods = P.users_of_all_periods(stored).collect()
    assert rows_of(map(tuple, periods)) == rows_of(map(tuple, svc.recover_users_any_period(spark, small_dir).collect()))
    for r in periods[::97]:
        assert tuple(P.users_between(stored, str(r["from_date"]), str(r["to_date"])).first()) == tuple(r)[2:]


def test_reports_over_the_pseudonymised_log(spark, small_dir, tmp_dir):
    from quarry.operators.pseudonyms import pseudonymised

    lines, s = read_table(spark, small_dir, "request_log"), load_settings(spark, small_dir)
    copy = pseudonymised(lines, b"made up for the test")
    kept = SL.usable_lines(SL.parse_service_log(lines)).count()
    copy.write.parquet(f"{tmp_dir}/request_log.parquet")
    report = svc.run_service_report(spark, f"{tmp_dir}/request_log.parquet", s, f"{tmp_dir}/report")
    assert copy.count() == kept
    assert rows_of(map(tuple, report.collect())) == rows_of(map(tuple, svc.service_kpi_report(spark, small_dir).collect()))
    ids = {(r["file_name"], r["line_no"]): r["value"].split("\t", 1) for r in lines.collect()}
    for r in copy.collect():
        token, rest = r["value"].split("\t", 1)
        was, same = ids[r["file_name"], r["line_no"]]
        assert rest == same and (token == "") == (was == "") and (not was or (token != was and len(token) == 64))
    assert "made up for the test" not in copy._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonymised(lines, b"short")
