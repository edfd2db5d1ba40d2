"""Watch lists, phrases and matrix products against plain Python, and values that hold line-break characters."""

from __future__ import annotations

import random
import re

import numpy as np

from quarry.operators import exceptions as E
from quarry.operators import text as TXT
from quarry.operators import tiles
from quarry.operators import vectors as V
from quarry.operators.tiles import BAND, times_transpose
from quarry.operators.watchlist import first_entries, possible_entries

LINES = "file_name string, line_no long, value string"


def test_first_entry_of_a_long_list(spark):
    rng = random.Random(4)
    entries = ["".join(rng.choices("abcdé漢 1", k=rng.randrange(1, 14))) for _ in range(3000)] + ["", "ab", "ab"]
    entries = [e for e in entries if len(e) != 1 or rng.random() < 0.01]
    texts = ["".join(rng.choices("abcdé漢 12\n", k=rng.randrange(0, 60))) for _ in range(300)] + ["", "zzz"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)] * 2, LINES)
    watch = spark.createDataFrame([(e, i) for i, e in enumerate(entries)], "entry string, place int")
    got = {r["line_no"]: r["entry"] for r in first_entries(lines, watch).collect()}
    assert got == {i: next((e for e in entries if e and e in t), None) for i, t in enumerate(texts)}
    assert [r["entry"] for r in first_entries(lines, watch.limit(0)).select("entry").distinct().collect()] == [None]


def test_a_hundred_thousand_entries(spark):
    lines = spark.range(2000).selectExpr("'f' AS file_name", "id AS line_no", "concat('item-', id * 77, ' failed') AS value")
    watch = spark.range(100_000).selectExpr("concat('item-', id, ' ') AS entry", "-id AS place")
    got = {r["line_no"]: r["entry"] for r in first_entries(lines, watch).collect()}
    assert got == {i: f"item-{i * 77} " if i * 77 < 100_000 else None for i in range(2000)}


def test_only_entries_leave_the_scan_of_a_long_list(spark):
    # Every line holds pieces of many entries, but a single whole one, which comes out alone and without its line.
    lines = spark.range(500).selectExpr("'f' AS file_name", "id AS line_no", "concat('2026-03-01 12:00:00,123 item ', 300000 + id * 7, ' é漢') AS value")
    entries = spark.range(300_000, 400_000).selectExpr("CAST(id AS string) AS entry", "id AS place")
    found = possible_entries(lines, entries.selectExpr("CAST(entry AS binary) AS part"))
    assert found.columns == ["file_name", "line_no", "part"] and 500 <= found.count() <= 510
    assert {r["line_no"]: r["entry"] for r in first_entries(lines, entries).collect()} == {i: str(300_000 + i * 7) for i in range(500)}


def test_places_of_a_frequent_word_are_handed_on_ungrouped(spark, tmp_dir):
    # One task may read all places of a frequent word, more than it can sort in memory.
    TXT.write_word_index(spark.createDataFrame([("f", 1, "the ember")], LINES), tmp_dir)
    plan = TXT.find_phrases(spark.read.parquet(tmp_dir), ["the ember"])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange hashpartitioning", 1)[1]


def test_phrases_run_over_lines_but_not_over_files(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(TXT, "LINES_A_BLOCK", 3)
    monkeypatch.setattr(TXT, "PLACES_A_BLOCK", 4)
    texts = {"a": ["the ember", "", "  ember, ember!", "ember ember the", "end"], "b": ["ember"], "c": ["x"] * 9 + ["the", "--", "ember"]}
    lines = spark.createDataFrame([(f, i + 1, t) for f, rows in texts.items() for i, t in enumerate(rows)], LINES)
    TXT.write_word_index(lines, tmp_dir)
    index = spark.read.parquet(tmp_dir)
    found = TXT.find_phrases(index, ["ember ember ember", "the  ember", "the end", "the end ember", "...", "ember"]).collect()
    assert sorted(tuple(r) for r in found if r["phrase"] != "ember") == [
        ("ember ember ember", "a", 1, 2), ("ember ember ember", "a", 3, 1), ("ember ember ember", "a", 3, 2),
        ("the  ember", "a", 1, 1), ("the  ember", "c", 10, 1), ("the end", "a", 4, 3)]
    assert len([r for r in found if r["phrase"] == "ember"]) == 7
    assert TXT.find_phrases(index, []).isEmpty()
    assert [tuple(r) for r in TXT.look_up(index, "ember").where("file_name = 'a'").collect()] == [("ember", "a", [1, 3, 4], 5)]
    assert max(len(r["places"]) for r in index.collect()) <= 4


def test_product_of_tiles_equals_numpy(spark):
    rng = np.random.default_rng(6)
    rows, columns = 2 * BAND + 50, 40
    matrix = np.where(rng.random((rows, columns)) < 0.01, rng.integers(-5, 9, (rows, columns)), 0)
    entries = [(int(i), int(k) - 7, int(matrix[i, k])) for i, k in zip(*np.nonzero(matrix), strict=True)]
    got = times_transpose(spark.createDataFrame(entries, "i long, k long, value long")).collect()
    product = np.zeros((rows, rows))
    for r in got:
        product[r["i"], r["j"]] = r["value"]
    assert np.array_equal(product, matrix @ matrix.T) and len(got) == np.count_nonzero(product)


def test_a_larger_matrix_is_multiplied_in_more_tasks(spark, monkeypatch):
    # With a fixed number of tasks, what each of them sorts and collects would grow with the matrix.
    monkeypatch.setattr(tiles, "ENTRIES_A_GROUP", 10)
    monkeypatch.setattr(tiles, "GROUPS_A_TASK", 2)
    for columns in (1000, 3000):
        product = times_transpose(spark.range(columns).selectExpr("id % 3 AS i", "id AS k", "2 AS value"))
        before_tiles = re.findall(r"hashpartitioning\((.*?), (\d+)\)", product._jdf.queryExecution().executedPlan().toString())
        assert {int(n) for keys, n in before_tiles if "group#" in keys} == {columns // 20}
    assert sorted(tuple(r) for r in product.collect()) == [(i, i, 4000.0) for i in range(3)]


def test_line_breaks_inside_a_positional_record(spark, tmp_dir):
    # Log lines made up for the test; field 13 holds characters that end a line elsewhere.
    from quarry.plans.exceptions import run_count_report

    start = "2026-03-01 10:00:00,000 SEVERE [log] (thread (pool)) " + "%%".join(["x"] * 13) + "%%"
    lines = spark.createDataFrame([("f", i, f"{start}[srv] AppException: bad{c}luck Type-7: x") for i, c in enumerate("\r \u0085 ")], LINES)
    records = E.extract_records(lines, [])
    assert sorted(r["description"] for r in records.collect()) == sorted(f"bad{c}luck" for c in "\r \u0085 ")
    E.record_lines(records).write.text(f"{tmp_dir}/records")
    assert {tuple(r) for r in run_count_report(spark, f"{tmp_dir}/records", f"{tmp_dir}/report").collect()} == {("AppException", 4), ("Total", 4)}


def test_a_carriage_return_inside_a_vector_line(spark):
    lines = spark.createDataFrame([("f", 1, "1 1:2\r 2:3"), ("f", 2, "1 1:2 2:3\r")], LINES)
    assert [r["line_no"] for r in V.invalid_libsvm(lines).collect()] == [1]
