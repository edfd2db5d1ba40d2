"""Text-line, CSV, LIBSVM and word-list sources, read from files the tests write."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators import text as T
from quarry.sources import tables as S


def test_text_lines_carry_file_and_position(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/texts")
    with open(f"{tmp_dir}/texts/a.txt", "w") as f:
        f.write("first line\n\n  third, indented\n")
    with open(f"{tmp_dir}/texts/b.txt", "w") as f:
        f.write("only line\n")
    rows = sorted((os.path.basename(r["file_name"]), r["line_no"], r["value"])
                  for r in S.read_text_lines(spark, f"{tmp_dir}/texts").collect())
    assert rows == [("a.txt", 1, "first line"), ("a.txt", 2, ""), ("a.txt", 3, "  third, indented"),
                    ("b.txt", 1, "only line")]


def test_line_numbers_across_splits_of_one_file(spark, tmp_dir):
    with open(f"{tmp_dir}/big.txt", "w") as f:
        for i in range(20000):
            f.write(f"line {i + 1}\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        df = S.read_text_lines(spark, f"{tmp_dir}/big.txt")
        assert df.rdd.getNumPartitions() > 4
        bad = df.where(f"value <> concat('line ', CAST(line_no AS STRING))").count()
    finally:
        spark.conf.set(key, before)
    assert bad == 0 and df.count() == 20000


def test_some_lines_are_numbered_in_one_pass(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/texts")
    for name, lines in {"a": 3000, "b": 1, "c": 7, "empty": 0}.items():
        with open(f"{tmp_dir}/texts/{name}", "w") as f:
            f.writelines(f"{'keep' if i % 7 in (0, 1) else 'drop'}\n" for i in range(lines))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "1k")
    try:
        lines = spark.read.text(f"{tmp_dir}/texts").select(F.input_file_name().alias("file_name"), "value")
        kept = S.with_line_numbers(lines, only=F.when(F.col("value") == "keep", True))
        assert lines.rdd.getNumPartitions() > 4
        assert kept._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
        got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["value"]) for r in kept.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == [(name, i + 1, "keep") for name, n in (("a", 3000), ("b", 1), ("c", 7)) for i in range(n) if i % 7 in (0, 1)]


def test_labelled_csv_honours_quotes_and_spaces(spark, tmp_dir):
    # Made-up labelled messages for the test.
    with open(f"{tmp_dir}/labelled.csv", "w") as f:
        f.write('ItemID,Sentiment,SentimentSource,SentimentText\n'
                '1,0,feed_a,   leading spaces kept\n'
                '2,1,feed_b,"a comma, inside quotes"\n'
                '3,x,panel,bad label\n')
    rows = {r["item_id"]: r for r in S.read_labelled_csv(spark, f"{tmp_dir}/labelled.csv").collect()}
    assert rows[1]["sentiment_text"] == "   leading spaces kept"
    assert rows[2]["sentiment_text"] == "a comma, inside quotes" and rows[2]["sentiment"] == 1.0
    assert rows[3]["sentiment"] is None


def test_libsvm_files(spark, tmp_dir):
    with open(f"{tmp_dir}/people.libsvm", "w") as f:
        f.write("0 1:150 2:60 3:25\n1 1:300 2:80 3:40\n")
    rows = S.read_libsvm_files(spark, f"{tmp_dir}/people.libsvm", 3).orderBy("label").collect()
    assert [r["label"] for r in rows] == [0.0, 1.0]
    assert rows[1]["features"].toArray().tolist() == [300.0, 80.0, 40.0]


def test_word_list_file_to_stop_words(spark, tmp_dir):
    with open(f"{tmp_dir}/stop.txt", "w") as f:
        f.write("the\nshall may\nupon \nthe\n")
    words = sorted(r["word"] for r in T.stop_word_set(S.read_word_list(spark, f"{tmp_dir}/stop.txt")).collect())
    assert words == ["may", "shall", "the", "upon"]


def test_settings_are_reread_when_the_table_changes(spark, tmp_dir):
    from quarry.sources.settings import load_settings

    rows = [("metric_prefix", "SVC"), ("LEAST_DIM_FACT", "0")]
    spark.createDataFrame(rows, "setting string, value string").write.parquet(f"{tmp_dir}/job_settings.parquet")
    assert load_settings(spark, tmp_dir).metric_prefix == "SVC"
    assert load_settings(spark, tmp_dir).metric_prefix == "SVC"
    rows[0] = ("metric_prefix", "ALT")
    spark.createDataFrame(rows, "setting string, value string").write.mode("overwrite").parquet(
        f"{tmp_dir}/job_settings.parquet")
    assert load_settings(spark, tmp_dir).metric_prefix == "ALT"
