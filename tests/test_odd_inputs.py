"""Inputs that log collectors deliver now and then. All rows are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import servicelog as S
from quarry.functions import timestamps as T
from quarry.operators import exceptions as E
from quarry.operators.kpis import metrics_from_row
from quarry.sources.settings import settings_from_dict
from quarry.sources.tables import read_labelled_csv


def lines(spark, *values):
    return spark.createDataFrame([("a.log", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")


def test_values_keep_their_letters(spark):
    keyed = ("2026-03-01 10:00:00,000 SEVERE x.Foof - Type: u1f, ErrorDateTime: tn, ClassName: fClassf, "
             "MethodName: findUser, SeverName: rbr, Description: ran off")
    shaped = "2026-03-01 10:00:00,000 SEVERE (t (p)) " + "%%".join(
        [*map(str, range(7)), " timef ", "fclass", "nmethodt", "10", "11", "12", " [fserverf] fooException: ran off Type-7f: x"])
    got = E.extract_records(lines(spark, keyed, shaped), ["Foof"]).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("Foof", "u1f", "tn", "fClassf", "findUser", "ran off", "rbr"),
        ("fooException", "7f", "timef", "fclass", "nmethodt", "ran off", "fserverf")]


def test_impossible_hours_are_null(spark):
    rows = lines(spark, "2024-02-30 10:00", "2024-02-28 25:00", "2024-02-28 10:15").orderBy("line_no")
    got = [r[0] for r in rows.select(E.log_hour(F.col("value")).cast("string")).collect()]
    assert got == [None, None, "2024-02-28 10:00:00"]


def test_millis_beyond_any_timestamp_are_null(spark):
    row = spark.range(1).select(T.utc_hour_of_millis(F.lit(9_999_999_999_999_999)), T.utc_hour_of_millis(F.lit(3_600_000)).cast("string"))
    assert tuple(row.first()) == (None, "1970-01-01 01:00:00")


def test_weight_with_a_line_break_counts_as_zero(spark):
    row = spark.range(1).select(S.whole_number_or_zero(F.lit("5\r")), S.whole_number_or_zero(F.lit("5"))).first()
    assert tuple(row) == (0, 5)


def test_device_name_after_an_emoji(spark):
    dims = spark.range(1).select(S.device_dims(F.lit("I😀PHONE8,1")).alias("d")).first()["d"]
    assert (dims["device_name"], dims["device_version"]) == ("I😀PHONE", "8,1")


def test_metric_names_may_hold_quotes(spark):
    row = spark.range(1).select(F.lit(3).alias("n"))
    assert metrics_from_row(row, {"n": "O'Neil.CNT"}).collect() == [("O'Neil.CNT", 3)]


def test_a_bad_setting_fails_only_where_it_is_used():
    settings = settings_from_dict({"LEAST_DIM_FACT": "many", "search_word": "ember"})
    assert settings.search_word == "ember"


def test_doubled_quotes_in_csv(spark, tmp_dir):
    with open(f"{tmp_dir}/m.csv", "w") as f:
        f.write('item_id,sentiment,sentiment_source,sentiment_text\n1,1.0,feed," He said ""hi, all"" twice, ok"\n')
    assert read_labelled_csv(spark, f"{tmp_dir}/m.csv").first()["sentiment_text"] == ' He said "hi, all" twice, ok'
