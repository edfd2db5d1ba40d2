"""Exception record extraction, counts and the SQL summary function, on made-up log lines."""

from __future__ import annotations

from quarry.operators import exceptions as E

CATS = ["AppException", "DbException"]
PREFIX = "2024-01-01 00:00:00,000 SEVERE [app.Main] (T-1 (pool-1)) "
KEYED = (PREFIX + "app.AppException - Type: 7, ErrorDateTime: Mon Jan 01 00:00:00 PST 2024, ClassName: app.Main, "
         "MethodName: run, SeverName: host1, WorkItemId: w1, Description: step failed")
POSITIONAL = ("2024-01-01 00:00:00,000 SEVERE [app.Log] (T-1 (pool-1)) %%1%%2%%FATAL%%u%%a%%m%%"
              "2024-01-01T05:30:00.000+05:30%%app.Dao%%load%%%%%%%%[node1] Db ExceptionE-1: bad key, bad group "
              "Type-E-77: at line 1")


def lines(spark, values):
    rows = [("applogs/h/server-2024-01-01.log", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def records(spark, values, cats=CATS):
    return {r["line_no"]: r.asDict() for r in E.extract_records(lines(spark, values), cats).collect()}


def test_keyed_and_positional_records(spark):
    got = records(spark, [KEYED, POSITIONAL])
    k = got[1]
    assert (k["exception"], k["type"], k["error_time"], k["class_name"], k["method_name"], k["description"],
            k["server_name"]) == ("AppException", "7", "Mon Jan 01 00:00:00 PST 2024", "app.Main", "run",
                                  "step failed", "host1")
    p = got[2]
    assert (p["exception"], p["type"], p["error_time"], p["class_name"], p["method_name"], p["description"],
            p["server_name"]) == ("Db ExceptionE-1", "E-77", "2024-01-01T05:30:00.000+05:30", "app.Dao", "load",
                                  "bad key, bad group", "node1")


def test_shapes_that_yield_nothing_or_partial_records(spark):
    vals = [
        KEYED.replace("SEVERE", "WARNING"),                              # category on a non-SEVERE line
        PREFIX + "app.DbException then app.AppException - Type: 1, ClassName: c",   # list order wins
        PREFIX + "app.AppException - MethodName: run, Type: 9",             # reordered, missing keys
        PREFIX + "app.AppException no detail available",                    # one piece: all null
        POSITIONAL.replace("))", ")"),                                      # no '))'
        PREFIX + "%%1%%2%%3 Exception here",                                # too few fields
        POSITIONAL.replace("Type-E-77", "code E-77"),                        # no Type-
        PREFIX + "connection pool exhausted",                               # no exception word
        "\tat app.Main.run(Main.java:1) AppException",                      # stack line without SEVERE
    ]
    got = records(spark, vals)
    assert set(got) == {2, 3, 4, 7}
    assert got[2]["exception"] == "AppException"
    assert got[3]["type"] == "9" and got[3]["method_name"] == "run" and got[3]["class_name"] is None
    assert all(got[4][k] is None for k in ["type", "error_time", "class_name", "method_name"])
    assert got[7]["type"] is None and got[7]["description"] == "bad key, bad group code E-77: at line 1"
    quarantined = {r["line_no"] for r in E.severe_without_record(lines(spark, vals), CATS).collect()}
    assert quarantined == {5, 6, 8}


def test_counts_total_and_empty_input(spark):
    recs = E.extract_records(lines(spark, [KEYED, KEYED, POSITIONAL]), CATS)
    counts = {r["exception"]: r["n"] for r in E.counts_with_total(recs.select("exception")).collect()}
    assert counts == {"AppException": 2, "Db ExceptionE-1": 1, "Total": 3}
    empty = E.counts_with_total(recs.limit(0).select("exception")).collect()
    assert [(r["exception"], r["n"]) for r in empty] == [("Total", 0)]


def test_record_file_round_trip(spark, tmp_dir):
    recs = E.extract_records(lines(spark, [KEYED, PREFIX + "app.AppException - Type: 3"]), CATS)
    E.record_lines(recs).write.text(f"{tmp_dir}/records")
    text = sorted(r["value"] for r in spark.read.text(f"{tmp_dir}/records").collect())
    assert text == ["AppException\t7, Mon Jan 01 00:00:00 PST 2024, app.Main, run, step failed, host1",
                    "AppException\tnull, null, null, null, null, null"]
    names = [r["exception"] for r in E.names_from_record_lines(spark.read.text(f"{tmp_dir}/records")).collect()]
    assert names == ["AppException", "AppException"]


def test_summary_sql_function_matches_dataframe(spark):
    vals = [KEYED, POSITIONAL, PREFIX + "app.AppException - Type: 9", PREFIX + "app.DbException " + POSITIONAL[60:]]
    df = lines(spark, vals)
    name = E.register_summary_function(spark, "AppException")
    df.createOrReplaceTempView("server_lines")
    via_sql = {r["line_no"]: r["s"] for r in spark.sql(f"SELECT line_no, {name}(value) AS s FROM server_lines").collect()}
    via_df = {r["line_no"]: r["summary"] for r in E.summaries(df, "AppException").collect()}
    assert via_sql == via_df
    assert via_df[1] == "AppException, 7, Mon Jan 01 00:00:00 PST 2024, app.Main, run, step failed, host1"
    assert via_df[2].startswith("Db ExceptionE-1, E-77, ")
    assert via_df[3] is None


def test_complete_records_and_sorted_report(spark, tmp_dir):
    from quarry.plans.exceptions import run_count_report

    recs = E.extract_records(lines(spark, [KEYED, PREFIX + "app.AppException - Type: 3", POSITIONAL]), CATS)
    assert E.complete_records(recs).count() == 2
    E.record_lines(recs).write.text(f"{tmp_dir}/records")
    run_count_report(spark, f"{tmp_dir}/records", f"{tmp_dir}/report")
    import glob

    (part,) = [p for p in glob.glob(f"{tmp_dir}/report/part-*") if not p.endswith(".crc")]
    with open(part) as f:
        assert f.read().splitlines() == ["AppException\t2", "Db ExceptionE-1\t1", "Total\t3"]
