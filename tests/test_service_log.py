"""Service-log parsing, client dimensions and KPI definitions on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import kpis as K
from quarry.operators import servicelog as SL
from quarry.sources.settings import parse_whole_number

PREFIX = "SVC"
MARKER = "svc.record"
CODE = "-6015"
GOOD_CLIENT = "<iPhone8,1> <iPhone OS;9.2;B> <a>"


def line(user="1001", label="svc.record.a1", response="200", command="RECOVER", client=GOOD_CLIENT,
         error="0", weight="1", alt="3", millis="1704067200000", date="2024-01-01", extra_tabs=""):
    """One made-up service-log line in the 13-field layout."""
    fields = [user, label, date, "", response, command, client, "", error, "agent/1", millis, weight, alt]
    return "\t".join(fields) + extra_tabs


def lines_df(spark, values):
    rows = [("svc/2024-01-01/c0.tsv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def metrics(df) -> dict:
    return {r["metric"]: r["value"] for r in df.collect()}


def test_field_counts_and_weights(spark):
    vals = [
        line(),
        "\t".join(["u", "svc.record.x", "d", "", "200", "RECOVER", GOOD_CLIENT, "", "0"]),   # 9 fields
        "\t".join(["u", "svc.record.x", "d", "", "200", "RECOVER", GOOD_CLIENT, "", "0", "ag"]),  # 10 fields
        "\t".join(["u", "svc.record.x", "d", "", "200", "RECOVER", GOOD_CLIENT, "", "0", "ag", "1"]),  # 11
        line(extra_tabs="\t\t"),
        line(weight="x"), line(weight="-1"), line(weight=""), line(weight="12"),
        "",
    ]
    rows = SL.parse_service_log(lines_df(spark, vals)).orderBy("line_no").collect()
    assert [r["n_fields"] for r in rows] == [13, 9, 10, 11, 13, 13, 13, 13, 13, 1]
    assert [r["usable"] for r in rows] == [True, False, True, True, True, True, True, True, True, False]
    assert rows[2]["weight_text"] is None and rows[2]["weight"] == 0
    assert [r["weight"] for r in rows[5:9]] == [0, 0, 0, 12]
    assert rows[4]["alt_weight_text"] == "3"


@pytest.mark.parametrize("client,os_dims,dev_dims", [
    ("<iPhone8,1> <iPhone OS;9.2;B> <a>", ("IOS", "9", "9_2"), ("IPHONE", "IPHONE", "8_1")),
    ("<iPod7,1><iPhone%20OS;8.4.1;B><a>", ("IOS", "8", "8_4_1"), ("IPOD", "IPOD", "7_1")),
    ("<iPad5,3> <iPhone OS;9;B> <a>", ("IOS", "9", "9_0"), ("IPAD", "IPAD", "5_3")),
    ("<MacBookPro8,1> <Mac OS X;10.11.2;B> <a>", ("OSX", "10_11", "10_11_2"), ("MAC", "MACBOOKPRO", "8_1")),
    ("<iMac16,2> <Mac OS X;10.10;B> <a>", ("OSX", "10_10", "10_10_0"), ("MAC", "IMAC", "16_2")),
    ("<AppleTV5,3> <Apple TVOS;9.1;B> <a>", ("TVOS", "9", "9_1"), ("UNKNOWN", "APPLETV", "5_3")),
    ("<Watch1,2> <Watch OS;2.1;B> <a>", ("WATCHOS", "2", "2_1"), ("UNKNOWN", "WATCH", "1_2")),
    ("<PC> <Windows;6.1;B> <a>", ("UNKNOWN", "6", "6_1"), ("UNKNOWN", "PC", None)),
    ("<iPad6,11> <iPhone OS;9.3;B> <a>", ("IOS", "9", "9_3"), ("IPAD", "IPAD", "6_11")),
    ("  <iPhone8,1>  <iPhone OS;9.2;B>  <a>  ", ("IOS", "9", "9_2"), ("IPHONE", "IPHONE", "8_1")),
    ("<iPhone8,1> <iPhone OS> <a>", ("IOS", None, None), ("IPHONE", "IPHONE", "8_1")),
    ("", (None, None, None), (None, None, None)),
    ("null", (None, None, None), (None, None, None)),
    ("garbled", (None, None, None), (None, None, None)),
    ("<a> <b>", (None, None, None), (None, None, None)),
    ("<a> <b> <c", (None, None, None), (None, None, None)),
])
def test_client_dimensions(spark, client, os_dims, dev_dims):
    df = spark.createDataFrame([(client,)], "client_info string")
    r = SL.with_all_dimensions(df).first()
    assert (r["os_type"], r["os_major"], r["os_full"]) == os_dims
    assert (r["device_type"], r["device_name"], r["device_version"]) == dev_dims


def test_client_parts_keep_case_and_spaces(spark):
    df = spark.createDataFrame([("<iPhone8,1><iPhone%20OS;8.4.1;B> <a>",)], "client_info string")
    r = SL.with_client_parts(df).first()
    assert (r["parsed"], r["platform"], r["os"], r["app"]) == (True, "iPhone8,1", "iPhone OS;8.4.1;B", "a")


def _totals(spark, vals):
    parsed = SL.parse_service_log(lines_df(spark, vals))
    return metrics(K.recover_totals(K.recover_lines(parsed, MARKER, CODE), PREFIX))


def test_outcomes_and_both_outcome_users(spark):
    vals = ([line(user="7", response="200")] * 2 + [line(user="7", response="409", error="-6015")] * 3
            + [line(user="8", response="1200"), line(user="9", response=" 200", command="RECOVER_V2"),
               line(user="10", response="409", error="-60150"), line(user="11", response=""),
               line(user="12", label="svc.other.a"), line(user="13", command="STATUS")])
    m = _totals(spark, vals)
    assert m["SVC.RECOVER.UU"] == 4
    assert m["SVC.RECOVER.SUCCESS.UU"] == 3
    assert m["SVC.RECOVER.FAILURE.UU"] == 2
    assert m["SVC.RECOVER.PCFAILURE.UU"] == 2
    assert m["SVC.RECOVER.FAILSUCCESS.UU"] == 1
    assert m["SVC.RECOVER.CNT"] == 8
    parsed = SL.parse_service_log(lines_df(spark, vals))
    pairs = {r["user_id"]: r["pairs"] for r in K.outcome_pairs(K.recover_lines(parsed, MARKER, CODE)).collect()}
    assert pairs == {"7": 6}


def test_record_pairs_count_labels_per_user(spark):
    vals = [line(user="1", label="svc.record.a"), line(user="1", label="svc.record.b"),
            line(user="1", label="svc.record.b", response="409")]
    m = _totals(spark, vals)
    assert m["SVC.RECOVER.RECORD.CNT"] == 2
    assert m["SVC.RECOVER.RECORD.SUCCESS.UU"] == 2
    assert m["SVC.RECOVER.RECORD.FAILURE.UU"] == 1
    assert m["SVC.RECOVER.UU"] == 1


def test_totals_identities_and_doubling(spark, small_dir):
    from quarry.sources.tables import read_table

    raw = read_table(spark, small_dir, "request_log")
    one = metrics(K.recover_totals(K.recover_lines(SL.parse_service_log(raw), MARKER, CODE), PREFIX))
    two = metrics(K.recover_totals(K.recover_lines(SL.parse_service_log(raw.unionAll(raw)), MARKER, CODE), PREFIX))
    p = "SVC.RECOVER."
    assert one[p + "UU"] == one[p + "SUCCESS.UU"] + one[p + "FAILURE.UU"] - one[p + "FAILSUCCESS.UU"]
    assert one[p + "CNT"] == one[p + "SUCCESS.CNT"] + one[p + "FAILURE.CNT"]
    for k, v in one.items():
        assert two[k] == (2 * v if k.endswith(".CNT") and "RECORD" not in k else v), k


def test_partitioning_does_not_change_results(spark, small_dir):
    from quarry.sources.tables import read_table

    raw = read_table(spark, small_dir, "request_log")
    a = metrics(K.service_report(SL.parse_service_log(raw), MARKER, CODE, PREFIX, 0))
    b = metrics(K.service_report(SL.parse_service_log(raw.repartition(7)), MARKER, CODE, PREFIX, 0))
    assert a == b and a


def test_empty_input_gives_no_report_rows(spark):
    assert K.service_report(SL.parse_service_log(lines_df(spark, [])), MARKER, CODE, PREFIX, 0).count() == 0


def test_threshold_is_strict_and_must_be_whole(spark):
    vals = [line(user="0", weight="2"), line(user="1"), line(user="2")]
    parsed = SL.parse_service_log(lines_df(spark, vals))
    rep = metrics(K.service_report(parsed, MARKER, CODE, PREFIX, 3))
    assert "SVC.RECOVER.UU" not in rep
    assert rep["SVC.RECOVER.CNT"] == 4
    with pytest.raises(ValueError):
        parse_whole_number("LEAST_DIM_FACT", "1.5")
    with pytest.raises(ValueError):
        K.filter_metric_threshold(parsed.select(F.lit("m").alias("metric"), F.lit(1).alias("value")), 1.5)


def test_device_name_equal_to_type_is_one_row(spark):
    vals = [line(user="1", client="<iPhone8,1> <iPhone OS;9.2;B> <a>"),
            line(user="2", client="<iPhone9,1> <iPhone OS;10.1;B> <a>"),
            line(user="3", client="<MacBookPro8,1> <Mac OS X;10.11.2;B> <a>")]
    parsed = SL.parse_service_log(lines_df(spark, vals))
    m = metrics(K.device_rollup(K.dimension_lines(parsed, MARKER, CODE), PREFIX))
    assert m["SVC.RECOVER.DVC.IPHONE.UU"] == 2
    assert m["SVC.RECOVER.DVC.IPHONE.8_1.UU"] == 1
    assert m["SVC.RECOVER.DVC.MAC.UU"] == 1 and m["SVC.RECOVER.DVC.MACBOOKPRO.UU"] == 1
    assert not any(k.startswith("SVC.RECOVER.DVC.MACBOOKPRO.8") for k in m)


def test_enroll_rows_hidden_from_report(spark):
    vals = [line(user="1", command="ENROLL"), line(user="2", command="ENROLL_RECOVER")]
    parsed = SL.parse_service_log(lines_df(spark, vals))
    assert metrics(K.enroll_totals(K.enroll_lines(parsed, MARKER, CODE), PREFIX))["SVC.ENROLL.UU"] == 2
    rep = metrics(K.service_report(parsed, MARKER, CODE, PREFIX, 0))
    assert rep and not any("ENROLL" in k for k in rep)
    assert rep["SVC.RECOVER.UU"] == 1


def test_exploratory_weight_and_exact_matches(spark):
    vals = [line(user="1", command="recover", alt="5"), line(user="1", command="Recover", response="1200", alt="2"),
            line(user="2", command="RECOVER_V2", alt="9"), line(user="3", command="RECOVER", label="x", alt="x",
                                                             response="409", error="-6015")]
    m = metrics(K.exploratory_totals(SL.parse_service_log(lines_df(spark, vals)), PREFIX, CODE))
    assert m["SVC.RECOVER.UU"] == 2 and m["SVC.RECOVER.CNT"] == 7
    assert m["SVC.RECOVER.SUCCESS.UU"] == 1 and m["SVC.RECOVER.FAILURE.UU"] == 2
    assert m["SVC.RECOVER.FAILSUCCESS.UU"] == 1 and m["SVC.RECOVER.PCFAILURE.UU"] == 1
    assert len(m) == 12


def test_rdd_variant_keeps_zero_failsuccess_and_null_parts(spark):
    vals = [line(user="1", client="<iPhone8,1> <iPhone OS> <a>"), line(user="2", client="<PC> <Windows;6.1;B> <a>")]
    m = metrics(K.rdd_style_report(SL.parse_service_log(lines_df(spark, vals)), MARKER, CODE, PREFIX))
    assert m["SVC.RECOVER.FAILSUCCESS.UU"] == 0
    assert m["SVC.RECOVER.OS.IOS.null.UU"] == 1
    assert m["SVC.RECOVER.DVC.PC.null.UU"] == 1


def test_quality_reasons_all_present(spark):
    vals = [line(), line(), "banner", line(label="x"), line(response=""), line(command="STATUS"),
            line(client="garbled"), line(weight="x"), line(date="2023-12-31")]
    df = lines_df(spark, vals).unionAll(lines_df(spark, vals[:1]))
    got = {r["reason"]: r["lines"] for r in K.quality_counts(SL.parse_service_log(df), MARKER).collect()}
    assert got == {"too_few_fields": 1, "no_label_marker": 1, "empty_response": 1, "other_command": 1,
                   "unparsable_client": 1, "bad_weight": 1, "late_line": 1, "repeated_line": 1}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_exploratory_report_agrees_with_its_parts(spark, dataset):
    import os

    from conftest import data_root
    from quarry.plans import servicelog as P

    d = os.path.join(data_root(), dataset)
    rep = {(r["section"], r["key"]): r["value"] for r in P.service_kpi_report_exploratory(spark, d).collect()}
    assert {k: v for (s, k), v in rep.items() if s == "generation"} == \
        {r["generation"]: r["users"] for r in P.users_by_generation(spark, d).collect()}
    assert {k: v for (s, k), v in rep.items() if s == "family"} == \
        {r["family"]: r["users"] for r in P.users_by_family(spark, d).collect()}
    assert rep.get(("mac_total", "mac"), 0) == P.mac_family_total(spark, d).first()["users"]
    assert {k: v for (s, k), v in rep.items() if s == "os_name"} == \
        {r["os_name"]: r["users"] for r in P.users_by_os_name(spark, d).collect()}
    assert {k: v for (s, k), v in rep.items() if s == "totals"} == \
        {r["metric"]: r["value"] for r in P.recover_kpi_totals_exploratory(spark, d).collect()}
