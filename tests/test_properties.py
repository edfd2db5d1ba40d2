"""Property tests: parsers accept any text, and field counts agree with a direct cut of the lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import exceptions as E
from quarry.operators import servicelog as SL
from quarry.operators import vectors as V

# Alphabet biased towards the separators and markers the parsers look for.
PIECES = st.sampled_from(["\t", " ", "<", ">", ";", ",", ".", "%20", "%%", "))", "[", "]", ":", "Type-", "Type:",
                          "SEVERE", "Exception", "AppException", "RECOVER", "200", "svc.record", "é", "😀", "9", "x"])
LINE = st.lists(PIECES, max_size=40).map("".join)
BATCH = st.lists(LINE, min_size=1, max_size=30)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, values):
    rows = [("f/2024-01-01/x", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


@SETTINGS
@given(BATCH)
def test_service_log_parsing_accepts_any_line(spark, values):
    parsed = SL.parse_service_log(frame(spark, values))
    rows = SL.with_all_dimensions(parsed).orderBy("line_no").collect()
    for v, r in zip(values, rows):
        fields = v.rstrip("\t").split("\t")
        assert r["n_fields"] == len(fields)
        assert r["usable"] == (len(fields) >= 10)
        assert r["user_id"] == fields[0]
        if r["parsed"]:
            assert r["platform"] is not None and r["os"] is not None and r["app"] is not None


@SETTINGS
@given(BATCH)
def test_exception_and_libsvm_parsing_accept_any_line(spark, values):
    df = frame(spark, values)
    recs = E.extract_records(df, ["AppException"]).collect()
    none = E.severe_without_record(df, ["AppException"]).count()
    assert len(recs) + none == sum(1 for v in values if "SEVERE" in v)
    assert all(r["exception"] is not None for r in recs)
    points = V.parse_libsvm(df).collect()
    bad = V.invalid_libsvm(df).count()
    assert len(points) + bad == len(values)
    for p in points:
        assert p["indices"] == sorted(set(p["indices"])) and all(i >= 0 for i in p["indices"])


CLIENT_PIECES = st.sampled_from(["<", ">", " ", "  ", "%20", ";", ",", ".", "iPhone", "iPad", "iPod", "Mac", "iMac",
                                 "Apple", "Watch", "OS", "X", "TVOS", "PC", "8", "1", "10", "9", "é", "null", "\t"])
CLIENT = st.lists(CLIENT_PIECES, max_size=14).map("".join)


def _python_dims(client):
    """The client-string rules written directly in Python, for comparison."""
    ws = " \t\n\r\f\v"
    c = client.strip(ws)
    if len(c) < 2 or not (c.startswith("<") and c.endswith(">")):
        return None
    import re

    parts = re.split(r">[ \t\n\r\f\v]*<", c[1:-1].replace("%20", " "))
    if len(parts) != 3:
        return None
    platform, os_field, _ = parts
    p = os_field.split(";")
    name = p[0].strip(ws)
    version = p[1].strip(ws) if len(p) > 1 else None
    os_type = next((t for k, t in [("Mac", "OSX"), ("iPhone", "IOS"), ("Apple", "TVOS"), ("Watch", "WATCHOS")]
                    if k in name), "UNKNOWN")
    if version is None:
        major = full = None
    else:
        v = version.replace(".", "_").replace(" ", "_")
        vp = v.split("_")
        if "Mac" in name:
            major, full = "_".join(vp[:2]), (v + "_0" if len(vp) == 2 else v)
        else:
            major, full = vp[0], (v + "_0" if len(vp) == 1 else v)
    model = platform.upper().replace(",", "_")
    m = re.search(r"[0-9]", model)
    dname, dver = (model[:m.start()], model[m.start():]) if m else (model, None)
    dtype = next((t for k, t in [("IPAD", "IPAD"), ("IPOD", "IPOD"), ("IPHONE", "IPHONE"), ("MAC", "MAC"),
                                 ("IMAC", "MAC")] if model.startswith(k)), "UNKNOWN")
    return (os_type, major, full, dtype, dname, dver)


@SETTINGS
@given(st.lists(CLIENT, min_size=1, max_size=25))
def test_client_dimensions_match_direct_rules(spark, clients):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(clients)], "i int, client_info string")
    rows = SL.with_all_dimensions(df).orderBy("i").collect()
    for c, r in zip(clients, rows):
        want = _python_dims(c)
        got = None if not r["parsed"] else (r["os_type"], r["os_major"], r["os_full"], r["device_type"],
                                            r["device_name"], r["device_version"])
        assert got == want, c


EXC_PIECES = st.sampled_from(["SEVERE ", "INFO ", "app.AppException", "app.DbException", "Exception", "exception",
                              " - ", "Type: 7", "ClassName: c", "MethodName: m", "Description: d", "SeverName: s",
                              "ErrorDateTime: t", ", ", ",", "))", "(", "%%", "%%x", "[srv]", "[", "]", ": ",
                              "Type-E-1", "Type-", " text ", "é"])
EXC_LINE = st.lists(EXC_PIECES, max_size=30).map("".join)
CATEGORIES = ["AppException", "DbException"]


def _python_record(line):
    """The exception record rules written directly in Python, for comparison."""
    ws = " \t\n\r\f\v"
    if "SEVERE" not in line:
        return None
    cat = next((c for c in CATEGORIES if c in line), None)
    if cat is not None:
        pieces = line[line.index(cat):].split(",")
        out = {"exception": cat}
        for col, key in [("type", "Type"), ("error_time", "ErrorDateTime"), ("class_name", "ClassName"),
                         ("method_name", "MethodName"), ("description", "Description"), ("server_name", "SeverName")]:
            hit = next((p for p in pieces if key + ":" in p), None) if len(pieces) > 1 else None
            out[col] = None if hit is None else hit[hit.index(key + ":") + len(key) + 1:].strip(ws)
        return out
    if "exception" not in line and "Exception" not in line or "))" not in line:
        return None
    fields = line[line.index("))") + 2:].split("%%")
    if len(fields) < 14:
        return None
    import re

    m = re.match(r"^[ \t\n\r\f\v]*\[([^\]]*)\](.*)$", fields[13])
    if not m:
        return None
    rest = m.group(2)
    after = rest[rest.index(":") + 1:] if ":" in rest else None
    at = after.find("Type-") if after is not None else -1
    return {
        "exception": rest.split(":", 1)[0].strip(ws),
        "type": after[at + 5:].split(":", 1)[0].strip(ws) if at >= 0 else None,
        "error_time": fields[7].strip(ws), "class_name": fields[8].strip(ws), "method_name": fields[9].strip(ws),
        "description": None if after is None else (after[:at] if at >= 0 else after).strip(ws),
        "server_name": m.group(1).strip(ws),
    }


FIELD = st.lists(st.sampled_from(["x", " ", "[", "]", ":", "Type-", "E-1", "srv", "Exception", "é", ","]),
                 max_size=8).map("".join)
FIELD_13 = st.one_of(FIELD, st.builds(lambda pad, srv, rest: f"{pad}[{srv}]{rest}",
                                      st.sampled_from(["", " ", "\t"]), FIELD.map(lambda x: x.replace("]", "")),
                                      FIELD))
POSITIONAL_LINE = st.builds(
    lambda head, first, f13, more, tail: head + " SEVERE (T (p)) " + "%%".join([*first, f13, *more]) + tail,
    st.sampled_from(["2024-01-01 00:00:00,000", "x", ""]),
    st.lists(FIELD, min_size=12, max_size=13),
    FIELD_13,
    st.lists(FIELD, max_size=2),
    st.sampled_from(["", " Exception", " ]", "%%"]))


@SETTINGS
@given(st.lists(st.one_of(EXC_LINE, POSITIONAL_LINE), min_size=1, max_size=25))
def test_exception_records_match_direct_rules(spark, values):
    got = {r["line_no"]: {k: r[k] for k in ["exception", "type", "error_time", "class_name", "method_name",
                                            "description", "server_name"]}
           for r in E.extract_records(frame(spark, values), CATEGORIES).collect()}
    want = {i + 1: rec for i, v in enumerate(values) if (rec := _python_record(v)) is not None}
    assert got == want


NUM = st.sampled_from(["0", "1", "1.0", ".0", "-2", "3e2", "150.5", "n/a", "x", "1.", ""])
PAIR = st.builds(lambda i, v: f"{i}:{v}", st.sampled_from(["0", "1", "2", "3", "10", "a"]), NUM)
LIBSVM_LINE = st.builds(lambda pad, label, pairs, sep, tail: pad + label + "".join(sep + p for p in pairs) + tail,
                        st.sampled_from(["", " ", "  "]), NUM, st.lists(PAIR, max_size=4),
                        st.sampled_from([" ", "  "]), st.sampled_from(["", " ", "#"]))


def _python_libsvm(line):
    """The LIBSVM validity and parsing rules written directly in Python, for comparison."""
    import re

    number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    tok = re.split(" +", line.strip(" \t\n\r\f\v"))
    if len(tok) < 2 or not re.fullmatch(number, tok[0]):
        return None
    if not all(re.fullmatch(f"[0-9]+:{number}", p) for p in tok[1:]):
        return None
    idx = [int(p.split(":")[0]) for p in tok[1:]]
    if any(i <= 0 for i in idx) or idx != sorted(set(idx)):
        return None
    return float(tok[0]), [i - 1 for i in idx], [float(p.split(":")[1]) for p in tok[1:]]


@SETTINGS
@given(st.lists(LIBSVM_LINE, min_size=1, max_size=30))
def test_libsvm_parsing_matches_direct_rules(spark, values):
    got = {r["line_no"]: (r["label"], r["indices"], r["values"]) for r in V.parse_libsvm(frame(spark, values)).collect()}
    want = {i + 1: p for i, v in enumerate(values) if (p := _python_libsvm(v)) is not None}
    assert got == want
