"""Column expressions for the tab-separated service request log.

All functions return native Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python on the executors.

Line layout (0-based tab-separated fields): 0 user id, 1 label, 2 event date,
3 event type, 4 response code, 5 command, 6 client string
``<model> <os;version;build> <app>``, 7 reserved, 8 error code, 9 agent,
10 event time in epoch milliseconds, 11 weight, 12 alternative weight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions of a service-log line, in line order.
FIELD_POSITIONS = {
    "user_id": 0,
    "label": 1,
    "event_date": 2,
    "event_type": 3,
    "response": 4,
    "command": 5,
    "client_info": 6,
    "error_code": 8,
    "agent": 9,
    "event_millis": 10,
    "weight_text": 11,
    "alt_weight_text": 12,
}

MIN_USABLE_FIELDS = 10
SUCCESS_CODE = "200"
UNPARSABLE_CLIENT = "null"

# Operating-system type by the first substring found in the OS name, in this order.
OS_TYPE_RULES = [("Mac", "OSX"), ("iPhone", "IOS"), ("Apple", "TVOS"), ("Watch", "WATCHOS")]
OS_TYPE_DEFAULT = "UNKNOWN"

# Device type by the prefix of the upper-cased model, in this order.
DEVICE_TYPE_RULES = [("IPAD", "IPAD"), ("IPOD", "IPOD"), ("IPHONE", "IPHONE"), ("MAC", "MAC"), ("IMAC", "MAC")]
DEVICE_TYPE_DEFAULT = "UNKNOWN"


# Whitespace removed by strip_ws: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITESPACE))


def line_fields(value: Column) -> Column:
    """Fields of a line: trailing tabs removed, then split on tab, text kept exactly."""
    return F.split(F.rtrim(value, F.lit("\t")), "\t")


def is_short_line(value: Column) -> Column:
    """A line with too few fields to use."""
    return F.size(line_fields(value)) < MIN_USABLE_FIELDS


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (0-based), null beyond the end."""
    return F.get(fields, pos)


def all_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def whole_number_or_zero(c: Column) -> Column:
    """ASCII-digit text as a bigint, else 0 (absent, empty, ``x``, ``-1``)."""
    return F.when(all_digits(c), F.coalesce(c.try_cast("bigint"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")


def millis_or_null(c: Column) -> Column:
    """ASCII-digit epoch milliseconds as bigint, else null."""
    return F.when(all_digits(c), c.try_cast("bigint"))


def is_valid_line(label: Column, response: Column, command: Column, label_marker: str) -> Column:
    """A line the report uses: label holds the marker, a response, an ENROLL or RECOVER command."""
    return F.coalesce(
        label.contains(label_marker)
        & (F.length(response) > 0)
        & (command.contains("ENROLL") | command.contains("RECOVER")),
        F.lit(False))


def is_success(response: Column) -> Column:
    """Success: the response contains 200 (so 1200 and ' 200' succeed)."""
    return F.coalesce(response.contains(SUCCESS_CODE), F.lit(False))


def command_tag(command: Column) -> Column:
    """ENROLL when the command equals ENROLL ignoring case, else RECOVER."""
    return F.when(F.lower(command) == "enroll", F.lit("ENROLL")).otherwise(F.lit("RECOVER"))


# ----------------------------------------------------------------------------------------
# Client string <model> <os;version;build> <app>


def client_parts(client_info: Column) -> Column:
    """Struct ``(parsed, platform, os, app)`` of a client string.

    Trimmed; unparsable when empty, ``null`` or not wrapped in ``<`` ``>``.
    Otherwise the outer brackets go, ``%20`` becomes a space and the rest is
    split on ``>`` + optional whitespace + ``<``; exactly three parts parse.
    """
    c = strip_ws(client_info)
    return _parts_struct(c, _client_split(c))


def client_stages(client_info: Column) -> list[tuple[str, Column]]:
    """The steps of :func:`client_parts` as named columns, for staged projection.

    Staging keeps Spark from inlining the trimmed text and its split into every
    consumer, so each is evaluated once per row.
    """
    return [
        ("_ct", strip_ws(client_info)),
        ("_cs", _client_split(F.col("_ct"))),
        ("_cp", _parts_struct(F.col("_ct"), F.col("_cs"))),
    ]


def _client_split(c: Column) -> Column:
    inner = F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit("%20"), F.lit(" "))
    return F.split(inner, r">\s*<")


def _parts_struct(c: Column, parts: Column) -> Column:
    wrapped = F.coalesce((F.length(c) >= 2) & c.startswith("<") & c.endswith(">"), F.lit(False))
    parsed = wrapped & (F.size(parts) == 3)
    return F.struct(
        parsed.alias("parsed"),
        F.when(parsed, F.get(parts, 0)).alias("platform"),
        F.when(parsed, F.get(parts, 1)).alias("os"),
        F.when(parsed, F.get(parts, 2)).alias("app"),
    )


def generation(platform: Column) -> Column:
    """Model up to its first comma (the device generation), trimmed."""
    return strip_ws(F.substring_index(platform, ",", 1))


def os_details(os: Column) -> Column:
    """Struct ``(os_name, os_version, os_build)``: the ``;`` parts of the OS field, trimmed."""
    p = F.split(os, ";")
    return F.struct(
        strip_ws(F.get(p, 0)).alias("os_name"),
        strip_ws(F.get(p, 1)).alias("os_version"),
        strip_ws(F.get(p, 2)).alias("os_build"),
    )


def os_type(os_name: Column) -> Column:
    """OS type by the first rule whose text the OS name contains (case-sensitive)."""
    expr = F.lit(OS_TYPE_DEFAULT)
    for needle, label in reversed(OS_TYPE_RULES):
        expr = F.when(os_name.contains(needle), F.lit(label)).otherwise(expr)
    return F.when(os_name.isNotNull(), expr)


def os_versions(os_name: Column, os_version: Column) -> Column:
    """Struct ``(os_major, os_full)`` from the raw version.

    Dots and spaces become ``_``. For a Mac OS name a two-part version gains
    ``_0`` and the major version is the first two parts; otherwise the major is
    the first part and a one-part version gains ``_0``. No version gives nulls.
    """
    v = F.translate(os_version, ". ", "__")
    parts = F.split(v, "_", -1)
    n = F.size(parts)
    is_mac = F.coalesce(os_name.contains("Mac"), F.lit(False))
    mac_full = F.when(n == 2, F.concat(v, F.lit("_0"))).otherwise(v)
    mac_major = F.array_join(F.slice(parts, 1, 2), "_")
    other_full = F.when(n == 1, F.concat(v, F.lit("_0"))).otherwise(v)
    other_major = F.get(parts, 0)
    return F.struct(
        F.when(os_version.isNotNull(), F.when(is_mac, mac_major).otherwise(other_major)).alias("os_major"),
        F.when(os_version.isNotNull(), F.when(is_mac, mac_full).otherwise(other_full)).alias("os_full"),
    )


def device_model(platform: Column) -> Column:
    """Upper-cased model with every comma replaced by ``_``."""
    return F.replace(F.upper(platform), F.lit(","), F.lit("_"))


def device_dims(model: Column) -> Column:
    """Struct ``(device_type, device_name, device_version, has_mac)`` of an upper-cased model.

    The name is the model up to its first ASCII digit and the version the rest
    from that digit on (null when there is no digit).
    """
    name = F.regexp_extract(model, "^[^0-9]*", 0)
    version = F.when(model.rlike("[0-9]"), F.regexp_extract(model, "(?s)[0-9].*", 0))
    dtype = F.lit(DEVICE_TYPE_DEFAULT)
    for prefix, label in reversed(DEVICE_TYPE_RULES):
        dtype = F.when(model.startswith(prefix), F.lit(label)).otherwise(dtype)
    present = model.isNotNull()
    return F.struct(
        F.when(present, dtype).alias("device_type"),
        F.when(present, name).alias("device_name"),
        F.when(present, version).alias("device_version"),
        F.when(present, model.contains("MAC")).alias("has_mac"),
    )
