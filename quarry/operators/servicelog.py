"""Service request log: cutting lines into fields and enriching them with dimensions.

Everything here is a narrow (no-shuffle) projection of native expressions, so
parsing fuses with the parquet scan in one code-generated stage and Catalyst
can still push later filters on the raw ``value`` column down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import servicelog as S

PARSED_COLUMNS = ["file_name", "line_no", "n_fields", "usable", "user_id", "label", "event_date",
                  "event_type", "response", "command", "client_info", "error_code", "agent",
                  "event_millis", "weight_text", "alt_weight_text", "weight"]


def parse_service_log(lines: DataFrame) -> DataFrame:
    """One row per line with the named fields, ``n_fields``, ``usable`` and ``weight``.

    Trailing tabs are dropped before fields are counted; a field beyond the end
    is null; ``usable`` means at least ten fields; ``weight`` is field 11 when it
    is all ASCII digits, else 0.

    The field array comes out of a one-element ``explode``: predicates on the
    fields then stay above the generator instead of being pushed into the scan
    filter with the split inlined once per field, so each line is split once.
    """
    split = lines.select("file_name", "line_no",
                         F.explode(F.array(S.line_fields(F.col("value")))).alias("_f"))
    f = F.col("_f")
    cols = [F.col("file_name"), F.col("line_no")]
    cols.append(F.size(f).cast("int").alias("n_fields"))
    cols.append((F.size(f) >= S.MIN_USABLE_FIELDS).alias("usable"))
    for name, pos in S.FIELD_POSITIONS.items():
        cols.append(S.field(f, pos).alias(name))
    parsed = split.select(*cols)
    return parsed.withColumn("weight", S.whole_number_or_zero(F.col("weight_text")))


def usable_lines(parsed: DataFrame) -> DataFrame:
    """Lines with at least ten fields."""
    return parsed.where(F.col("usable"))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines too short to use, identified by file and line."""
    return parsed.where(~F.col("usable")).select("file_name", "line_no", "n_fields")


def with_flags(parsed: DataFrame, label_marker: str, error_code: str) -> DataFrame:
    """Add ``is_valid``, ``is_success``, ``is_recover``, ``is_enroll``, ``command_tag`` and ``is_pc_failure``."""
    label, response, command = F.col("label"), F.col("response"), F.col("command")
    ok = S.is_success(response)
    return parsed.select(
        "*",
        S.is_valid_line(label, response, command, label_marker).alias("is_valid"),
        ok.alias("is_success"),
        F.coalesce(command.contains("RECOVER"), F.lit(False)).alias("is_recover"),
        F.coalesce(command.contains("ENROLL"), F.lit(False)).alias("is_enroll"),
        S.command_tag(command).alias("command_tag"),
        (~ok & F.coalesce(F.col("error_code").contains(error_code), F.lit(False))).alias("is_pc_failure"),
    )


def with_client_parts(df: DataFrame, col: str = "client_info") -> DataFrame:
    """Add ``parsed``, ``platform``, ``os`` and ``app`` from the client string.

    The trimmed string and its parts are computed in their own projections so
    each is evaluated once per row.
    """
    staged = S.client_stages(F.col(col))
    out = df
    for name, expr in staged:
        out = out.withColumn(name, expr)
    return out.select("*", "_cp.*").drop(*[n for n, _ in staged])


def with_os_details(df: DataFrame) -> DataFrame:
    """Add ``generation``, ``os_name``, ``os_version``, ``os_build`` (needs client parts)."""
    return (df.withColumn("generation", S.generation(F.col("platform")))
              .withColumn("_od", S.os_details(F.col("os")))
              .select("*", "_od.*").drop("_od"))


def with_os_dimensions(df: DataFrame) -> DataFrame:
    """Add ``os_type``, ``os_major``, ``os_full`` (needs OS details)."""
    return (df.withColumn("os_type", S.os_type(F.col("os_name")))
              .withColumn("_ov", S.os_versions(F.col("os_name"), F.col("os_version")))
              .select("*", "_ov.*").drop("_ov"))


def with_device_dimensions(df: DataFrame) -> DataFrame:
    """Add ``model``, ``device_type``, ``device_name``, ``device_version``, ``has_mac`` (needs client parts)."""
    return (df.withColumn("model", S.device_model(F.col("platform")))
              .withColumn("_dd", S.device_dims(F.col("model")))
              .select("*", "_dd.*").drop("_dd"))


def with_all_dimensions(df: DataFrame) -> DataFrame:
    """Client parts, OS details and dimensions, device dimensions."""
    return (df.transform(with_client_parts).transform(with_os_details)
              .transform(with_os_dimensions).transform(with_device_dimensions))


def enrich_events(parsed: DataFrame, label_marker: str, error_code: str) -> DataFrame:
    """Every valid line with outcome, tag, weight and OS and device dimensions.

    Dimensions are computed for every valid line (failures too); all six are
    null when the client string is unparsable or absent.
    """
    valid = with_flags(usable_lines(parsed), label_marker, error_code).where(F.col("is_valid"))
    dims = with_all_dimensions(valid)
    return dims.select(
        "file_name", "line_no", "user_id", "label", "command", "response", "error_code", "weight",
        "is_success", "is_recover", "is_enroll", "command_tag", "is_pc_failure",
        "os_type", "os_major", "os_full", "device_type", "device_name", "device_version")


def distinct_clients(parsed: DataFrame) -> DataFrame:
    """Distinct client strings of usable lines (absent field 6 contributes nothing)."""
    return usable_lines(parsed).where(F.col("client_info").isNotNull()).select("client_info").distinct()
