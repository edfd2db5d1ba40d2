"""Service KPIs: unique users and weighted request counts by outcome and dimension.

Distinct counts are built in two steps instead of ``count(DISTINCT ...)`` over
several columns: lines are first aggregated to one row per (user, label) or
(dimension, user) with outcome flags and weight sums, then counted. Spark
aggregates partially on the map side before every shuffle, so a user that
holds a large share of all lines is collapsed to a handful of rows before any
exchange, and no ``Expand`` multiplies the input.

Metric names follow ``PREFIX.COMMAND.PART[.PART].UU|CNT``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import servicelog as S
from quarry.functions.exceptions import sql_string
from quarry.operators import servicelog as SL

METRIC_EXCLUDE = ("null", "NULL", "ENROLL")


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False))).cast("bigint")


def _sum_if(c: Column, w: Column) -> Column:
    return F.sum(F.when(c, w).otherwise(F.lit(0))).cast("bigint")


def metrics_from_row(row: DataFrame, names: dict[str, str]) -> DataFrame:
    """Unpivot a one-row frame into ``(metric, value)`` rows; ``names`` maps column to metric name."""
    parts = ", ".join(f"{sql_string(metric)}, CAST(`{col}` AS BIGINT)" for col, metric in names.items())
    return row.selectExpr(f"stack({len(names)}, {parts}) AS (metric, value)")


def drop_zero(metrics: DataFrame) -> DataFrame:
    """Drop metrics whose value is 0 or null."""
    return metrics.where(F.col("value") > 0)


# ----------------------------------------------------------------------------------------
# Lines


def flagged_valid_lines(parsed: DataFrame, label_marker: str, error_code: str) -> DataFrame:
    """Valid usable lines with outcome flags."""
    return SL.with_flags(SL.usable_lines(parsed), label_marker, error_code).where(F.col("is_valid"))


def recover_lines(parsed: DataFrame, label_marker: str, error_code: str) -> DataFrame:
    """Valid lines whose command contains RECOVER."""
    return flagged_valid_lines(parsed, label_marker, error_code).where(F.col("is_recover"))


def enroll_lines(parsed: DataFrame, label_marker: str, error_code: str) -> DataFrame:
    """Valid lines whose command contains ENROLL."""
    return flagged_valid_lines(parsed, label_marker, error_code).where(F.col("is_enroll"))


def dimension_lines(parsed: DataFrame, label_marker: str, error_code: str) -> DataFrame:
    """Valid successful lines with their client dimensions: the OS and device metric input."""
    lines = flagged_valid_lines(parsed, label_marker, error_code).where(F.col("is_success"))
    return SL.with_all_dimensions(lines)


def exploratory_recover_lines(parsed: DataFrame) -> DataFrame:
    """Usable lines whose command lower-cased is exactly ``recover``; nothing else is validated."""
    return SL.usable_lines(parsed).where(F.lower(F.col("command")) == "recover")


# ----------------------------------------------------------------------------------------
# RECOVER and ENROLL totals


def user_label_stats(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, user, label): outcome flags and weight sums (mergeable partial state)."""
    ok = F.col("is_success")
    fail = ~F.col("is_success")
    pc = F.col("is_pc_failure")
    w = F.col("weight")
    return lines.groupBy(*keys, "user_id", "label").agg(
        F.bool_or(ok).alias("ok"), F.bool_or(fail).alias("fail"), F.bool_or(pc).alias("pc"),
        F.sum(w).alias("w"), _sum_if(ok, w).alias("w_ok"), _sum_if(fail, w).alias("w_fail"),
        _sum_if(pc, w).alias("w_pc"))


def user_stats(per_label: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, user) from (keys, user, label) stats, with counts of (label, user) pairs."""
    return per_label.groupBy(*keys, "user_id").agg(
        F.bool_or("ok").alias("ok"), F.bool_or("fail").alias("fail"), F.bool_or("pc").alias("pc"),
        F.sum("w").alias("w"), F.sum("w_ok").alias("w_ok"), F.sum("w_fail").alias("w_fail"),
        F.sum("w_pc").alias("w_pc"),
        F.count("*").alias("pairs"), _count_if(F.col("ok")).alias("pairs_ok"),
        _count_if(F.col("fail")).alias("pairs_fail"))


def _totals_per_user(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Two-step aggregation: per (keys, user, label), then per (keys, user)."""
    return user_stats(user_label_stats(lines, keys), keys)


def _recover_total_columns() -> list[Column]:
    return [
        F.count("*").alias("uu"),
        F.sum("w").alias("cnt"),
        _count_if(F.col("ok")).alias("s_uu"), F.sum("w_ok").alias("s_cnt"),
        _count_if(F.col("fail")).alias("f_uu"), F.sum("w_fail").alias("f_cnt"),
        _count_if(F.col("pc")).alias("pc_uu"), F.sum("w_pc").alias("pc_cnt"),
        _count_if(F.col("ok") & F.col("fail")).alias("fs_uu"),
        F.sum("pairs").alias("rec_cnt"), F.sum("pairs_ok").alias("rec_s_uu"),
        F.sum("pairs_fail").alias("rec_f_uu"),
    ]


def recover_metric_names(prefix: str) -> dict[str, str]:
    """Column to metric name of the twelve RECOVER totals."""
    p = f"{prefix}.RECOVER"
    return {
        "uu": f"{p}.UU", "cnt": f"{p}.CNT",
        "s_uu": f"{p}.SUCCESS.UU", "s_cnt": f"{p}.SUCCESS.CNT",
        "f_uu": f"{p}.FAILURE.UU", "f_cnt": f"{p}.FAILURE.CNT",
        "pc_uu": f"{p}.PCFAILURE.UU", "pc_cnt": f"{p}.PCFAILURE.CNT",
        "fs_uu": f"{p}.FAILSUCCESS.UU",
        "rec_cnt": f"{p}.RECORD.CNT", "rec_s_uu": f"{p}.RECORD.SUCCESS.UU",
        "rec_f_uu": f"{p}.RECORD.FAILURE.UU",
    }


def recover_totals(recover: DataFrame, prefix: str) -> DataFrame:
    """The twelve RECOVER totals as ``(metric, value)``; zero-valued metrics are absent.

    UU are distinct users, CNT sums of weight, FAILSUCCESS users with both
    outcomes in any order, RECORD distinct (label, user) pairs.
    """
    return recover_totals_of_users(user_label_stats(recover), prefix)


def recover_totals_of_users(per_label: DataFrame, prefix: str) -> DataFrame:
    """The same totals from ``user_label_stats`` of all RECOVER lines."""
    row = user_stats(per_label).agg(*_recover_total_columns())
    return drop_zero(metrics_from_row(row, recover_metric_names(prefix)))


def recover_totals_by(recover: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """The RECOVER totals computed separately for each value of ``keys``; zeros absent."""
    per_key = _totals_per_user(recover, keys).groupBy(*keys).agg(*_recover_total_columns())
    names = recover_metric_names(prefix)
    parts = ", ".join(f"{sql_string(metric)}, CAST(`{col}` AS BIGINT)" for col, metric in names.items())
    key_sql = ", ".join(f"`{k}`" for k in keys)
    out = per_key.selectExpr(key_sql, f"stack({len(names)}, {parts}) AS (metric, value)")
    return drop_zero(out)


def enroll_totals(enroll: DataFrame, prefix: str) -> DataFrame:
    """ENROLL users overall, by outcome, and successful (label, user) pairs; zeros absent."""
    row = _totals_per_user(enroll).agg(
        F.count("*").alias("uu"), _count_if(F.col("ok")).alias("s_uu"),
        _count_if(F.col("fail")).alias("f_uu"), F.sum("pairs_ok").alias("rec_s_uu"))
    p = f"{prefix}.ENROLL"
    names = {"uu": f"{p}.UU", "s_uu": f"{p}.SUCCESS.UU", "f_uu": f"{p}.FAILURE.UU",
             "rec_s_uu": f"{p}.RECORD.SUCCESS.UU"}
    return drop_zero(metrics_from_row(row, names))


# ----------------------------------------------------------------------------------------
# OS and device rollups


def spell(c: str) -> Column:
    """Column ``c`` with a null spelled ``null``."""
    return F.coalesce(F.col(c), F.lit("null"))


def _dotted(*parts: Column) -> Column:
    """Parts joined by dots; null when any part is null."""
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("."), p)
    return out


def os_metric_names(prefix: str) -> Column:
    """Array of the three OS metric names of a dimension line (null entries for null parts)."""
    base = _dotted(F.lit(prefix), F.col("command_tag"), F.lit("OS"), F.col("os_type"))
    return F.array(
        F.concat(base, F.lit(".UU")),
        F.concat(_dotted(base, F.col("os_major")), F.lit(".UU")),
        F.concat(_dotted(base, F.col("os_full")), F.lit(".UU")),
    )


def device_metric_names(prefix: str) -> Column:
    """Array of the device metric names of a dimension line.

    Type level, name level (which merges with the type level when name equals
    type) and name plus version for models without MAC that have a version.
    """
    base = _dotted(F.lit(prefix), F.col("command_tag"), F.lit("DVC"))
    with_version = F.when(~F.col("has_mac") & F.col("device_version").isNotNull(),
                          F.concat(_dotted(base, F.col("device_name"), F.col("device_version")), F.lit(".UU")))
    return F.array(
        F.concat(_dotted(base, F.col("device_type")), F.lit(".UU")),
        F.concat(_dotted(base, F.col("device_name")), F.lit(".UU")),
        with_version,
    )


def distinct_users_per_metric(lines: DataFrame, names: Column) -> DataFrame:
    """Explode metric names per line and count distinct users per name."""
    facts = lines.select(F.explode(names).alias("metric"), "user_id").where(F.col("metric").isNotNull())
    return facts.groupBy("metric").agg(F.count_distinct("user_id").cast("bigint").alias("value"))


def os_rollup(dim_lines: DataFrame, prefix: str) -> DataFrame:
    """Distinct successful users per tag by OS type, type + major, type + full version."""
    return distinct_users_per_metric(dim_lines, os_metric_names(prefix))


def device_rollup(dim_lines: DataFrame, prefix: str) -> DataFrame:
    """Distinct successful users per tag by device type, name and name + version."""
    return distinct_users_per_metric(dim_lines, device_metric_names(prefix))


# ----------------------------------------------------------------------------------------
# Report filters


def filter_metric_names(metrics: DataFrame, exclude: Sequence[str] = METRIC_EXCLUDE) -> DataFrame:
    """Drop metrics whose name contains any of ``exclude``."""
    cond = F.lit(True)
    for x in exclude:
        cond = cond & ~F.col("metric").contains(x)
    return metrics.where(cond)


def filter_metric_threshold(metrics: DataFrame, threshold: int) -> DataFrame:
    """Keep metrics strictly above ``threshold`` (which must be a whole number)."""
    if isinstance(threshold, bool) or not isinstance(threshold, int):
        raise ValueError(f"threshold must be a whole number, got {threshold!r}")
    return metrics.where(F.col("value") > F.lit(threshold))


TOTALS_GROUP = "\u0000totals"


def report_lines(parsed: DataFrame, label_marker: str, error_code: str) -> DataFrame:
    """Valid lines with outcome flags, successful ones also with their client dimensions."""
    flagged = flagged_valid_lines(parsed, label_marker, error_code)
    # Only successful lines feed the dimensions; a null client string makes every
    # parsing expression short-circuit on the others.
    flagged = flagged.withColumn("client_info", F.when(F.col("is_success"), F.col("client_info")))
    return SL.with_all_dimensions(flagged)


def report_stats(parsed: DataFrame, label_marker: str, error_code: str, prefix: str) -> DataFrame:
    """What the service report counts, as one row per (group, user, label): mergeable partial state.

    Each valid line is exploded into the groups it counts in: the totals group
    (RECOVER lines, keyed by user and label) and its dimension metric names
    (successful lines, keyed by user).
    """
    valid = report_lines(parsed, label_marker, error_code)
    dims = F.filter(F.concat(os_metric_names(prefix), device_metric_names(prefix)), lambda m: m.isNotNull())
    groups = F.concat(
        F.when(F.col("is_recover"), F.array(F.lit(TOTALS_GROUP))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("is_success"), dims).otherwise(F.array().cast("array<string>")))
    facts = valid.select(F.explode(groups).alias("group"), "user_id", "label", "is_success", "is_pc_failure", "weight")
    facts = facts.withColumn("label", F.when(F.col("group") == TOTALS_GROUP, F.col("label")))
    return user_label_stats(facts, ["group"])


def report_metrics(stats: DataFrame, prefix: str) -> DataFrame:
    """RECOVER totals and OS and device rollups from ``report_stats`` of all lines.

    One two-step aggregation serves all groups: per (group, user), then per group, with map-side partial
    aggregation before each shuffle.
    """
    stats = user_stats(stats, ["group"]).groupBy("group").agg(*_recover_total_columns())
    # One projection turns each group row into its metric rows, so the
    # aggregation has a single consumer and the input is scanned once.
    names = recover_metric_names(prefix)
    total_rows = F.array(*[F.struct(F.lit(metric).alias("metric"), F.col(col).cast("bigint").alias("value"))
                           for col, metric in names.items()])
    dim_row = F.array(F.struct(F.col("group").alias("metric"), F.col("uu").cast("bigint").alias("value")))
    rows = stats.select(F.inline(F.when(F.col("group") == TOTALS_GROUP, total_rows).otherwise(dim_row)))
    return drop_zero(rows)


def service_report(parsed: DataFrame, label_marker: str, error_code: str, prefix: str,
                   threshold: int) -> DataFrame:
    """The filtered service report: RECOVER totals and OS and device rollups.

    ENROLL totals and ENROLL-tagged rows are dropped by the name filter, like
    any name containing ``null``; then only values above ``threshold`` stay.
    """
    return filtered_report(report_metrics(report_stats(parsed, label_marker, error_code, prefix), prefix), threshold)


def filtered_report(metrics: DataFrame, threshold: int) -> DataFrame:
    """The metrics that the service report shows."""
    return filter_metric_threshold(filter_metric_names(metrics), threshold)


# ----------------------------------------------------------------------------------------
# The same metrics, kept current as lines arrive

REQUEST_SUMS = ["cnt", "s_cnt", "f_cnt", "pc_cnt"]


def counted_metrics(flagged: DataFrame, prefix: str, dims: Column | None = None) -> DataFrame:
    """The metrics in which each user counts, as one row per (user, label) with weight sums: mergeable partial state.

    Every distinct count of the report is a number of users, named in rows with an empty label, or of
    (user, label) pairs. ``dims`` is an array of the names of a successful line's dimension metrics.
    """
    names, recover, ok = recover_metric_names(prefix), F.col("is_recover"), F.col("is_success")
    when = {"uu": recover, "s_uu": recover & ok, "f_uu": recover & ~ok, "pc_uu": recover & F.col("is_pc_failure")}
    of_user = F.array(*[F.when(c, F.lit(names[k])) for k, c in when.items()])
    if dims is not None:
        of_user = F.concat(of_user, F.when(ok, dims).otherwise(F.array().cast("array<string>")))
    of_pair = F.array(*[F.when(when[k], F.lit(names[n])) for k, n in {"uu": "rec_cnt", "s_uu": "rec_s_uu", "f_uu": "rec_f_uu"}.items()])
    sums = [F.when(c, F.col("weight")).otherwise(F.lit(0)).cast("bigint").alias(k) for k, c in zip(REQUEST_SUMS, when.values(), strict=True)]
    none = [F.lit(0).cast("bigint").alias(k) for k in REQUEST_SUMS]
    rows = flagged.select("user_id", F.inline(F.array(
        F.struct(F.lit("").alias("label"), F.array_compact(of_user).alias("metrics"), *sums),
        F.struct(F.col("label"), F.array_compact(of_pair).alias("metrics"), *none))))
    # A set of equal lists stays small, however many lines a user has.
    return _per_user_and_label(rows.where(F.size("metrics") > 0), F.collect_set("metrics"))


def merged_counted_metrics(parts: DataFrame) -> DataFrame:
    """One row per (user, label) from several sets of ``counted_metrics``."""
    return _per_user_and_label(parts, F.collect_list("metrics"))


def _per_user_and_label(rows: DataFrame, lists: Column) -> DataFrame:
    return rows.groupBy("user_id", "label").agg(
        F.array_distinct(F.flatten(lists)).alias("metrics"), *[F.sum(c).alias(c) for c in REQUEST_SUMS])


def metric_changes(now: DataFrame, before: DataFrame, prefix: str) -> DataFrame:
    """By how much new lines raise each metric, as ``(metric, value)``.

    Both are ``counted_metrics``: ``now`` of the new lines, ``before`` of all earlier lines of their users.
    A user raises a metric only when first counted in it.
    """
    names, nothing = recover_metric_names(prefix), F.array().cast("array<string>")
    rows = now.withColumn("known", nothing).unionByName(before.select(
        "user_id", "label", nothing.alias("metrics"), F.col("metrics").alias("known"), *[F.lit(0).cast("bigint").alias(c) for c in REQUEST_SUMS]))
    per_key = rows.groupBy("user_id", "label").agg(
        F.flatten(F.collect_list("metrics")).alias("metrics"), F.flatten(F.collect_list("known")).alias("known"),
        *[F.sum(c).alias(c) for c in REQUEST_SUMS]).where(F.size("metrics") > 0)

    def with_both(metrics: Column) -> Column:
        both = F.array_contains(metrics, names["s_uu"]) & F.array_contains(metrics, names["f_uu"])
        return F.when(both, F.array_append(metrics, F.lit(names["fs_uu"]))).otherwise(metrics)

    first = F.array_except(with_both(F.concat("metrics", "known")), with_both(F.col("known")))
    raised = F.concat(F.transform(first, lambda m: F.struct(m.alias("metric"), F.lit(1).cast("bigint").alias("value"))),
                      F.array(*[F.struct(F.lit(names[c]).alias("metric"), F.col(c).alias("value")) for c in REQUEST_SUMS]))
    return summed_metrics(drop_zero(per_key.select(F.inline(raised))))


def summed_metrics(parts: DataFrame) -> DataFrame:
    """One row per metric from several sets of ``metric_changes``."""
    return parts.groupBy("metric").agg(F.sum("value").alias("value"))


# ----------------------------------------------------------------------------------------
# The second (RECOVER-only, join-based) report variant


def rdd_style_report(parsed: DataFrame, label_marker: str, error_code: str, prefix: str) -> DataFrame:
    """Report over valid lines whose command is exactly RECOVER.

    FAILSUCCESS is the number of (success line, failure line) pairs per user,
    summed without building the pairs, and always present. RECORD.CNT counts
    lines whose label contains ``record``; RECORD.SUCCESS/FAILURE.UU count users.
    Device-name rows exist only for models containing MAC; a null part of a
    parsable client string is spelled ``null``. No name or threshold filter.
    """
    lines = flagged_valid_lines(parsed, label_marker, error_code).where(F.col("command") == "RECOVER")
    ok, fail, pc = F.col("is_success"), ~F.col("is_success"), F.col("is_pc_failure")
    rec = F.coalesce(F.col("label").contains("record"), F.lit(False))
    w = F.col("weight")
    per_user = lines.groupBy("user_id").agg(
        F.count_if(ok).alias("n_ok"), F.count_if(fail).alias("n_fail"), F.bool_or(pc).alias("pc"),
        F.sum(w).alias("w"), _sum_if(ok, w).alias("w_ok"), _sum_if(fail, w).alias("w_fail"),
        _sum_if(pc, w).alias("w_pc"), F.count_if(rec).alias("n_rec"),
        F.bool_or(rec & ok).alias("rec_ok"), F.bool_or(rec & fail).alias("rec_fail"))
    row = per_user.agg(
        F.count("*").alias("uu"), F.sum("w").alias("cnt"),
        _count_if(F.col("n_ok") > 0).alias("s_uu"), F.sum("w_ok").alias("s_cnt"),
        _count_if(F.col("n_fail") > 0).alias("f_uu"), F.sum("w_fail").alias("f_cnt"),
        _count_if(F.col("pc")).alias("pc_uu"), F.sum("w_pc").alias("pc_cnt"),
        F.coalesce(F.sum(F.col("n_ok") * F.col("n_fail")), F.lit(0)).alias("fs_uu"),
        F.sum("n_rec").alias("rec_cnt"), _count_if(F.col("rec_ok")).alias("rec_s_uu"),
        _count_if(F.col("rec_fail")).alias("rec_f_uu"))
    names = recover_metric_names(prefix)
    totals = metrics_from_row(row, names).where(
        (F.col("value") > 0) | (F.col("metric") == names["fs_uu"]))

    dims = SL.with_all_dimensions(lines.where(ok)).where(F.col("parsed"))
    os_base = _dotted(F.lit(prefix), F.lit("RECOVER"), F.lit("OS"), spell("os_type"))
    dvc_base = _dotted(F.lit(prefix), F.lit("RECOVER"), F.lit("DVC"))
    names_col = F.array(
        F.concat(os_base, F.lit(".UU")),
        F.concat(_dotted(os_base, spell("os_major")), F.lit(".UU")),
        F.concat(_dotted(os_base, spell("os_full")), F.lit(".UU")),
        F.concat(_dotted(dvc_base, spell("device_type")), F.lit(".UU")),
        F.when(F.col("has_mac"), F.concat(_dotted(dvc_base, spell("device_name")), F.lit(".UU"))),
        F.when(~F.col("has_mac"),
               F.concat(_dotted(dvc_base, spell("device_name"), spell("device_version")), F.lit(".UU"))),
    )
    return totals.unionByName(distinct_users_per_metric(dims, names_col))


# ----------------------------------------------------------------------------------------
# The exploratory variant


def alt_weight(c: Column) -> Column:
    """Field 12 read as a number, 0 when absent or not numeric."""
    return F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"), F.lit(0)).cast("bigint")


def exploratory_totals(parsed: DataFrame, prefix: str, error_code: str) -> DataFrame:
    """The exploratory RECOVER totals (the twelve metric names), zeros included, none on empty input.

    Any-case ``recover`` commands, no validity checks, success only for a
    response of exactly 200, the alternative weight field, exact error code,
    and FAILSUCCESS as the number of (success line, failure line) pairs.
    """
    lines = exploratory_recover_lines(parsed)
    ok = F.coalesce(F.col("response") == S.SUCCESS_CODE, F.lit(False))
    fail = ~ok
    pc = fail & F.coalesce(F.col("error_code") == error_code, F.lit(False))
    rec = F.coalesce(F.col("label").contains("record"), F.lit(False))
    w = alt_weight(F.col("alt_weight_text"))
    per_user = lines.groupBy("user_id").agg(
        F.count("*").alias("n"), F.count_if(ok).alias("n_ok"), F.count_if(fail).alias("n_fail"),
        F.bool_or(pc).alias("pc"), F.sum(w).alias("w"), _sum_if(ok, w).alias("w_ok"),
        _sum_if(fail, w).alias("w_fail"), _sum_if(pc, w).alias("w_pc"), _sum_if(rec, w).alias("w_rec"),
        F.bool_or(rec & ok).alias("rec_ok"), F.bool_or(rec & fail).alias("rec_fail"))
    row = per_user.agg(
        F.count("*").alias("uu"), F.sum("w").alias("cnt"),
        _count_if(F.col("n_ok") > 0).alias("s_uu"), F.sum("w_ok").alias("s_cnt"),
        _count_if(F.col("n_fail") > 0).alias("f_uu"), F.sum("w_fail").alias("f_cnt"),
        F.sum(F.col("n_ok") * F.col("n_fail")).alias("fs_uu"),
        _count_if(F.col("pc")).alias("pc_uu"), F.sum("w_pc").alias("pc_cnt"),
        F.sum("w_rec").alias("rec_cnt"), _count_if(F.col("rec_ok")).alias("rec_s_uu"),
        _count_if(F.col("rec_fail")).alias("rec_f_uu"))
    # Every metric appears, zeros included, as long as there is at least one line.
    row = row.where(F.col("uu") > 0)
    return metrics_from_row(row, recover_metric_names(prefix)).select(
        "metric", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))


def exploratory_client_lines(parsed: DataFrame) -> DataFrame:
    """Exploratory recover lines whose client string parses, with OS details."""
    lines = SL.with_client_parts(exploratory_recover_lines(parsed)).where(F.col("parsed"))
    return SL.with_os_details(lines)


def users_by(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct users per key combination."""
    return lines.groupBy(*keys).agg(F.count_distinct("user_id").cast("bigint").alias("users"))


def users_by_family(by_generation: DataFrame) -> DataFrame:
    """Sum generation counts by family, the first run of ASCII letters (null when none)."""
    fam = F.nullif(F.regexp_extract(F.col("generation"), "[A-Za-z]+", 0), F.lit(""))
    return by_generation.groupBy(fam.alias("family")).agg(F.sum("users").cast("bigint").alias("users"))


def family_total(by_family: DataFrame, needle: str = "mac") -> DataFrame:
    """One row: summed family counts over families containing ``needle`` in any case; 0 if none."""
    hit = F.coalesce(F.lower(F.col("family")).contains(needle.lower()), F.lit(False))
    return by_family.agg(F.coalesce(F.sum(F.when(hit, F.col("users"))), F.lit(0)).cast("bigint").alias("users"))


def exploratory_report(parsed: DataFrame, prefix: str, error_code: str) -> DataFrame:
    """The exploratory report's printed result sets as one ``(section, key, value)`` table.

    Sections: ``totals`` (the exploratory totals), ``generation``, ``family``,
    ``mac_total``, ``os_name`` and ``os_version`` (distinct users over recover
    lines of any outcome). The per-key distinct counts come from one
    aggregation over one scan: each line is exploded into its (section, key)
    pairs; family and Mac figures are sums over the generation rows.
    """
    totals = exploratory_totals(parsed, prefix, error_code).select(
        F.lit("totals").alias("section"), F.col("metric").alias("key"), "value")
    lines = exploratory_client_lines(parsed)
    version_key = F.concat_ws(";", F.col("os_name"), F.coalesce(F.col("os_version"), F.lit("null")))
    keyed = lines.select(F.inline(F.array(
        F.struct(F.lit("generation").alias("section"), F.col("generation").alias("key")),
        F.struct(F.lit("os_name").alias("section"), F.col("os_name").alias("key")),
        F.struct(F.lit("os_version").alias("section"), version_key.alias("key")),
    )), "user_id")
    counts = keyed.groupBy("section", "key").agg(F.count_distinct("user_id").cast("bigint").alias("value"))
    # Each generation row also adds its count to its family and, for Mac families, to the Mac total.
    family = F.nullif(F.regexp_extract(F.col("key"), "[A-Za-z]+", 0), F.lit(""))
    is_mac = F.coalesce(F.lower(family).contains("mac"), F.lit(False))
    row = F.struct(F.col("section"), F.col("key"), F.col("value"))
    derived = F.when(F.col("section") == "generation", F.array(
        row,
        F.struct(F.lit("family").alias("section"), family.alias("key"), F.col("value")),
        F.struct(F.lit("mac_total").alias("section"), F.lit("mac").alias("key"),
                 F.when(is_mac, F.col("value")).otherwise(F.lit(0)).cast("bigint").alias("value")),
    )).otherwise(F.array(row))
    sections = (counts.select(F.inline(derived)).groupBy("section", "key")
                .agg(F.sum("value").cast("bigint").alias("value")))
    return totals.unionByName(sections)


# ----------------------------------------------------------------------------------------
# Breakdowns


def outcome_breakdown(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: lines, users, success_users, failure_users, requests, failed_requests.

    Aggregated per (key, user) first so each distinct count is a plain count.
    """
    ok = F.col("is_success")
    w = F.col("weight")
    per_user = lines.groupBy(*keys, "user_id").agg(
        F.count("*").alias("n"), F.bool_or(ok).alias("ok"), F.bool_or(~ok).alias("fail"),
        F.sum(w).alias("w"), _sum_if(~ok, w).alias("w_fail"))
    return per_user.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count("*").cast("bigint").alias("users"),
        _count_if(F.col("ok")).alias("success_users"),
        _count_if(F.col("fail")).alias("failure_users"),
        F.sum("w").cast("bigint").alias("requests"),
        F.sum("w_fail").cast("bigint").alias("failed_requests"))


def outcome_pairs(recover: DataFrame) -> DataFrame:
    """Per user with both outcomes: success lines, failure lines and their product."""
    ok = F.col("is_success")
    per_user = recover.groupBy("user_id").agg(
        F.count_if(ok).cast("bigint").alias("successes"), F.count_if(~ok).cast("bigint").alias("failures"))
    return (per_user.where((F.col("successes") > 0) & (F.col("failures") > 0))
            .withColumn("pairs", F.col("successes") * F.col("failures")))


def users_with_both_outcomes(recover: DataFrame) -> DataFrame:
    """Users with a success and a failure in any order, with first and last event millis."""
    ok = F.col("is_success")
    millis = S.millis_or_null(F.col("event_millis"))
    per_user = recover.groupBy("user_id").agg(
        F.bool_or(ok).alias("ok"), F.bool_or(~ok).alias("fail"),
        F.min(millis).alias("first_millis"), F.max(millis).alias("last_millis"))
    return per_user.where(F.col("ok") & F.col("fail")).select("user_id", "first_millis", "last_millis")


def top_users_by(recover: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Per value of ``key``, the ``k`` users with the most lines, ties by user id, with their share.

    Lines are counted per (key, user) with map-side partial counts; the
    ``row_number() <= k`` filter lets Spark keep only a per-task top-k for each
    key before the shuffle, so a key with millions of users never reaches a
    single task whole.
    """
    per_user = recover.groupBy(key, "user_id").agg(F.count("*").cast("bigint").alias("lines"))
    ranked = per_user.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(F.col("lines").desc(), F.col("user_id"))))
    top = ranked.where(F.col("rank") <= k)
    totals = per_user.groupBy(key).agg(F.sum("lines").cast("bigint").alias("key_lines"))
    return top.join(totals, key).select(
        key, F.col("rank").cast("int").alias("rank"), "user_id", "lines",
        (F.col("lines") / F.col("key_lines")).alias("share"))


def user_recovery_summary(recover: DataFrame) -> DataFrame:
    """Per user: lines, requests, successes, failures, distinct labels, first and last date."""
    ok = F.col("is_success")
    date = F.nullif(F.col("event_date"), F.lit(""))
    per_label = recover.groupBy("user_id", "label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w"), F.count_if(ok).alias("s"),
        F.count_if(~ok).alias("f"), F.min(date).alias("d0"), F.max(date).alias("d1"))
    return per_label.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("lines"), F.sum("w").cast("bigint").alias("requests"),
        F.sum("s").cast("bigint").alias("successes"), F.sum("f").cast("bigint").alias("failures"),
        F.count("*").cast("bigint").alias("labels"),
        F.min("d0").alias("first_date"), F.max("d1").alias("last_date"))


# ----------------------------------------------------------------------------------------
# Input validation


QUALITY_REASONS = ["too_few_fields", "no_label_marker", "empty_response", "other_command",
                   "unparsable_client", "bad_weight", "late_line", "repeated_line"]


def quality_counts(parsed: DataFrame, label_marker: str) -> DataFrame:
    """Lines failing each input check; every reason present, 0 when none.

    Reasons other than ``too_few_fields`` apply to usable lines only; a line
    counts under every reason that applies; ``repeated_line`` counts rows
    beyond the first per (file_name, line_no).
    """
    u = F.col("usable")
    file_date = F.nullif(F.regexp_extract(F.col("file_name"), r"(\d{4}-\d{2}-\d{2})", 1), F.lit(""))
    cp = S.client_parts(F.col("client_info"))
    checks = {
        "too_few_fields": ~u,
        "no_label_marker": u & ~F.coalesce(F.col("label").contains(label_marker), F.lit(False)),
        "empty_response": u & F.coalesce(F.length(F.col("response")) == 0, F.lit(True)),
        "other_command": u & ~F.coalesce(F.col("command").contains("ENROLL") | F.col("command").contains("RECOVER"), F.lit(False)),
        "unparsable_client": u & ~cp["parsed"],
        "bad_weight": u & ~S.all_digits(F.col("weight_text")),
        "late_line": u & F.coalesce(F.col("event_date") < file_date, F.lit(False)),
    }
    per_key = parsed.groupBy("file_name", "line_no").agg(
        F.count("*").alias("copies"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in checks.items()])
    row = per_key.agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in checks],
                      F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_line"))
    parts = ", ".join(f"'{k}', CAST(`{k}` AS BIGINT)" for k in QUALITY_REASONS)
    return row.selectExpr(f"stack({len(QUALITY_REASONS)}, {parts}) AS (reason, lines)")
