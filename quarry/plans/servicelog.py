"""Named service-log queries over a data folder holding ``request_log`` and ``job_settings``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write outputs (reports, quarantine, partitioned tables) take their output
location as an argument; the query forms write under a fresh folder of the
session's checkpoint root and return the written result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cohorts
from quarry.operators import journeys as J
from quarry.operators import kpis as K
from quarry.operators import periods as P
from quarry.operators import servicelog as SL
from quarry.operators import sinks
from quarry.operators.pseudonyms import pseudonymised
from quarry.operators.upsert import read_target, upsert_new_keys
from quarry.session import new_work_dir, table_path
from quarry.sources.settings import JobSettings, load_settings
from quarry.sources.tables import read_lines, read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.parse_service_log(read_table(spark, data_dir, "request_log"))


def _ctx(spark: SparkSession, data_dir: str) -> tuple[DataFrame, JobSettings]:
    return _parsed(spark, data_dir), load_settings(spark, data_dir)


# ----------------------------------------------------------------------------------------
# Parsing


def parsed_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request-log line cut into its thirteen fields; short lines also written to a quarantine."""
    parsed = _parsed(spark, data_dir)
    sinks.write_table(SL.quarantined_lines(parsed), f"{new_work_dir(spark, 'parsed_service_log')}/quarantine")
    return parsed.select(*SL.PARSED_COLUMNS)


def client_info_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct client string: parsed flag and model, OS and app parts."""
    clients = SL.distinct_clients(_parsed(spark, data_dir))
    return SL.with_client_parts(clients).select("client_info", "parsed", "platform", "os", "app")


def _parsed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    clients = SL.distinct_clients(_parsed(spark, data_dir))
    return SL.with_client_parts(clients).where(F.col("parsed"))


def client_os_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsable client string: generation and raw OS name, version, build."""
    return SL.with_os_details(_parsed_clients(spark, data_dir)).select(
        "client_info", "generation", "os_name", "os_version", "os_build")


def client_os_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsable client string: OS type, major and full version."""
    df = SL.with_os_dimensions(SL.with_os_details(_parsed_clients(spark, data_dir)))
    return df.select("client_info", "os_type", "os_major", "os_full")


def client_device_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsable client string: model, device type, name, version and MAC flag."""
    df = SL.with_device_dimensions(_parsed_clients(spark, data_dir))
    return df.select("client_info", "model", "device_type", "device_name", "device_version", "has_mac")


def enriched_service_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the enriched event table of valid lines."""
    parsed, s = _ctx(spark, data_dir)
    out = new_work_dir(spark, "enriched_service_events")
    sinks.write_table(SL.enrich_events(parsed, s.label_marker, s.error_code), out)
    return spark.read.parquet(out)


# ----------------------------------------------------------------------------------------
# Report parts and report


def recover_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve RECOVER totals."""
    parsed, s = _ctx(spark, data_dir)
    return K.recover_totals(K.recover_lines(parsed, s.label_marker, s.error_code), s.metric_prefix)


def os_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct successful users per tag and OS level."""
    parsed, s = _ctx(spark, data_dir)
    return K.os_rollup(K.dimension_lines(parsed, s.label_marker, s.error_code), s.metric_prefix)


def device_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct successful users per tag and device level."""
    parsed, s = _ctx(spark, data_dir)
    return K.device_rollup(K.dimension_lines(parsed, s.label_marker, s.error_code), s.metric_prefix)


def enroll_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ENROLL totals the report computes and hides."""
    parsed, s = _ctx(spark, data_dir)
    return K.enroll_totals(K.enroll_lines(parsed, s.label_marker, s.error_code), s.metric_prefix)


def run_service_report(spark: SparkSession, request_log_path: str, settings: JobSettings,
                       out_dir: str, input_format: str = "parquet") -> DataFrame:
    """The scheduled batch report job.

    Reads the request log (a parquet line table, or raw text files with
    ``input_format="text"``) with an explicit schema, writes short lines to
    ``out_dir/quarantine``, the report as one ``metric<TAB>value`` text file
    sorted by metric to ``out_dir/report`` and returns the report rows.
    An invalid threshold fails the run before anything is read.
    """
    threshold = settings.least_dim_fact
    if isinstance(threshold, bool) or not isinstance(threshold, int):
        raise ValueError(f"LEAST_DIM_FACT must be a whole number, got {threshold!r}")
    lines = read_lines(spark, request_log_path, input_format)
    parsed = SL.parse_service_log(lines)
    sinks.write_table(SL.quarantined_lines(parsed), f"{out_dir}/quarantine")
    report = K.service_report(parsed, settings.label_marker, settings.error_code,
                              settings.metric_prefix, threshold)
    sinks.write_metrics_tsv(report, f"{out_dir}/report")
    return sinks.read_metrics_tsv(spark, f"{out_dir}/report")


def service_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole filtered service report, written as a sorted TSV file."""
    s = load_settings(spark, data_dir)
    return run_service_report(spark, table_path(data_dir, "request_log"), s,
                              new_work_dir(spark, "service_kpi_report"))


def service_kpi_report_rdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RECOVER-only variant report, written as ``(metric,value)`` lines."""
    parsed, s = _ctx(spark, data_dir)
    out = new_work_dir(spark, "service_kpi_report_rdd")
    report = K.rdd_style_report(parsed, s.label_marker, s.error_code, s.metric_prefix)
    sinks.write_table(report, f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    sinks.write_metric_tuples(written, f"{out}/report")
    return written


def service_kpi_report_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory report's result sets as ``(section, key, value)``."""
    parsed, s = _ctx(spark, data_dir)
    return K.exploratory_report(parsed, s.metric_prefix, s.error_code)


def recover_kpi_totals_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory variant's thirteen RECOVER totals."""
    parsed, s = _ctx(spark, data_dir)
    return K.exploratory_totals(parsed, s.metric_prefix, s.error_code)


# ----------------------------------------------------------------------------------------
# Exploratory dimension counts


def users_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per device generation over any-case recover lines."""
    return K.users_by(K.exploratory_client_lines(_parsed(spark, data_dir)), ["generation"])


def users_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed generation counts per device family."""
    return K.users_by_family(users_by_generation(spark, data_dir))


def mac_family_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed family counts over families containing mac."""
    return K.family_total(users_by_family(spark, data_dir))


def users_by_os_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per raw OS name over any-case recover lines."""
    return K.users_by(K.exploratory_client_lines(_parsed(spark, data_dir)), ["os_name"])


def users_by_os_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per raw OS name and version over any-case recover lines."""
    return K.users_by(K.exploratory_client_lines(_parsed(spark, data_dir)), ["os_name", "os_version"])


# ----------------------------------------------------------------------------------------
# Breakdowns and per-user views


def _recover(spark: SparkSession, data_dir: str) -> tuple[DataFrame, JobSettings]:
    parsed, s = _ctx(spark, data_dir)
    return K.recover_lines(parsed, s.label_marker, s.error_code), s


def outcome_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, (success line, failure line) pairs without building them."""
    recover, _ = _recover(spark, data_dir)
    return K.outcome_pairs(recover)


def users_with_both_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with both outcomes and their first and last event millis."""
    recover, _ = _recover(spark, data_dir)
    return K.users_with_both_outcomes(recover)


def recover_top_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, the ten users with the most RECOVER lines and their share of the day's lines."""
    recover, _ = _recover(spark, data_dir)
    return K.top_users_by(recover, "event_date", 10)


def user_recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user RECOVER activity."""
    recover, _ = _recover(spark, data_dir)
    return K.user_recovery_summary(recover)


def recovery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's recovery attempts in sessions: who gets in at last, after how many failures, and who gives up."""
    recover, _ = _recover(spark, data_dir)
    return J.recovery_sessions(recover)


def recovery_device_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which device generation to which users move when they recover, and how long after enrolling."""
    parsed, s = _ctx(spark, data_dir)
    return J.device_moves(K.flagged_valid_lines(parsed, s.label_marker, s.error_code).where(F.col("is_success")))


def recover_outcomes_by_os_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """RECOVER users and requests per OS type, outcomes side by side."""
    recover, _ = _recover(spark, data_dir)
    lines = SL.with_os_dimensions(SL.with_os_details(SL.with_client_parts(recover)))
    return K.outcome_breakdown(lines, ["os_type"]).drop("lines")


def recover_outcomes_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """RECOVER users and requests per device type, outcomes side by side."""
    recover, _ = _recover(spark, data_dir)
    lines = SL.with_device_dimensions(SL.with_client_parts(recover))
    return K.outcome_breakdown(lines, ["device_type"]).drop("lines")


def recover_outcomes_by_os_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """RECOVER users, requests and failure rate per OS type and major version, to spot failing releases.

    ``failure_rate`` is failed requests over all requests (weighted), null when
    there are no requests; unparsable client strings form the null group.
    """
    recover, _ = _recover(spark, data_dir)
    lines = SL.with_os_dimensions(SL.with_os_details(SL.with_client_parts(recover)))
    b = K.outcome_breakdown(lines, ["os_type", "os_major"])
    rate = F.when(F.col("requests") > 0, F.col("failed_requests") / F.col("requests")).cast("double")
    return b.select("os_type", "os_major", "users", "success_users", "failure_users", "requests",
                    "failed_requests", rate.alias("failure_rate"))


def recover_failures_by_error_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """RECOVER failures per exact error code."""
    recover, _ = _recover(spark, data_dir)
    b = K.outcome_breakdown(recover.where(~F.col("is_success")), ["error_code"])
    return b.select("error_code", "lines", "requests", "users")


def recover_users_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, distinct RECOVER users overall and by outcome, and requests."""
    recover, _ = _recover(spark, data_dir)
    b = K.outcome_breakdown(recover, ["label"])
    return b.select("label", "users", "success_users", "failure_users", "requests")


def os_device_user_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct successful RECOVER users per (OS type, device type) pair."""
    parsed, s = _ctx(spark, data_dir)
    dims = K.dimension_lines(parsed, s.label_marker, s.error_code)
    dims = dims.where((F.col("command_tag") == "RECOVER") & F.col("parsed"))
    return K.users_by(dims, ["os_type", "device_type"])


# ----------------------------------------------------------------------------------------
# Approximate distinct users


def recover_unique_users_approx(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimates of RECOVER users overall, succeeding and failing.

    Each estimate is a fixed-size mergeable sketch (``2^lg_k`` buckets, about
    0.4% standard error at ``lg_k=16``) built with partial aggregation, so no
    user ids are shuffled.
    """
    recover, _ = _recover(spark, data_dir)
    ok = F.col("is_success")
    uid = F.concat(F.lit("u"), F.coalesce(F.col("user_id"), F.lit("")))  # sketches pass over empty strings
    return recover.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(uid, lg_k)).cast("double").alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(ok, uid), lg_k)).cast("double").alias("success_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(~ok, uid), lg_k)).cast("double").alias("failure_users"))


def daily_recover_user_sketches(recover: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per event date, a mergeable HLL sketch of RECOVER users (union with ``hll_union_agg``)."""
    return recover.groupBy(F.coalesce(F.col("event_date"), F.lit("")).alias("event_date")).agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), F.coalesce(F.col("user_id"), F.lit(""))), lg_k).alias("users_sketch"))


def daily_recover_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct RECOVER users per event date from per-date sketches."""
    recover, _ = _recover(spark, data_dir)
    sketches = daily_recover_user_sketches(recover)
    return sketches.select("event_date", F.hll_sketch_estimate("users_sketch").cast("double").alias("users_estimate"))


# ----------------------------------------------------------------------------------------
# Daily report, quality counts, dedup load


def run_daily_report(parsed: DataFrame, settings: JobSettings, out_path: str) -> DataFrame:
    """Write the per-date RECOVER totals, one partition per date, replacing only those dates."""
    recover = K.recover_lines(parsed, settings.label_marker, settings.error_code)
    daily = K.recover_totals_by(recover, settings.metric_prefix, ["event_date"])
    sinks.overwrite_partitions(daily, out_path, ["event_date"])
    return daily


def daily_service_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RECOVER totals per event date, written date-partitioned."""
    parsed, s = _ctx(spark, data_dir)
    out = new_work_dir(spark, "daily_service_kpi_report")
    run_daily_report(parsed, s, out)
    back = spark.read.schema("metric string, value bigint, event_date string").parquet(out)
    return back.select(F.coalesce(F.col("event_date"), F.lit("")).alias("event_date"), "metric", "value")


def service_log_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines fail each input check."""
    parsed, s = _ctx(spark, data_dir)
    return K.quality_counts(parsed, s.label_marker)


def service_log_dedup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load request-log lines into a table keyed by (file_name, line_no), inserting only new keys; print how many."""
    source = read_table(spark, data_dir, "request_log")
    target = new_work_dir(spark, "service_log_dedup_upsert")
    print(f"rows inserted: {upsert_new_keys(source, target, ['file_name', 'line_no'])}")
    return read_target(spark, target, source.schema)


def recover_users_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct RECOVER users of every period of days, from the stored daily summaries."""
    parsed, s = _ctx(spark, data_dir)
    path = new_work_dir(spark, "recover_users_any_period")
    P.add_daily_users(K.recover_lines(parsed, s.label_marker, s.error_code), path)
    return P.users_of_all_periods(P.read_daily_users(spark, path))


def enrolment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each day of enrolment come back to recover, by days since."""
    parsed, s = _ctx(spark, data_dir)
    return cohorts.enrolment_cohorts(K.flagged_valid_lines(parsed, s.label_marker, s.error_code))


def pseudonymised_request_log(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """A written copy of the request log without user ids; a fresh secret is made unless one is given."""
    path = new_work_dir(spark, "pseudonymised_request_log")
    sinks.write_table(pseudonymised(read_table(spark, data_dir, "request_log"), secret or secrets.token_bytes(32)), path)
    return spark.read.parquet(path)
