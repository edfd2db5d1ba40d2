"""Reference SQL (DuckDB dialect) stating what the queries compute, for cross-checks in tests.

Each constant is one self-contained query over the raw tables registered as
views under their table names. The shared fragments below (settings, line
parsing, client parsing, exception parsing) are spelled once and composed
into the per-query statements. Queries without an exact SQL statement
(approximate counts, seeded splits, fitted regressions, streams' restart
behaviour) have no entry; their tests check properties instead.
"""

from __future__ import annotations

# ----------------------------------------------------------------------------------------
# Shared fragments

SETTINGS = r"""settings AS (
  SELECT
    max(CASE WHEN setting = 'label_marker' THEN value END) AS label_marker,
    max(CASE WHEN setting = 'metric_prefix' THEN trim(value) END) AS prefix,
    max(CASE WHEN setting = 'error_code' THEN trim(value) END) AS error_code,
    max(CASE WHEN setting = 'LEAST_DIM_FACT' THEN CAST(trim(value) AS BIGINT) END) AS least_dim_fact,
    max(CASE WHEN setting = 'search_word' THEN trim(value) END) AS search_word,
    max(CASE WHEN setting = 'stream_lang' THEN trim(value) END) AS stream_lang,
    max(CASE WHEN setting = 'num_features' THEN CAST(trim(value) AS INTEGER) END) AS num_features,
    list_filter(list_transform(string_split(max(CASE WHEN setting = 'track_keywords' THEN value END), ','),
                               lambda k: lower(trim(k))), lambda k: length(k) > 0) AS keywords,
    list_filter(list_transform(string_split(max(CASE WHEN setting = 'ExceptionNames' THEN value END), ','),
                               lambda k: trim(k)), lambda k: length(k) > 0) AS categories
  FROM job_settings)"""

PARSED = r"""parsed AS (
  SELECT file_name, line_no, len(f) AS n_fields, len(f) >= 10 AS usable,
    f[1] AS user_id, f[2] AS label, f[3] AS event_date, f[4] AS event_type, f[5] AS response,
    f[6] AS command, f[7] AS client_info, f[9] AS error_code, f[10] AS agent, f[11] AS event_millis,
    f[12] AS weight_text, f[13] AS alt_weight_text,
    CAST(CASE WHEN regexp_full_match(f[12], '[0-9]+') THEN coalesce(TRY_CAST(f[12] AS BIGINT), 0) ELSE 0 END AS BIGINT) AS weight
  FROM (SELECT file_name, line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM request_log))"""

FLAGGED = r"""flagged AS (
  SELECT p.*, contains(p.response, '200') AS ok,
    coalesce(NOT contains(p.response, '200') AND contains(p.error_code, s.error_code), false) AS pc,
    contains(p.command, 'RECOVER') AS is_recover, contains(p.command, 'ENROLL') AS is_enroll,
    CASE WHEN lower(p.command) = 'enroll' THEN 'ENROLL' ELSE 'RECOVER' END AS tag
  FROM parsed p, settings s
  WHERE p.usable AND contains(p.label, s.label_marker) AND length(p.response) > 0
    AND (contains(p.command, 'ENROLL') OR contains(p.command, 'RECOVER')))"""

RECOVER = "rec AS (SELECT * FROM flagged WHERE is_recover)"


def _ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


CLIENT_COLUMNS = rf"""
    {_ws('client_info')} AS c_trim,
    c_trim LIKE '<%>' AS c_wrapped,
    regexp_split_to_array(replace(substr(c_trim, 2, length(c_trim) - 2), '%20', ' '), '>\s*<') AS c_parts,
    coalesce(c_wrapped AND len(c_parts) = 3, false) AS parsed,
    CASE WHEN parsed THEN c_parts[1] END AS platform,
    CASE WHEN parsed THEN c_parts[2] END AS os,
    CASE WHEN parsed THEN c_parts[3] END AS app,
    {_ws("split_part(platform, ',', 1)")} AS generation,
    string_split(os, ';') AS os_p,
    {_ws('os_p[1]')} AS os_name, {_ws('os_p[2]')} AS os_version, {_ws('os_p[3]')} AS os_build,
    CASE WHEN os_name IS NULL THEN NULL WHEN contains(os_name, 'Mac') THEN 'OSX'
         WHEN contains(os_name, 'iPhone') THEN 'IOS' WHEN contains(os_name, 'Apple') THEN 'TVOS'
         WHEN contains(os_name, 'Watch') THEN 'WATCHOS' ELSE 'UNKNOWN' END AS os_type,
    translate(os_version, '. ', '__') AS v_t,
    string_split(v_t, '_') AS v_p,
    CASE WHEN os_version IS NULL THEN NULL WHEN contains(os_name, 'Mac') THEN array_to_string(v_p[1:2], '_')
         ELSE v_p[1] END AS os_major,
    CASE WHEN os_version IS NULL THEN NULL
         WHEN contains(os_name, 'Mac') THEN (CASE WHEN len(v_p) = 2 THEN v_t || '_0' ELSE v_t END)
         ELSE (CASE WHEN len(v_p) = 1 THEN v_t || '_0' ELSE v_t END) END AS os_full,
    replace(upper(platform), ',', '_') AS model,
    CASE WHEN model IS NULL THEN NULL WHEN starts_with(model, 'IPAD') THEN 'IPAD'
         WHEN starts_with(model, 'IPOD') THEN 'IPOD' WHEN starts_with(model, 'IPHONE') THEN 'IPHONE'
         WHEN starts_with(model, 'MAC') OR starts_with(model, 'IMAC') THEN 'MAC' ELSE 'UNKNOWN' END AS device_type,
    regexp_extract(model, '^([^0-9]*)', 1) AS device_name,
    nullif(regexp_extract(model, '^[^0-9]*([0-9].*)$', 1), '') AS device_version,
    contains(model, 'MAC') AS has_mac"""

DIM_LINES = f"dim AS (SELECT f.*, {CLIENT_COLUMNS} FROM flagged f WHERE f.ok)"

CLIENTS = f"""clients AS (
  SELECT client_info, {CLIENT_COLUMNS}
  FROM (SELECT DISTINCT client_info FROM parsed WHERE usable AND client_info IS NOT NULL))"""

EXPLORATORY = f"""xrec AS (SELECT p.*, {CLIENT_COLUMNS} FROM parsed p
  WHERE p.usable AND lower(p.command) = 'recover')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE = (SETTINGS, PARSED, FLAGGED)

# ----------------------------------------------------------------------------------------
# Service log


PARSED_SERVICE_LOG_SQL = _with(PARSED) + "SELECT * FROM parsed"

CLIENT_INFO_PARTS_SQL = _with(PARSED, CLIENTS) + "SELECT client_info, parsed, platform, os, app FROM clients"

CLIENT_OS_DETAILS_SQL = _with(PARSED, CLIENTS) + (
    "SELECT client_info, generation, os_name, os_version, os_build FROM clients WHERE parsed")

CLIENT_OS_DIMENSIONS_SQL = _with(PARSED, CLIENTS) + (
    "SELECT client_info, os_type, os_major, os_full FROM clients WHERE parsed")

CLIENT_DEVICE_DIMENSIONS_SQL = _with(PARSED, CLIENTS) + (
    "SELECT client_info, model, device_type, device_name, device_version, has_mac FROM clients WHERE parsed")

ENRICHED_SERVICE_EVENTS_SQL = _with(*BASE) + f"""
SELECT file_name, line_no, user_id, label, command, response, error_code, weight,
  ok AS is_success, is_recover, is_enroll, tag AS command_tag, pc AS is_pc_failure,
  os_type, os_major, os_full, device_type, device_name, device_version
FROM (SELECT f.*, {CLIENT_COLUMNS} FROM flagged f)"""

_RECOVER_TOTALS_BODY = """
SELECT s.prefix || '.' || k AS metric, CAST(v AS BIGINT) AS value FROM (
  SELECT 'RECOVER.UU' AS k, count(DISTINCT user_id) AS v FROM rec
  UNION ALL SELECT 'RECOVER.CNT', sum(weight) FROM rec
  UNION ALL SELECT 'RECOVER.SUCCESS.UU', count(DISTINCT user_id) FILTER (WHERE ok) FROM rec
  UNION ALL SELECT 'RECOVER.SUCCESS.CNT', sum(weight) FILTER (WHERE ok) FROM rec
  UNION ALL SELECT 'RECOVER.FAILURE.UU', count(DISTINCT user_id) FILTER (WHERE NOT ok) FROM rec
  UNION ALL SELECT 'RECOVER.FAILURE.CNT', sum(weight) FILTER (WHERE NOT ok) FROM rec
  UNION ALL SELECT 'RECOVER.PCFAILURE.UU', count(DISTINCT user_id) FILTER (WHERE pc) FROM rec
  UNION ALL SELECT 'RECOVER.PCFAILURE.CNT', sum(weight) FILTER (WHERE pc) FROM rec
  UNION ALL SELECT 'RECOVER.FAILSUCCESS.UU', count(*) FROM
    (SELECT user_id FROM rec GROUP BY user_id HAVING bool_or(ok) AND bool_or(NOT ok))
  UNION ALL SELECT 'RECOVER.RECORD.CNT', count(*) FROM (SELECT DISTINCT label, user_id FROM rec)
  UNION ALL SELECT 'RECOVER.RECORD.SUCCESS.UU', count(*) FROM (SELECT DISTINCT label, user_id FROM rec WHERE ok)
  UNION ALL SELECT 'RECOVER.RECORD.FAILURE.UU', count(*) FROM (SELECT DISTINCT label, user_id FROM rec WHERE NOT ok)
) t, settings s WHERE v > 0"""

RECOVER_KPI_TOTALS_SQL = _with(*BASE, RECOVER) + _RECOVER_TOTALS_BODY

_OS_ROLLUP_BODY = """
SELECT metric, CAST(count(DISTINCT user_id) AS BIGINT) AS value FROM (
  SELECT s.prefix || '.' || tag || '.OS.' || os_type || '.UU' AS metric, user_id FROM dim, settings s
  UNION ALL SELECT s.prefix || '.' || tag || '.OS.' || os_type || '.' || os_major || '.UU', user_id FROM dim, settings s
  UNION ALL SELECT s.prefix || '.' || tag || '.OS.' || os_type || '.' || os_full || '.UU', user_id FROM dim, settings s
) WHERE metric IS NOT NULL GROUP BY metric"""

_DEVICE_ROLLUP_BODY = """
SELECT metric, CAST(count(DISTINCT user_id) AS BIGINT) AS value FROM (
  SELECT s.prefix || '.' || tag || '.DVC.' || device_type || '.UU' AS metric, user_id FROM dim, settings s
  UNION ALL SELECT s.prefix || '.' || tag || '.DVC.' || device_name || '.UU', user_id FROM dim, settings s
  UNION ALL SELECT CASE WHEN NOT has_mac AND device_version IS NOT NULL
      THEN s.prefix || '.' || tag || '.DVC.' || device_name || '.' || device_version || '.UU' END, user_id
    FROM dim, settings s
) WHERE metric IS NOT NULL GROUP BY metric"""

OS_USER_ROLLUP_SQL = _with(*BASE, DIM_LINES) + _OS_ROLLUP_BODY
DEVICE_USER_ROLLUP_SQL = _with(*BASE, DIM_LINES) + _DEVICE_ROLLUP_BODY

ENROLL_KPI_TOTALS_SQL = _with(*BASE, "enr AS (SELECT * FROM flagged WHERE is_enroll)") + """
SELECT s.prefix || '.' || k AS metric, CAST(v AS BIGINT) AS value FROM (
  SELECT 'ENROLL.UU' AS k, count(DISTINCT user_id) AS v FROM enr
  UNION ALL SELECT 'ENROLL.SUCCESS.UU', count(DISTINCT user_id) FILTER (WHERE ok) FROM enr
  UNION ALL SELECT 'ENROLL.FAILURE.UU', count(DISTINCT user_id) FILTER (WHERE NOT ok) FROM enr
  UNION ALL SELECT 'ENROLL.RECORD.SUCCESS.UU', count(*) FROM (SELECT DISTINCT label, user_id FROM enr WHERE ok)
) t, settings s WHERE v > 0"""

SERVICE_KPI_REPORT_SQL = _with(*BASE, RECOVER, DIM_LINES, f"""totals AS ({_RECOVER_TOTALS_BODY})""",
                               f"os_r AS ({_OS_ROLLUP_BODY})", f"dvc_r AS ({_DEVICE_ROLLUP_BODY})") + """
SELECT metric, value FROM (SELECT * FROM totals UNION ALL SELECT * FROM os_r UNION ALL SELECT * FROM dvc_r), settings s
WHERE NOT contains(metric, 'null') AND NOT contains(metric, 'NULL') AND NOT contains(metric, 'ENROLL')
  AND value > s.least_dim_fact"""

SERVICE_KPI_REPORT_RDD_SQL = _with(*BASE, "r AS (SELECT * FROM flagged WHERE command = 'RECOVER')",
                                   f"d AS (SELECT r.*, {CLIENT_COLUMNS} FROM r WHERE r.ok)") + """
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT s.prefix || '.' || k AS metric, v AS value FROM (
    SELECT 'RECOVER.UU' AS k, count(DISTINCT user_id) AS v FROM r
    UNION ALL SELECT 'RECOVER.CNT', sum(weight) FROM r
    UNION ALL SELECT 'RECOVER.SUCCESS.UU', count(DISTINCT user_id) FILTER (WHERE ok) FROM r
    UNION ALL SELECT 'RECOVER.SUCCESS.CNT', sum(weight) FILTER (WHERE ok) FROM r
    UNION ALL SELECT 'RECOVER.FAILURE.UU', count(DISTINCT user_id) FILTER (WHERE NOT ok) FROM r
    UNION ALL SELECT 'RECOVER.FAILURE.CNT', sum(weight) FILTER (WHERE NOT ok) FROM r
    UNION ALL SELECT 'RECOVER.PCFAILURE.UU', count(DISTINCT user_id) FILTER (WHERE pc) FROM r
    UNION ALL SELECT 'RECOVER.PCFAILURE.CNT', sum(weight) FILTER (WHERE pc) FROM r
    UNION ALL SELECT 'RECOVER.RECORD.CNT', count(*) FILTER (WHERE contains(label, 'record')) FROM r
    UNION ALL SELECT 'RECOVER.RECORD.SUCCESS.UU', count(DISTINCT user_id) FILTER (WHERE ok AND contains(label, 'record')) FROM r
    UNION ALL SELECT 'RECOVER.RECORD.FAILURE.UU', count(DISTINCT user_id) FILTER (WHERE NOT ok AND contains(label, 'record')) FROM r
  ) t, settings s WHERE v > 0
  UNION ALL
  SELECT s.prefix || '.RECOVER.FAILSUCCESS.UU', coalesce((SELECT sum(a.n * b.n) FROM
      (SELECT user_id, count(*) AS n FROM r WHERE ok GROUP BY user_id) a
      JOIN (SELECT user_id, count(*) AS n FROM r WHERE NOT ok GROUP BY user_id) b USING (user_id)), 0)
  FROM settings s
  UNION ALL
  SELECT metric, count(DISTINCT user_id) FROM (
    SELECT s.prefix || '.RECOVER.OS.' || coalesce(os_type, 'null') || '.UU' AS metric, user_id FROM d, settings s WHERE parsed
    UNION ALL SELECT s.prefix || '.RECOVER.OS.' || coalesce(os_type, 'null') || '.' || coalesce(os_major, 'null') || '.UU', user_id FROM d, settings s WHERE parsed
    UNION ALL SELECT s.prefix || '.RECOVER.OS.' || coalesce(os_type, 'null') || '.' || coalesce(os_full, 'null') || '.UU', user_id FROM d, settings s WHERE parsed
    UNION ALL SELECT s.prefix || '.RECOVER.DVC.' || coalesce(device_type, 'null') || '.UU', user_id FROM d, settings s WHERE parsed
    UNION ALL SELECT s.prefix || '.RECOVER.DVC.' || coalesce(device_name, 'null') || '.UU', user_id FROM d, settings s WHERE parsed AND has_mac
    UNION ALL SELECT s.prefix || '.RECOVER.DVC.' || coalesce(device_name, 'null') || '.' || coalesce(device_version, 'null') || '.UU', user_id
      FROM d, settings s WHERE parsed AND NOT has_mac
  ) GROUP BY metric
)"""

RECOVER_KPI_TOTALS_EXPLORATORY_SQL = _with(SETTINGS, PARSED, """x AS (
  SELECT p.*, coalesce(p.response = '200', false) AS ok,
    coalesce(TRY_CAST(p.alt_weight_text AS BIGINT), TRY_CAST(TRY_CAST(p.alt_weight_text AS DOUBLE) AS BIGINT), 0) AS w
  FROM parsed p WHERE p.usable AND lower(p.command) = 'recover')""") + """
SELECT s.prefix || '.' || k AS metric, CAST(coalesce(v, 0) AS BIGINT) AS value FROM (
  SELECT 'RECOVER.UU' AS k, count(DISTINCT user_id) AS v FROM x
  UNION ALL SELECT 'RECOVER.CNT', sum(w) FROM x
  UNION ALL SELECT 'RECOVER.SUCCESS.UU', count(DISTINCT user_id) FILTER (WHERE ok) FROM x
  UNION ALL SELECT 'RECOVER.SUCCESS.CNT', sum(w) FILTER (WHERE ok) FROM x
  UNION ALL SELECT 'RECOVER.FAILURE.UU', count(DISTINCT user_id) FILTER (WHERE NOT ok) FROM x
  UNION ALL SELECT 'RECOVER.FAILURE.CNT', sum(w) FILTER (WHERE NOT ok) FROM x
  UNION ALL SELECT 'RECOVER.FAILSUCCESS.UU', (SELECT sum(a.n * b.n) FROM
      (SELECT user_id, count(*) AS n FROM x WHERE ok GROUP BY user_id) a
      JOIN (SELECT user_id, count(*) AS n FROM x WHERE NOT ok GROUP BY user_id) b USING (user_id))
  UNION ALL SELECT 'RECOVER.PCFAILURE.UU', count(DISTINCT user_id) FILTER (WHERE NOT ok AND x.error_code = s2.error_code) FROM x, settings s2
  UNION ALL SELECT 'RECOVER.PCFAILURE.CNT', sum(w) FILTER (WHERE NOT ok AND x.error_code = s2.error_code) FROM x, settings s2
  UNION ALL SELECT 'RECOVER.RECORD.CNT', sum(w) FILTER (WHERE contains(label, 'record')) FROM x
  UNION ALL SELECT 'RECOVER.RECORD.SUCCESS.UU', count(DISTINCT user_id) FILTER (WHERE ok AND contains(label, 'record')) FROM x
  UNION ALL SELECT 'RECOVER.RECORD.FAILURE.UU', count(DISTINCT user_id) FILTER (WHERE NOT ok AND contains(label, 'record')) FROM x
) t, settings s WHERE (SELECT count(*) FROM x) > 0"""

USERS_BY_GENERATION_SQL = _with(PARSED, EXPLORATORY) + (
    "SELECT generation, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM xrec WHERE parsed GROUP BY generation")

USERS_BY_FAMILY_SQL = _with(PARSED, EXPLORATORY, """g AS (
  SELECT generation, count(DISTINCT user_id) AS users FROM xrec WHERE parsed GROUP BY generation)""") + """
SELECT nullif(regexp_extract(generation, '[A-Za-z]+', 0), '') AS family, CAST(sum(users) AS BIGINT) AS users
FROM g GROUP BY 1"""

MAC_FAMILY_TOTAL_SQL = _with(PARSED, EXPLORATORY, """g AS (
  SELECT generation, count(DISTINCT user_id) AS users FROM xrec WHERE parsed GROUP BY generation)""") + """
SELECT CAST(coalesce(sum(users) FILTER (WHERE contains(lower(regexp_extract(generation, '[A-Za-z]+', 0)), 'mac')), 0) AS BIGINT)
  AS users FROM g"""

USERS_BY_OS_NAME_SQL = _with(PARSED, EXPLORATORY) + (
    "SELECT os_name, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM xrec WHERE parsed GROUP BY os_name")

USERS_BY_OS_VERSION_SQL = _with(PARSED, EXPLORATORY) + (
    "SELECT os_name, os_version, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM xrec WHERE parsed "
    "GROUP BY os_name, os_version")

OUTCOME_PAIR_COUNTS_SQL = _with(*BASE, RECOVER) + """
SELECT user_id, successes, failures, successes * failures AS pairs FROM (
  SELECT user_id, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successes,
         CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures
  FROM rec GROUP BY user_id) WHERE successes > 0 AND failures > 0"""

USERS_WITH_BOTH_OUTCOMES_SQL = _with(*BASE, RECOVER) + """
SELECT user_id,
  min(CASE WHEN regexp_full_match(event_millis, '[0-9]+') THEN TRY_CAST(event_millis AS BIGINT) END) AS first_millis,
  max(CASE WHEN regexp_full_match(event_millis, '[0-9]+') THEN TRY_CAST(event_millis AS BIGINT) END) AS last_millis
FROM rec GROUP BY user_id HAVING bool_or(ok) AND bool_or(NOT ok)"""

DAILY_SERVICE_KPI_REPORT_SQL = _with(*BASE, RECOVER) + """
SELECT event_date, s.prefix || '.' || k AS metric, CAST(v AS BIGINT) AS value FROM (
  SELECT event_date, 'RECOVER.UU' AS k, count(DISTINCT user_id) AS v FROM rec GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.CNT', sum(weight) FROM rec GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.SUCCESS.UU', count(DISTINCT user_id) FILTER (WHERE ok) FROM rec GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.SUCCESS.CNT', sum(weight) FILTER (WHERE ok) FROM rec GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.FAILURE.UU', count(DISTINCT user_id) FILTER (WHERE NOT ok) FROM rec GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.FAILURE.CNT', sum(weight) FILTER (WHERE NOT ok) FROM rec GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.PCFAILURE.UU', count(DISTINCT user_id) FILTER (WHERE pc) FROM rec GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.PCFAILURE.CNT', sum(weight) FILTER (WHERE pc) FROM rec GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.FAILSUCCESS.UU', count(*) FROM
    (SELECT event_date, user_id FROM rec GROUP BY event_date, user_id HAVING bool_or(ok) AND bool_or(NOT ok)) GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.RECORD.CNT', count(*) FROM (SELECT DISTINCT event_date, label, user_id FROM rec) GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.RECORD.SUCCESS.UU', count(*) FROM
    (SELECT DISTINCT event_date, label, user_id FROM rec WHERE ok) GROUP BY event_date
  UNION ALL SELECT event_date, 'RECOVER.RECORD.FAILURE.UU', count(*) FROM
    (SELECT DISTINCT event_date, label, user_id FROM rec WHERE NOT ok) GROUP BY event_date
) t, settings s WHERE v > 0"""

SERVICE_LOG_QUALITY_COUNTS_SQL = _with(SETTINGS, PARSED, f"""q AS (
  SELECT p.*, {CLIENT_COLUMNS}, regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS file_date
  FROM parsed p)""") + """
SELECT reason, CAST(lines AS BIGINT) AS lines FROM (
  SELECT 'too_few_fields' AS reason, count(*) FILTER (WHERE NOT usable) AS lines FROM q
  UNION ALL SELECT 'no_label_marker', count(*) FILTER (WHERE usable AND NOT coalesce(contains(label, s.label_marker), false)) FROM q, settings s
  UNION ALL SELECT 'empty_response', count(*) FILTER (WHERE usable AND coalesce(length(response) = 0, true)) FROM q
  UNION ALL SELECT 'other_command', count(*) FILTER (WHERE usable AND NOT coalesce(contains(command, 'ENROLL') OR contains(command, 'RECOVER'), false)) FROM q
  UNION ALL SELECT 'unparsable_client', count(*) FILTER (WHERE usable AND NOT parsed) FROM q
  UNION ALL SELECT 'bad_weight', count(*) FILTER (WHERE usable AND NOT coalesce(regexp_full_match(weight_text, '[0-9]+'), false)) FROM q
  UNION ALL SELECT 'late_line', count(*) FILTER (WHERE usable AND file_date <> '' AND coalesce(event_date < file_date, false)) FROM q
  UNION ALL SELECT 'repeated_line', (SELECT count(*) - count(DISTINCT (file_name, line_no)) FROM request_log)
)"""

SERVICE_LOG_DEDUP_UPSERT_SQL = "SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM request_log"

HOURLY_RECOVER_REQUESTS_STREAM_SQL = _with(*BASE, RECOVER) + """
SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_hours(CAST(floor(CAST(event_millis AS BIGINT) / 3600000) AS BIGINT)) AS TIMESTAMP)
    AS event_hour,
  CAST(count(*) AS BIGINT) AS lines, CAST(sum(weight) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successes, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures
FROM rec WHERE regexp_full_match(event_millis, '[0-9]+') GROUP BY 1"""

RECOVER_TOP_USERS_BY_DAY_SQL = _with(*BASE, RECOVER) + """
SELECT event_date, CAST(rank AS INTEGER) AS rank, user_id, lines, lines / day_lines AS share FROM (
  SELECT event_date, user_id, lines, sum(lines) OVER (PARTITION BY event_date) AS day_lines,
    row_number() OVER (PARTITION BY event_date ORDER BY lines DESC, user_id) AS rank
  FROM (SELECT event_date, user_id, CAST(count(*) AS BIGINT) AS lines FROM rec GROUP BY event_date, user_id))
WHERE rank <= 10"""

USER_RECOVERY_SUMMARY_SQL = _with(*BASE, RECOVER) + """
SELECT user_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(weight) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successes, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures,
  CAST(count(DISTINCT label) AS BIGINT) AS labels,
  min(nullif(event_date, '')) AS first_date, max(nullif(event_date, '')) AS last_date
FROM rec GROUP BY user_id"""

TIMED = """timed AS (
  SELECT DISTINCT ON (file_name, line_no) *, TRY_CAST(event_millis AS BIGINT) AS millis FROM flagged
  WHERE length(user_id) > 0 AND regexp_full_match(event_millis, '[0-9]+') AND TRY_CAST(event_millis AS BIGINT) IS NOT NULL)"""

RECOVERY_SESSIONS_SQL = _with(*BASE, TIMED, """marked AS (
  SELECT *, coalesce(millis - lag(millis) OVER (PARTITION BY user_id ORDER BY millis) > 1800000, true) AS starts
  FROM timed WHERE is_recover)""", """numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY millis) AS session FROM marked)""", """seen AS (
  SELECT *, min(millis) FILTER (WHERE ok) OVER (PARTITION BY user_id, session) AS success FROM numbered)""") + """
SELECT user_id, min(millis) AS started_millis, max(millis) AS ended_millis, count(*) AS attempts,
  count(*) FILTER (WHERE NOT ok) AS failures, max(success) IS NOT NULL AS recovered,
  CASE WHEN max(success) IS NOT NULL THEN count(*) FILTER (WHERE NOT ok AND millis < success) END AS failures_before_success
FROM seen GROUP BY user_id, session"""

RECOVERY_DEVICE_MOVES_SQL = _with(*BASE, TIMED, f"""used AS (SELECT t.*, {CLIENT_COLUMNS} FROM timed t WHERE t.ok)""",
                                  """pairs AS (
  SELECT r.user_id, r.millis, r.generation AS recovered_generation, arg_max(
      struct_pack(g := e.generation, at := e.millis), struct_pack(m := e.millis, f := e.file_name, l := e.line_no)) AS e
  FROM used r JOIN used e ON e.user_id = r.user_id AND e.is_enroll AND e.millis < r.millis
  WHERE r.is_recover GROUP BY r.user_id, r.millis, r.generation, r.file_name, r.line_no)""") + """
SELECT e.g AS enrolled_generation, recovered_generation, count(*) AS recoveries, count(DISTINCT user_id) AS users,
  avg(millis - e.at) / 86400000 AS mean_days
FROM pairs GROUP BY ALL"""

OS_DEVICE_USER_MATRIX_SQL = _with(*BASE, DIM_LINES) + """
SELECT os_type, device_type, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM dim WHERE tag = 'RECOVER' AND parsed GROUP BY os_type, device_type"""


def _outcomes_by(key: str, with_client: bool = True) -> str:
    src = f"(SELECT r.*, {CLIENT_COLUMNS} FROM rec r)" if with_client else "rec"
    return _with(*BASE, RECOVER) + f"""
SELECT {key}, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(DISTINCT user_id) FILTER (WHERE ok) AS BIGINT) AS success_users,
  CAST(count(DISTINCT user_id) FILTER (WHERE NOT ok) AS BIGINT) AS failure_users,
  CAST(sum(weight) AS BIGINT) AS requests,
  CAST(coalesce(sum(weight) FILTER (WHERE NOT ok), 0) AS BIGINT) AS failed_requests
FROM {src} GROUP BY {key}"""


RECOVER_OUTCOMES_BY_OS_TYPE_SQL = _outcomes_by("os_type")
RECOVER_OUTCOMES_BY_DEVICE_TYPE_SQL = _outcomes_by("device_type")

RECOVER_OUTCOMES_BY_OS_VERSION_SQL = _with(*BASE, RECOVER) + f"""
SELECT os_type, os_major, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(DISTINCT user_id) FILTER (WHERE ok) AS BIGINT) AS success_users,
  CAST(count(DISTINCT user_id) FILTER (WHERE NOT ok) AS BIGINT) AS failure_users,
  CAST(sum(weight) AS BIGINT) AS requests,
  CAST(coalesce(sum(weight) FILTER (WHERE NOT ok), 0) AS BIGINT) AS failed_requests,
  CASE WHEN sum(weight) > 0 THEN coalesce(sum(weight) FILTER (WHERE NOT ok), 0) / sum(weight) END AS failure_rate
FROM (SELECT r.*, {CLIENT_COLUMNS} FROM rec r) GROUP BY os_type, os_major"""

RECOVER_FAILURES_BY_ERROR_CODE_SQL = _with(*BASE, RECOVER) + """
SELECT error_code, CAST(count(*) AS BIGINT) AS lines, CAST(sum(weight) AS BIGINT) AS requests,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM rec WHERE NOT ok GROUP BY error_code"""

RECOVER_USERS_BY_LABEL_SQL = _with(*BASE, RECOVER) + """
SELECT label, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(DISTINCT user_id) FILTER (WHERE ok) AS BIGINT) AS success_users,
  CAST(count(DISTINCT user_id) FILTER (WHERE NOT ok) AS BIGINT) AS failure_users,
  CAST(sum(weight) AS BIGINT) AS requests
FROM rec GROUP BY label"""

# ----------------------------------------------------------------------------------------
# Server log

_BRACKET = r"'^\s*\[([^\]]*)\](.*)$'"

def _records(severe_only: bool = True) -> str:
    where = "WHERE contains(l.value, 'SEVERE')" if severe_only else ""
    return _RECORDS_TEMPLATE.replace("{where}", where)


_RECORDS_TEMPLATE = rf"""lines AS (
  SELECT l.file_name, l.line_no, l.value,
    list_filter(s.categories, lambda c: contains(l.value, c))[1] AS cat,
    string_split(substr(l.value, strpos(l.value, cat)), ',') AS pieces,
    list_filter(pieces, lambda p: contains(p, 'Type:'))[1] AS k1,
    list_filter(pieces, lambda p: contains(p, 'ErrorDateTime:'))[1] AS k2,
    list_filter(pieces, lambda p: contains(p, 'ClassName:'))[1] AS k3,
    list_filter(pieces, lambda p: contains(p, 'MethodName:'))[1] AS k4,
    list_filter(pieces, lambda p: contains(p, 'Description:'))[1] AS k5,
    list_filter(pieces, lambda p: contains(p, 'SeverName:'))[1] AS k6,
    string_split(substr(l.value, strpos(l.value, '))') + 2), '%%') AS fs,
    fs[14] AS f13,
    strpos(l.value, '))') > 0 AND coalesce(regexp_matches(f13, {_BRACKET}), false) AS pos_ok,
    regexp_extract(f13, {_BRACKET}, 2) AS rest,
    CASE WHEN strpos(rest, ':') > 0 THEN substr(rest, strpos(rest, ':') + 1) END AS after_colon,
    strpos(after_colon, 'Type-') AS type_at,
    contains(l.value, 'exception') OR contains(l.value, 'Exception') AS has_word
  FROM server_log l, settings s {{where}}),
records AS (
  SELECT file_name, line_no, value,
    CASE WHEN cat IS NOT NULL THEN cat ELSE {_ws("split_part(rest, ':', 1)")} END AS exception,
    CASE WHEN cat IS NOT NULL THEN (CASE WHEN len(pieces) > 1 THEN {_ws("substr(k1, strpos(k1, 'Type:') + 5)")} END)
         WHEN type_at > 0 THEN {_ws("split_part(substr(after_colon, type_at + 5), ':', 1)")} END AS type,
    CASE WHEN cat IS NOT NULL THEN (CASE WHEN len(pieces) > 1 THEN {_ws("substr(k2, strpos(k2, 'ErrorDateTime:') + 14)")} END)
         ELSE {_ws('fs[8]')} END AS error_time,
    CASE WHEN cat IS NOT NULL THEN (CASE WHEN len(pieces) > 1 THEN {_ws("substr(k3, strpos(k3, 'ClassName:') + 10)")} END)
         ELSE {_ws('fs[9]')} END AS class_name,
    CASE WHEN cat IS NOT NULL THEN (CASE WHEN len(pieces) > 1 THEN {_ws("substr(k4, strpos(k4, 'MethodName:') + 11)")} END)
         ELSE {_ws('fs[10]')} END AS method_name,
    CASE WHEN cat IS NOT NULL THEN (CASE WHEN len(pieces) > 1 THEN {_ws("substr(k5, strpos(k5, 'Description:') + 12)")} END)
         ELSE {_ws("CASE WHEN type_at > 0 THEN substr(after_colon, 1, type_at - 1) ELSE after_colon END")} END AS description,
    CASE WHEN cat IS NOT NULL THEN (CASE WHEN len(pieces) > 1 THEN {_ws("substr(k6, strpos(k6, 'SeverName:') + 10)")} END)
         ELSE {_ws(f"regexp_extract(f13, {_BRACKET}, 1)")} END AS server_name,
    contains(value, 'SEVERE') AND (cat IS NOT NULL OR (has_word AND pos_ok)) AS has_record
  FROM lines)"""

RECORDS = _records()

EXCEPTION_RECORDS_SQL = _with(SETTINGS, RECORDS) + """
SELECT file_name, line_no, exception, type, error_time, class_name, method_name, description, server_name
FROM records WHERE has_record"""

EXCEPTION_COUNT_REPORT_SQL = _with(SETTINGS, RECORDS) + """
SELECT exception, CAST(count(*) AS BIGINT) AS n FROM records WHERE has_record GROUP BY exception
UNION ALL SELECT 'Total', CAST(count(*) AS BIGINT) FROM records WHERE has_record"""

EXCEPTION_COUNTS_BY_SERVER_SQL = _with(SETTINGS, RECORDS) + """
SELECT server_name, exception, CAST(count(*) AS BIGINT) AS n FROM records WHERE has_record GROUP BY server_name, exception"""

EXCEPTION_COUNTS_BY_HOUR_SQL = _with(SETTINGS, RECORDS) + """
SELECT CAST(strptime(substr(value, 1, 13), '%Y-%m-%d %H') AS TIMESTAMP) AS log_hour, exception, CAST(count(*) AS BIGINT) AS n
FROM records WHERE has_record GROUP BY 1, 2"""

EXCEPTION_COUNTS_BY_DAY_SQL = _with(SETTINGS, RECORDS) + """
SELECT CAST(strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) AS log_date, exception, CAST(count(*) AS BIGINT) AS n
FROM records WHERE has_record GROUP BY 1, 2"""

EXCEPTION_TYPE_COUNTS_SQL = _with(SETTINGS, RECORDS) + """
SELECT exception, type, CAST(count(*) AS BIGINT) AS n FROM records WHERE has_record GROUP BY exception, type"""

SERVER_LOG_ENTRIES_SQL = r"""WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value,
    regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ') AS is_head
  FROM server_log),
placed AS (
  SELECT *, sum(is_head::INT) OVER (PARTITION BY file_name ORDER BY line_no) AS entry FROM lines)
SELECT file_name, min(line_no) AS line_no,
  TRY_CAST(replace(substr(max(value) FILTER (WHERE is_head), 1, 23), ',', '.') AS TIMESTAMP) AS logged_at,
  string_split(substr(max(value) FILTER (WHERE is_head), 25), ' ')[1] AS level, count(*) AS n_lines,
  trim(regexp_extract(max_by(value, line_no) FILTER (WHERE regexp_matches(value, '^[ \t]*Caused by:')),
                      '^[ \t]*Caused by:(.*)', 1)) AS root_cause,
  string_agg(value, chr(10) ORDER BY line_no) AS text
FROM placed GROUP BY file_name, entry"""

SEVERE_LINES_WITHOUT_RECORD_SQL = _with(SETTINGS, RECORDS) + """
SELECT file_name, line_no, value FROM records WHERE NOT has_record"""

EXCEPTION_SUMMARIES_SQL = _with(
    "settings AS (SELECT list_filter([list_filter(list_transform(string_split(max(CASE WHEN setting = 'ExceptionNames' "
    "THEN value END), ','), lambda k: trim(k)), lambda k: length(k) > 0)[1]], lambda k: k IS NOT NULL) AS categories "
    "FROM job_settings)", _records(severe_only=False)) + """
SELECT file_name, line_no,
  CASE WHEN has_record AND type IS NOT NULL AND error_time IS NOT NULL AND class_name IS NOT NULL
        AND method_name IS NOT NULL AND description IS NOT NULL AND server_name IS NOT NULL
       THEN concat_ws(', ', exception, type, error_time, class_name, method_name, description, server_name)
  END AS summary
FROM records"""

# ----------------------------------------------------------------------------------------
# Text

TOKENS = "list_filter(regexp_split_to_array(value, '[^A-Za-z0-9_]+'), lambda t: length(t) > 0)"

STOP_SET = r"""stop AS (
  SELECT list(DISTINCT w) AS words FROM (SELECT unnest(regexp_split_to_array(term, '\s+')) AS w FROM stop_words)
  WHERE length(w) > 0)"""


def _content_words(text: str) -> str:
    return (f"list_transform(list_filter(coalesce(regexp_extract_all({text}, '\\p{{L}}+'), []), "
            f"lambda t: length(t) >= 3 AND NOT list_contains(stop.words, t)), lambda t: lower(t))")


WORD_COUNTS_SQL = f"SELECT token, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest({TOKENS}) AS token FROM prose_lines) GROUP BY token"

WORD_INDEX_SQL = f"""SELECT token, file_name, list_sort(list(DISTINCT line_no)) AS lines, count(*) AS occurrences
FROM (SELECT file_name, line_no, unnest({TOKENS}) AS token FROM prose_lines) GROUP BY token, file_name"""

PHRASE_SEARCH_SQL = f"""WITH phrases(phrase, words) AS (VALUES
  ('ember''s', ['ember', 's']), ('th'' ember', ['th', 'ember']), ('ember-lit', ['ember', 'lit']), ('the ember', ['the', 'ember']),
  ('ember ember ember', ['ember', 'ember', 'ember']), ('Ember', ['Ember'])),
places AS (SELECT file_name, line_no, word_no, tokens[word_no] AS token,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no, word_no) AS place
  FROM (SELECT file_name, line_no, tokens, unnest(range(1, len(tokens) + 1)) AS word_no
        FROM (SELECT file_name, line_no, {TOKENS} AS tokens FROM prose_lines))),
texts AS (SELECT file_name, list(token ORDER BY place) AS all_tokens FROM places GROUP BY file_name)
SELECT phrase, file_name, line_no, CAST(word_no AS INTEGER) AS word_no FROM places JOIN texts USING (file_name), phrases
WHERE token = words[1] AND all_tokens[place:place + len(words) - 1] = words"""

WORD_OCCURRENCE_COUNT_SQL = _with(SETTINGS) + f"""
SELECT s.search_word AS word, CAST((SELECT count(*) FROM (SELECT unnest({TOKENS}) AS token FROM prose_lines)
  WHERE token = s.search_word) AS BIGINT) AS occurrences FROM settings s"""

SEARCH_WORD_BY_FILE_SQL = _with(SETTINGS) + f"""
SELECT file_name, CAST(sum(h) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS lines_with_word FROM (
  SELECT file_name, len(list_filter({TOKENS}, lambda t: t = s.search_word)) AS h FROM prose_lines, settings s)
WHERE h > 0 GROUP BY file_name"""

STOP_WORD_SET_SQL = r"""SELECT DISTINCT w AS word FROM (SELECT unnest(regexp_split_to_array(term, '\s+')) AS w FROM stop_words)
WHERE length(w) > 0"""

CLEAN_MESSAGE_TOKENS_SQL = _with(STOP_SET) + f"""
SELECT item_id, {_content_words('sentiment_text')} AS tokens
FROM (SELECT DISTINCT ON (item_id) * FROM labelled_messages), stop"""

TOP_CONTENT_WORDS_SQL = _with(STOP_SET) + f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest({_content_words('value')}) AS word FROM prose_lines, stop)
  GROUP BY word) ORDER BY n DESC, word LIMIT 20"""

MESSAGE_CHAR_BIGRAMS_SQL = """
SELECT item_id, CASE WHEN sentiment_text IS NULL THEN NULL
  WHEN length(sentiment_text) = 0 THEN CAST([] AS VARCHAR[])
  WHEN length(sentiment_text) = 1 THEN [sentiment_text]
  ELSE list_transform(range(1, length(sentiment_text)), lambda i: substr(sentiment_text, i, 2)) END AS bigrams
FROM (SELECT DISTINCT ON (item_id) * FROM labelled_messages)"""

# ----------------------------------------------------------------------------------------
# Sentiment (bigram buckets use code points; exact for texts inside the Basic Multilingual Plane)

USABLE = """usable AS (
  SELECT item_id, sentiment AS label, coalesce(sentiment_text, '') AS text, sentiment_text AS raw_text
  FROM (SELECT DISTINCT ON (item_id) * FROM labelled_messages WHERE sentiment IS NOT NULL))"""

FEATURES = """feats AS (
  SELECT item_id, label, bucket, CAST(count(*) AS BIGINT) AS count FROM (
    SELECT item_id, label, unnest(CASE WHEN length(text) = 0 THEN CAST([] AS INTEGER[])
      WHEN length(text) = 1 THEN [CAST(unicode(text) % nf AS INTEGER)]
      ELSE list_transform(range(1, length(text)),
        lambda i: CAST((31 * unicode(substr(text, i, 1)) + unicode(substr(text, i + 1, 1))) % nf AS INTEGER)) END) AS bucket
    FROM usable, (SELECT num_features AS nf FROM settings))
  GROUP BY item_id, label, bucket)"""

MODEL = """classes AS (
  SELECT label, count(*) AS n_c, sum(count(*)) OVER () AS n, count(*) OVER () AS k FROM usable GROUP BY label),
tf AS (SELECT label, bucket, sum(count) AS tf_cb FROM feats GROUP BY label, bucket),
grid AS (SELECT c.*, CAST(b.bucket AS INTEGER) AS bucket FROM classes c,
  (SELECT unnest(range(0, (SELECT num_features FROM settings))) AS bucket) b),
model AS (
  SELECT g.label, g.bucket, ln((g.n_c + 1) / (g.n + g.k)) AS log_prior,
    ln((coalesce(tf.tf_cb, 0) + 1) / (sum(coalesce(tf.tf_cb, 0)) OVER (PARTITION BY g.label) + (SELECT num_features FROM settings)))
      AS log_likelihood
  FROM grid g LEFT JOIN tf USING (label, bucket))"""

HASHED_BIGRAM_FEATURES_SQL = _with(SETTINGS, USABLE, FEATURES) + "SELECT item_id, label, bucket, count FROM feats"

NAIVE_BAYES_MODEL_SQL = _with(SETTINGS, USABLE, FEATURES, MODEL) + "SELECT label, bucket, log_prior, log_likelihood FROM model"

FEATURE_MATRIX_PRODUCT_SQL = _with(SETTINGS, USABLE, FEATURES) + """
SELECT CAST(a.bucket AS INTEGER) AS i, CAST(b.bucket AS INTEGER) AS j, CAST(sum(a.count * b.count) AS BIGINT) AS value
FROM feats a JOIN feats b USING (item_id) GROUP BY a.bucket, b.bucket"""

PREDICTIONS = """scores AS (
  SELECT u.item_id, c.label AS cls, c.log_prior + coalesce(x.s, 0) AS score
  FROM usable u CROSS JOIN (SELECT DISTINCT label, log_prior FROM model) c
  LEFT JOIN (SELECT f.item_id, m.label, sum(f.count * m.log_likelihood) AS s
             FROM feats f JOIN model m ON m.bucket = f.bucket GROUP BY f.item_id, m.label) x
    ON x.item_id = u.item_id AND x.label = c.label),
best AS (SELECT item_id, cls AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, cls) AS rn FROM scores) WHERE rn = 1),
preds AS (
  SELECT u.item_id, u.label, b.prediction,
    CASE WHEN u.label = 1.0 THEN 'positive' ELSE 'negative' END AS actual,
    CASE WHEN b.prediction = 1.0 THEN 'positive' ELSE 'negative' END AS predicted,
    u.raw_text AS text
  FROM usable u JOIN best b USING (item_id))"""

SENTIMENT_PREDICTIONS_SQL = _with(SETTINGS, USABLE, FEATURES, MODEL, PREDICTIONS) + "SELECT * FROM preds"

SENTIMENT_ACCURACY_SQL = _with(SETTINGS, USABLE, FEATURES, MODEL, PREDICTIONS) + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy FROM preds"""

# ----------------------------------------------------------------------------------------
# Vectors

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

POINTS = rf"""parsed_points AS (
  SELECT file_name, line_no, value,
    regexp_split_to_array({_ws('value')}, ' +') AS tok,
    tok[2:] AS pairs,
    list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS idx,
    list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 2) AS DOUBLE)) AS vals,
    coalesce(len(tok) >= 2 AND regexp_full_match(tok[1], '{_NUM}')
      AND list_bool_and(list_transform(pairs, lambda p: regexp_full_match(p, '[0-9]+:{_NUM}')))
      AND list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i > 0))
      AND idx = list_sort(list_distinct(idx)), false) AS valid
  FROM libsvm_points),
points AS (
  SELECT file_name, line_no, TRY_CAST(tok[1] AS DOUBLE) AS label,
    list_transform(idx, lambda i: i - 1) AS indices, vals AS "values"
  FROM parsed_points WHERE valid)"""

LIBSVM_PARSED_POINTS_SQL = _with(POINTS) + "SELECT * FROM points"

ROW_MATRIX_SHAPE_SQL = _with(POINTS) + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(max(list_max(indices)) + 1, 0) AS BIGINT) AS n_cols FROM points"""

INDEXED_ROW_MATRIX_SQL = _with(POINTS, "w AS (SELECT coalesce(max(list_max(indices)) + 1, 0) AS w FROM points)") + """
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS BIGINT) AS row_id,
  list_transform(range(0, (SELECT w FROM w)), lambda j: coalesce("values"[list_position(indices, j)], 0.0)) AS features
FROM points"""

COORDINATE_MATRIX_ENTRIES_SQL = _with(POINTS) + """
SELECT CAST(row_id AS BIGINT) AS i, CAST(indices[k] AS BIGINT) AS j, "values"[k] AS value FROM (
  SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, indices, "values",
    unnest(range(1, len(indices) + 1)) AS k FROM points)"""

FEATURE_COLUMN_STATS_SQL = _with(POINTS, "w AS (SELECT coalesce(max(list_max(indices)) + 1, 0) AS w FROM points)") + """
SELECT CAST(j AS INTEGER) AS j, CAST(count(*) AS BIGINT) AS count, max(x) AS max, avg(x) AS mean,
  CASE WHEN count(*) > 1 THEN var_samp(x) END AS variance FROM (
  SELECT j, coalesce(p."values"[list_position(p.indices, j)], 0.0) AS x
  FROM points p, (SELECT unnest(range(0, (SELECT w FROM w))) AS j))
GROUP BY j"""

# ----------------------------------------------------------------------------------------
# Periods and cohorts

RECOVER_USERS_ANY_PERIOD_SQL = _with(SETTINGS, PARSED, FLAGGED, RECOVER, r"""there AS (
  SELECT DISTINCT TRY_CAST(event_date AS DATE) AS day, user_id, ok FROM rec
  WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(event_date AS DATE) IS NOT NULL)""") + """
SELECT a.day AS from_date, b.day AS to_date, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (WHERE ok) AS success_users, count(DISTINCT user_id) FILTER (WHERE NOT ok) AS failure_users
FROM (SELECT DISTINCT day FROM there) a JOIN (SELECT DISTINCT day FROM there) b ON a.day <= b.day
JOIN there t ON t.day BETWEEN a.day AND b.day GROUP BY a.day, b.day"""

ENROLMENT_COHORTS_SQL = _with(SETTINGS, PARSED, FLAGGED, r"""timed AS (
  SELECT *, CAST(event_millis AS BIGINT) AS ms, CAST(epoch_ms(CAST(event_millis AS BIGINT)) AS DATE) AS day FROM flagged
  WHERE user_id <> '' AND regexp_full_match(event_millis, '[0-9]{1,13}'))""", """enrolled AS (
  SELECT user_id, min(ms) AS since, CAST(epoch_ms(min(ms)) AS DATE) AS enrolled_on FROM timed WHERE is_enroll AND ok GROUP BY user_id)""") + """
SELECT e.enrolled_on, CAST(t.day - e.enrolled_on AS INTEGER) AS days_later,
  (SELECT count(*) FROM enrolled x WHERE x.enrolled_on = e.enrolled_on) AS enrolled_users,
  count(DISTINCT t.user_id) AS returned_users, count(DISTINCT t.user_id) FILTER (WHERE t.ok) AS recovered_users
FROM enrolled e JOIN timed t ON t.user_id = e.user_id AND t.is_recover AND t.ms > e.since GROUP BY ALL"""

# ----------------------------------------------------------------------------------------
# Messages

MATCH = ("coalesce(list_has_any(list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), "
         "lambda t: length(t) > 0), s.keywords), false)")

ENGLISH_KEYWORD_MESSAGES_STREAM_SQL = _with(SETTINGS) + f"""
SELECT msg_id, created_at, received_at, author_id, lang, text FROM message_stream, settings s
WHERE lang = s.stream_lang AND {MATCH}"""

DEDUPLICATED_MESSAGE_STREAM_SQL = "SELECT DISTINCT ON (msg_id) * FROM message_stream"

KEYWORD_MESSAGES_PER_MINUTE_SQL = _with(SETTINGS) + f"""
SELECT date_trunc('minute', created_at) AS minute, CAST(count(DISTINCT msg_id) AS BIGINT) AS messages,
  CAST(count(DISTINCT author_id) AS BIGINT) AS authors
FROM message_stream, settings s WHERE lang = s.stream_lang AND {MATCH} GROUP BY 1"""

MESSAGE_LANGUAGE_COUNTS_SQL = _with(SETTINGS) + f"""
SELECT lang, CAST(count(DISTINCT msg_id) AS BIGINT) AS messages,
  CAST(count(DISTINCT msg_id) FILTER (WHERE {MATCH}) AS BIGINT) AS keyword_messages
FROM message_stream, settings s GROUP BY lang"""

TOP_KEYWORD_AUTHORS_SQL = _with(SETTINGS) + f"""
SELECT CAST(row_number() OVER (ORDER BY messages DESC, author_id) AS INTEGER) AS rank, author_id, messages FROM (
  SELECT author_id, CAST(count(DISTINCT msg_id) AS BIGINT) AS messages FROM message_stream, settings s
  WHERE lang = s.stream_lang AND {MATCH} GROUP BY author_id) ORDER BY messages DESC, author_id LIMIT 10"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "parsed_service_log": PARSED_SERVICE_LOG_SQL,
        "client_info_parts": CLIENT_INFO_PARTS_SQL,
        "client_os_details": CLIENT_OS_DETAILS_SQL,
        "client_os_dimensions": CLIENT_OS_DIMENSIONS_SQL,
        "client_device_dimensions": CLIENT_DEVICE_DIMENSIONS_SQL,
        "enriched_service_events": ENRICHED_SERVICE_EVENTS_SQL,
        "recover_kpi_totals": RECOVER_KPI_TOTALS_SQL,
        "recover_kpi_totals_stream": RECOVER_KPI_TOTALS_SQL,
        "os_user_rollup": OS_USER_ROLLUP_SQL,
        "device_user_rollup": DEVICE_USER_ROLLUP_SQL,
        "enroll_kpi_totals": ENROLL_KPI_TOTALS_SQL,
        "service_kpi_report": SERVICE_KPI_REPORT_SQL,
        "service_kpi_report_rdd": SERVICE_KPI_REPORT_RDD_SQL,
        "recover_kpi_totals_exploratory": RECOVER_KPI_TOTALS_EXPLORATORY_SQL,
        "users_by_generation": USERS_BY_GENERATION_SQL,
        "users_by_family": USERS_BY_FAMILY_SQL,
        "mac_family_total": MAC_FAMILY_TOTAL_SQL,
        "users_by_os_name": USERS_BY_OS_NAME_SQL,
        "users_by_os_version": USERS_BY_OS_VERSION_SQL,
        "outcome_pair_counts": OUTCOME_PAIR_COUNTS_SQL,
        "users_with_both_outcomes": USERS_WITH_BOTH_OUTCOMES_SQL,
        "daily_service_kpi_report": DAILY_SERVICE_KPI_REPORT_SQL,
        "service_log_quality_counts": SERVICE_LOG_QUALITY_COUNTS_SQL,
        "service_log_dedup_upsert": SERVICE_LOG_DEDUP_UPSERT_SQL,
        "hourly_recover_requests_stream": HOURLY_RECOVER_REQUESTS_STREAM_SQL,
        "recovery_sessions": RECOVERY_SESSIONS_SQL,
        "recovery_device_moves": RECOVERY_DEVICE_MOVES_SQL,
        "user_recovery_summary": USER_RECOVERY_SUMMARY_SQL,
        "recover_top_users_by_day": RECOVER_TOP_USERS_BY_DAY_SQL,
        "os_device_user_matrix": OS_DEVICE_USER_MATRIX_SQL,
        "recover_outcomes_by_os_type": RECOVER_OUTCOMES_BY_OS_TYPE_SQL,
        "recover_outcomes_by_device_type": RECOVER_OUTCOMES_BY_DEVICE_TYPE_SQL,
        "recover_failures_by_error_code": RECOVER_FAILURES_BY_ERROR_CODE_SQL,
        "recover_outcomes_by_os_version": RECOVER_OUTCOMES_BY_OS_VERSION_SQL,
        "recover_users_by_label": RECOVER_USERS_BY_LABEL_SQL,
        "exception_records": EXCEPTION_RECORDS_SQL,
        "exception_count_report": EXCEPTION_COUNT_REPORT_SQL,
        "exception_counts_stream": EXCEPTION_COUNT_REPORT_SQL,
        "exception_counts_by_server": EXCEPTION_COUNTS_BY_SERVER_SQL,
        "exception_counts_by_hour": EXCEPTION_COUNTS_BY_HOUR_SQL,
        "exception_type_counts": EXCEPTION_TYPE_COUNTS_SQL,
        "exception_counts_by_day": EXCEPTION_COUNTS_BY_DAY_SQL,
        "server_log_entries": SERVER_LOG_ENTRIES_SQL,
        "severe_lines_without_record": SEVERE_LINES_WITHOUT_RECORD_SQL,
        "exception_summaries": EXCEPTION_SUMMARIES_SQL,
        "word_counts": WORD_COUNTS_SQL,
        "word_index": WORD_INDEX_SQL,
        "phrase_search": PHRASE_SEARCH_SQL,
        "feature_matrix_product": FEATURE_MATRIX_PRODUCT_SQL,
        "sentiment_model_update": NAIVE_BAYES_MODEL_SQL,
        "recover_users_any_period": RECOVER_USERS_ANY_PERIOD_SQL,
        "enrolment_cohorts": ENROLMENT_COHORTS_SQL,
        "word_occurrence_count": WORD_OCCURRENCE_COUNT_SQL,
        "search_word_by_file": SEARCH_WORD_BY_FILE_SQL,
        "stop_word_set": STOP_WORD_SET_SQL,
        "clean_message_tokens": CLEAN_MESSAGE_TOKENS_SQL,
        "top_content_words": TOP_CONTENT_WORDS_SQL,
        "message_char_bigrams": MESSAGE_CHAR_BIGRAMS_SQL,
        "hashed_bigram_features": HASHED_BIGRAM_FEATURES_SQL,
        "naive_bayes_model": NAIVE_BAYES_MODEL_SQL,
        "sentiment_predictions": SENTIMENT_PREDICTIONS_SQL,
        "sentiment_accuracy": SENTIMENT_ACCURACY_SQL,
        "libsvm_parsed_points": LIBSVM_PARSED_POINTS_SQL,
        "row_matrix_shape": ROW_MATRIX_SHAPE_SQL,
        "indexed_row_matrix": INDEXED_ROW_MATRIX_SQL,
        "coordinate_matrix_entries": COORDINATE_MATRIX_ENTRIES_SQL,
        "feature_column_stats": FEATURE_COLUMN_STATS_SQL,
        "english_keyword_messages_stream": ENGLISH_KEYWORD_MESSAGES_STREAM_SQL,
        "deduplicated_message_stream": DEDUPLICATED_MESSAGE_STREAM_SQL,
        "keyword_messages_per_minute": KEYWORD_MESSAGES_PER_MINUTE_SQL,
        "message_language_counts": MESSAGE_LANGUAGE_COUNTS_SQL,
        "top_keyword_authors": TOP_KEYWORD_AUTHORS_SQL,
    }
