"""Reference SQL for the table-level queries, as plain SQL over the raw tables.

Each constant states, in straightforward (single-machine, unoptimised) SQL,
what one query of :mod:`pingwatch.plans.quality`, :mod:`pingwatch.plans.jobs`
or :mod:`pingwatch.plans.ingest` returns. The tables are visible as views
named ``pings``, ``feed_lines``, ``feed_schema`` and ``role_maps``. The text
is written for DuckDB and is used by the test suite as an independent
statement of each result; it is never executed by the library.

Conventions: whole epoch seconds are ``epoch_us(t) // 1000000``; UTC dates
and hours are derived from epoch microseconds so the session time zone does
not matter; percentages divide first and are 0.0 on an empty whole.
"""

from __future__ import annotations

# Whole seconds since the epoch of a timestamp column, fraction dropped.
def _sec(col: str) -> str:
    return f"(epoch_us({col}) // 1000000)"


def _hhmmss(col: str) -> str:
    s = f"CAST(floor({col}) AS BIGINT)"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE "
        f"printf('%02d:%02d:%02d', {s} // 3600, ({s} % 3600) // 60, {s} % 60) END"
    )


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) = 0 THEN 0.0 ELSE CAST({part} AS DOUBLE) / ({whole}) * 100 END"


def _utc_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(epoch_us({col}) // 86400000000 AS INTEGER))"


# Intervals of every bus (NULL bus is one pseudo-bus), and gap flags of non-NULL buses.
INTERVALS_CTE = f"""
lagged AS (
  SELECT id AS bus_id, atualizado_em AS updated_at,
         lag(atualizado_em) OVER (PARTITION BY id ORDER BY atualizado_em) AS prev_time
  FROM pings WHERE atualizado_em IS NOT NULL
),
intervals AS (
  SELECT bus_id, updated_at, prev_time, {_sec('updated_at')} - {_sec('prev_time')} AS time_diff
  FROM lagged WHERE prev_time IS NOT NULL
),
bus_stats AS (
  SELECT bus_id, avg(time_diff) AS avg_seconds, stddev_samp(time_diff) AS stddev_seconds
  FROM intervals WHERE bus_id IS NOT NULL GROUP BY bus_id
),
flagged AS (
  SELECT i.bus_id, i.updated_at, i.prev_time, i.time_diff,
         s.avg_seconds + 3 * s.stddev_seconds AS gap_threshold,
         CASE WHEN i.time_diff > s.avg_seconds + 3 * s.stddev_seconds THEN 1 ELSE 0 END AS is_gap
  FROM intervals i JOIN bus_stats s ON i.bus_id = s.bus_id
),
per_bus_gaps AS (
  SELECT bus_id, count(*) AS total_intervals, CAST(sum(is_gap) AS BIGINT) AS total_gaps,
         CAST(sum(CASE WHEN is_gap = 1 THEN time_diff ELSE 0 END) AS BIGINT) AS total_gap_seconds,
         CAST(sum(is_gap) AS DOUBLE) / count(*) AS gap_rate
  FROM flagged GROUP BY bus_id
)"""

ZERO_SPEED_BY_LINE_SQL = f"""
SELECT codigo_linha AS line_code,
       CASE WHEN count(*) FILTER (WHERE velocidade = 0) > 0 THEN 1 ELSE 0 END AS has_zero_speed,
       {_pct('count(*) FILTER (WHERE velocidade = 0)', 'count(*)')} AS percent_zero_speed
FROM pings GROUP BY codigo_linha
"""

ZERO_SPEED_SUMMARY_SQL = f"""
WITH p AS ({ZERO_SPEED_BY_LINE_SQL}), z AS (SELECT * FROM p WHERE has_zero_speed = 1)
SELECT avg(percent_zero_speed) AS avg_percent_zero,
       count(*) FILTER (WHERE percent_zero_speed > 40) AS lines_over_threshold,
       {_pct('count(*) FILTER (WHERE percent_zero_speed > 40)', 'count(*)')} AS percent_lines_over_threshold
FROM z
"""

NULL_SPEED_BY_LINE_SQL = f"""
SELECT codigo_linha AS line_code,
       CASE WHEN count(*) FILTER (WHERE velocidade IS NULL) > 0 THEN 1 ELSE 0 END AS has_null_speed,
       {_pct('count(*) FILTER (WHERE velocidade IS NULL)', 'count(*)')} AS percent_null_speed
FROM pings GROUP BY codigo_linha
"""

NULL_SPEED_CLASS_BY_LINE_SQL = f"""
SELECT *, CASE WHEN percent_null_speed = 100 THEN 'all_null'
               WHEN percent_null_speed = 0 THEN 'no_null' ELSE 'partly_null' END AS category
FROM ({NULL_SPEED_BY_LINE_SQL})
"""

NULL_SPEED_SUMMARY_SQL = f"""
WITH c AS ({NULL_SPEED_CLASS_BY_LINE_SQL})
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE category = 'all_null') AS all_null_lines,
       {_pct("count(*) FILTER (WHERE category = 'all_null')", 'count(*)')} AS percent_all_null,
       count(*) FILTER (WHERE category = 'no_null') AS no_null_lines,
       {_pct("count(*) FILTER (WHERE category = 'no_null')", 'count(*)')} AS percent_no_null,
       count(*) FILTER (WHERE category = 'partly_null') AS partly_null_lines,
       {_pct("count(*) FILTER (WHERE category = 'partly_null')", 'count(*)')} AS percent_partly_null
FROM c
"""

DUPLICATE_RATE_SQL = f"""
WITH k AS (SELECT id, atualizado_em, count(*) AS c FROM pings GROUP BY id, atualizado_em)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       {_pct('coalesce(sum(c), 0) - count(*)', 'coalesce(sum(c), 0)')} AS percent_duplicates
FROM k
"""

SPEED_DOMAIN_SQL = f"""
SELECT count(*) AS total_valid,
       count(*) FILTER (WHERE velocidade > 110) AS above_110,
       {_pct('count(*) FILTER (WHERE velocidade > 110)', 'count(*)')} AS percent_above_110,
       count(*) FILTER (WHERE velocidade > 140) AS above_140,
       {_pct('count(*) FILTER (WHERE velocidade > 140)', 'count(*)')} AS percent_above_140
FROM pings WHERE velocidade IS NOT NULL AND velocidade >= 0
"""

AVG_INTERVAL_BY_BUS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT bus_id, avg(time_diff) AS avg_seconds, {_hhmmss('avg(time_diff)')} AS avg_interval
FROM intervals GROUP BY bus_id
"""

AVG_INTERVAL_TEXT_SQL = f"""
WITH {INTERVALS_CTE}
SELECT bus_id, {_hhmmss('avg(time_diff)')} AS avg_interval FROM intervals GROUP BY bus_id
"""

GAP_METRICS_BY_BUS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT bus_id, total_intervals, total_gaps, total_gap_seconds, gap_rate FROM per_bus_gaps
"""

VALID_SPEED_PINGS_SQL = "SELECT * FROM pings WHERE velocidade IS NOT NULL AND velocidade >= 0"

HIGH_SPEED_PINGS_SQL = "SELECT * FROM pings WHERE velocidade > 140"

PING_INTERVALS_SQL = f"WITH {INTERVALS_CTE} SELECT bus_id, updated_at, prev_time, time_diff FROM intervals"

AVG_INTERVAL_OVERALL_SQL = f"""
WITH {INTERVALS_CTE}
SELECT avg(time_diff) AS overall_avg_seconds, {_hhmmss('avg(time_diff)')} AS overall_avg FROM intervals
"""

GAP_THRESHOLD_BY_BUS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT bus_id, avg(time_diff) AS avg_seconds, stddev_samp(time_diff) AS stddev_seconds,
       avg(time_diff) + 3 * stddev_samp(time_diff) AS gap_threshold
FROM intervals GROUP BY bus_id
"""

GAP_FLAGS_SQL = f"WITH {INTERVALS_CTE} SELECT * FROM flagged"

GAP_METRICS_GLOBAL_SQL = f"""
WITH {INTERVALS_CTE}
SELECT count(*) AS total_intervals, CAST(sum(is_gap) AS BIGINT) AS total_gaps,
       CAST(sum(CASE WHEN is_gap = 1 THEN time_diff ELSE 0 END) AS BIGINT) AS total_gap_seconds,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(is_gap) AS DOUBLE) / count(*) END AS gap_rate
FROM flagged
"""

LINES_OVER_ZERO_THRESHOLD_SQL = f"""
SELECT * FROM (
  SELECT codigo_linha AS line_code, count(*) AS total_rows,
         count(*) FILTER (WHERE velocidade = 0) AS zero_rows,
         {_pct('count(*) FILTER (WHERE velocidade = 0)', 'count(*)')} AS percent_zero_speed
  FROM pings GROUP BY codigo_linha
) WHERE percent_zero_speed > 40
"""

LINE_QUALITY_SCORECARD_SQL = f"""
WITH l AS (
  SELECT codigo_linha AS line_code, count(*) AS total_rows, count(DISTINCT id) AS vehicles,
         count(*) FILTER (WHERE velocidade = 0) AS zero_rows,
         count(*) FILTER (WHERE velocidade IS NULL) AS null_rows,
         count(*) FILTER (WHERE velocidade >= 0) AS valid_speeds,
         count(*) FILTER (WHERE velocidade >= 0 AND velocidade > 110) AS above_110,
         count(*) FILTER (WHERE velocidade >= 0 AND velocidade > 140) AS above_140
  FROM pings GROUP BY codigo_linha
)
SELECT line_code, total_rows, vehicles, zero_rows, null_rows,
       {_pct('zero_rows', 'total_rows')} AS percent_zero_speed,
       {_pct('null_rows', 'total_rows')} AS percent_null_speed,
       CASE WHEN {_pct('null_rows', 'total_rows')} = 100 THEN 'all_null'
            WHEN {_pct('null_rows', 'total_rows')} = 0 THEN 'no_null' ELSE 'partly_null' END AS null_category,
       valid_speeds, above_110, above_140
FROM l
"""

BUS_QUALITY_SCORECARD_SQL = f"""
WITH {INTERVALS_CTE},
rows_per_bus AS (
  SELECT id AS bus_id, count(*) AS total_rows,
         count(DISTINCT atualizado_em) + max(CASE WHEN atualizado_em IS NULL THEN 1 ELSE 0 END) AS times,
         count(*) FILTER (WHERE velocidade IS NULL) AS null_rows
  FROM pings WHERE id IS NOT NULL GROUP BY id
),
means AS (SELECT bus_id, avg(time_diff) AS avg_seconds FROM intervals WHERE bus_id IS NOT NULL GROUP BY bus_id)
SELECT r.bus_id, r.total_rows, r.total_rows - r.times AS duplicate_rows,
       {_pct('r.null_rows', 'r.total_rows')} AS percent_null_speed,
       coalesce(g.total_intervals, 0) AS total_intervals, m.avg_seconds AS avg_interval_seconds,
       coalesce(g.total_gaps, 0) AS total_gaps, coalesce(g.total_gap_seconds, 0) AS total_gap_seconds,
       g.gap_rate
FROM rows_per_bus r LEFT JOIN per_bus_gaps g ON r.bus_id = g.bus_id LEFT JOIN means m ON r.bus_id = m.bus_id
"""

DAILY_LINE_QUALITY_SQL = f"""
SELECT codigo_linha AS line_code, {_utc_date('atualizado_em')} AS report_date, count(*) AS total_rows,
       count(*) FILTER (WHERE velocidade = 0) AS zero_rows,
       count(*) FILTER (WHERE velocidade IS NULL) AS null_rows,
       {_pct('count(*) FILTER (WHERE velocidade = 0)', 'count(*)')} AS percent_zero_speed,
       {_pct('count(*) FILTER (WHERE velocidade IS NULL)', 'count(*)')} AS percent_null_speed
FROM pings GROUP BY 1, 2
"""

QUALITY_BY_CITY_AGENCY_SQL = f"""
WITH k AS (
  SELECT cidade, agencia, id, atualizado_em, count(*) AS c,
         count(*) FILTER (WHERE velocidade IS NULL) AS n, count(*) FILTER (WHERE velocidade = 0) AS z
  FROM pings GROUP BY cidade, agencia, id, atualizado_em
)
SELECT cidade, agencia, CAST(sum(c) AS BIGINT) AS total_rows, count(DISTINCT id) AS vehicles,
       {_pct('sum(n)', 'sum(c)')} AS percent_null_speed,
       {_pct('sum(z)', 'sum(c)')} AS percent_zero_speed,
       {_pct('sum(c) - count(*)', 'sum(c)')} AS percent_duplicates
FROM k GROUP BY cidade, agencia
"""

# The columns of operator A's feed, in declared order.
PING_COLUMNS = (
    "id", "cidade", "codigo_cidade", "adaptado", "agencia", "codigo_linha", "url_linha", "tarifa",
    "lat", "lon", "velocidade", "eletrico", "tipo", "sentido", "atualizado_em", "recebido_em",
)

COMPLETENESS_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"{_pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS percent_null FROM pings"
    for c in PING_COLUMNS
)

DUPLICATE_KEY_GROUPS_SQL = """
WITH c AS (SELECT id, atualizado_em, count(*) AS copies FROM pings GROUP BY id, atualizado_em HAVING count(*) > 1),
v AS (SELECT id, atualizado_em, count(*) AS versions FROM (SELECT DISTINCT * FROM pings) GROUP BY id, atualizado_em)
SELECT c.id, c.atualizado_em, c.copies, v.versions
FROM c JOIN v ON c.id IS NOT DISTINCT FROM v.id AND c.atualizado_em IS NOT DISTINCT FROM v.atualizado_em
"""

GAP_METRICS_AFTER_DEDUP_SQL = f"""
WITH d AS (SELECT DISTINCT id, atualizado_em FROM pings WHERE id IS NOT NULL AND atualizado_em IS NOT NULL),
l AS (SELECT id AS bus_id, atualizado_em AS t, lag(atualizado_em) OVER (PARTITION BY id ORDER BY atualizado_em) AS p FROM d),
i AS (SELECT bus_id, {_sec('t')} - {_sec('p')} AS time_diff FROM l WHERE p IS NOT NULL),
s AS (SELECT bus_id, avg(time_diff) AS a, stddev_samp(time_diff) AS sd FROM i GROUP BY bus_id),
f AS (SELECT i.bus_id, i.time_diff, CASE WHEN i.time_diff > s.a + 3 * s.sd THEN 1 ELSE 0 END AS g
      FROM i JOIN s ON i.bus_id = s.bus_id)
SELECT bus_id, count(*) AS total_intervals, CAST(sum(g) AS BIGINT) AS total_gaps,
       CAST(sum(CASE WHEN g = 1 THEN time_diff ELSE 0 END) AS BIGINT) AS total_gap_seconds,
       CAST(sum(g) AS DOUBLE) / count(*) AS gap_rate
FROM f GROUP BY bus_id
"""

GAP_THRESHOLD_SWEEP_SQL = f"""
WITH {INTERVALS_CTE},
ks AS (SELECT CAST(k AS DOUBLE) AS k FROM (VALUES (2.0), (2.5), (3.0), (4.0), (5.0)) t(k)),
x AS (
  SELECT ks.k, i.time_diff,
         CASE WHEN i.time_diff > s.avg_seconds + ks.k * s.stddev_seconds THEN 1 ELSE 0 END AS g
  FROM ks LEFT JOIN (intervals i JOIN bus_stats s ON i.bus_id = s.bus_id) ON true
)
SELECT k, count(time_diff) AS total_intervals, CAST(sum(g) FILTER (WHERE time_diff IS NOT NULL) AS BIGINT) AS total_gaps,
       CAST(sum(CASE WHEN g = 1 THEN time_diff ELSE 0 END) FILTER (WHERE time_diff IS NOT NULL) AS BIGINT) AS total_gap_seconds,
       CASE WHEN count(time_diff) = 0 THEN NULL
            ELSE CAST(sum(g) FILTER (WHERE time_diff IS NOT NULL) AS DOUBLE) / count(time_diff) END AS gap_rate
FROM x GROUP BY k
"""

SPEED_BAND_COUNTS_SQL = f"""
WITH v AS (
  SELECT CASE WHEN isnan(velocidade) OR velocidade >= 200 THEN 200
              ELSE CAST(floor(velocidade / 10) * 10 AS INTEGER) END AS band_start
  FROM pings WHERE velocidade IS NOT NULL AND velocidade >= 0
),
b AS (SELECT CAST(generate_series AS INTEGER) AS band_start FROM generate_series(0, 200, 10)),
c AS (SELECT band_start, count(*) AS speeds FROM v GROUP BY band_start)
SELECT b.band_start, coalesce(c.speeds, 0) AS speeds,
       {_pct('coalesce(c.speeds, 0)', '(SELECT count(*) FROM v)')} AS percent
FROM b LEFT JOIN c ON b.band_start = c.band_start
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (
  SELECT codigo_linha AS line_code, (epoch_us(recebido_em) - epoch_us(atualizado_em)) / 1000000.0 AS delay
  FROM pings WHERE atualizado_em IS NOT NULL
)
SELECT line_code, count(*) AS timed_rows, count(*) FILTER (WHERE delay > 600) AS late_rows,
       {_pct('count(*) FILTER (WHERE delay > 600)', 'count(*)')} AS percent_late,
       count(*) FILTER (WHERE delay < 0) AS ahead_rows, max(delay) AS max_delay_seconds
FROM d GROUP BY line_code
"""

TOP_GAP_BUSES_SQL = f"""
WITH {INTERVALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_gap_seconds DESC, bus_id) AS INTEGER) AS rank,
       bus_id, total_gaps, total_gap_seconds, gap_rate
FROM per_bus_gaps WHERE total_gaps > 0
ORDER BY total_gap_seconds DESC, bus_id LIMIT 20
"""

LONGEST_GAPS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY time_diff DESC, bus_id, updated_at) AS INTEGER) AS rank,
       bus_id, prev_time, updated_at, time_diff, gap_threshold
FROM flagged WHERE is_gap = 1
ORDER BY time_diff DESC, bus_id, updated_at LIMIT 100
"""

GAP_SEGMENTS_BY_BUS_SQL = f"""
WITH {INTERVALS_CTE},
r AS (
  SELECT id AS bus_id, atualizado_em AS t,
         lag(atualizado_em) OVER (PARTITION BY id ORDER BY atualizado_em) AS p
  FROM pings WHERE id IS NOT NULL AND atualizado_em IS NOT NULL
),
f AS (
  SELECT r.bus_id, r.t,
         CASE WHEN r.p IS NOT NULL AND {_sec('r.t')} - {_sec('r.p')} > s.avg_seconds + 3 * s.stddev_seconds
              THEN 1 ELSE 0 END AS g
  FROM r LEFT JOIN bus_stats s ON r.bus_id = s.bus_id
),
n AS (SELECT bus_id, t, 1 + sum(g) OVER (PARTITION BY bus_id ORDER BY t) AS seg FROM f)
SELECT bus_id, CAST(seg AS INTEGER) AS segment_no, min(t) AS start_time, max(t) AS end_time, count(*) AS reports
FROM n GROUP BY bus_id, seg
"""

INTERVAL_HISTOGRAM_SQL = f"""
WITH {INTERVALS_CTE},
b AS (SELECT * FROM (VALUES ('0', 0, 0), ('1-9', 1, 9), ('10-29', 10, 29), ('30-59', 30, 59), ('60-299', 60, 299),
                            ('300-1799', 300, 1799), ('1800-3599', 1800, 3599), ('3600+', 3600, NULL)) t(bucket, lo, hi)),
c AS (
  SELECT b.bucket, count(i.time_diff) AS intervals
  FROM b LEFT JOIN intervals i ON i.time_diff >= b.lo AND (b.hi IS NULL OR i.time_diff <= b.hi)
  GROUP BY b.bucket
)
SELECT bucket, intervals, {_pct('intervals', '(SELECT count(*) FROM intervals)')} AS percent FROM c
"""

GAP_METRICS_BY_LINE_SQL = f"""
WITH {INTERVALS_CTE},
r AS (
  SELECT id AS bus_id, codigo_linha AS line_code, atualizado_em AS t,
         lag(atualizado_em) OVER (PARTITION BY id ORDER BY atualizado_em, codigo_linha NULLS FIRST) AS p
  FROM pings WHERE id IS NOT NULL AND atualizado_em IS NOT NULL
),
f AS (
  SELECT r.line_code, {_sec('r.t')} - {_sec('r.p')} AS d, s.avg_seconds + 3 * s.stddev_seconds AS thr
  FROM r JOIN bus_stats s ON r.bus_id = s.bus_id WHERE r.p IS NOT NULL
)
SELECT line_code, count(*) AS total_intervals,
       CAST(sum(CASE WHEN d > thr THEN 1 ELSE 0 END) AS BIGINT) AS total_gaps,
       CAST(sum(CASE WHEN d > thr THEN d ELSE 0 END) AS BIGINT) AS total_gap_seconds,
       CAST(sum(CASE WHEN d > thr THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS gap_rate
FROM f GROUP BY line_code
"""

BUS_ACTIVITY_SPAN_SQL = f"""
SELECT id AS bus_id, min(atualizado_em) AS first_seen, max(atualizado_em) AS last_seen,
       count(atualizado_em) AS timed_reports, count(*) FILTER (WHERE atualizado_em IS NULL) AS untimed_reports,
       {_sec('max(atualizado_em)')} - {_sec('min(atualizado_em)')} AS span_seconds
FROM pings WHERE id IS NOT NULL GROUP BY id
"""

DAILY_GAP_METRICS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT {_utc_date('updated_at')} AS report_date, count(*) AS total_intervals, CAST(sum(is_gap) AS BIGINT) AS total_gaps,
       CAST(sum(CASE WHEN is_gap = 1 THEN time_diff ELSE 0 END) AS BIGINT) AS total_gap_seconds,
       CAST(sum(is_gap) AS DOUBLE) / count(*) AS gap_rate
FROM flagged GROUP BY 1
"""

HOURLY_INTERVAL_PROFILE_SQL = f"""
WITH {INTERVALS_CTE}
SELECT CAST((epoch_us(updated_at) // 3600000000) % 24 AS INTEGER) AS hour_of_day, count(*) AS intervals,
       avg(time_diff) AS avg_seconds, max(time_diff) AS max_seconds
FROM intervals GROUP BY 1
"""

SILENT_AT_END_BUSES_SQL = f"""
WITH e AS (SELECT max(atualizado_em) AS end_time FROM pings),
l AS (SELECT id AS bus_id, max(atualizado_em) AS last_seen FROM pings
      WHERE id IS NOT NULL AND atualizado_em IS NOT NULL GROUP BY id)
SELECT bus_id, last_seen, {_sec('e.end_time')} - {_sec('last_seen')} AS silent_seconds
FROM l, e WHERE {_sec('e.end_time')} - {_sec('last_seen')} > 3600
"""

MAP_COLUMNS_TO_ROLES_SQL = """
SELECT id AS bus_id, cidade, codigo_cidade, adaptado, agencia, codigo_linha AS line_code, url_linha, tarifa,
       lat, lon, velocidade AS bus_speed, eletrico, tipo, sentido AS line_direction,
       atualizado_em AS updated_at, recebido_em
FROM pings
"""

DAILY_LINE_PROFILE_SQL = f"""
SELECT codigo_linha AS line_code, {_utc_date('atualizado_em')} AS report_date, count(*) AS total_rows,
       count(*) FILTER (WHERE velocidade = 0) AS zero_rows,
       count(*) FILTER (WHERE velocidade IS NULL) AS null_rows,
       {_pct('count(*) FILTER (WHERE velocidade = 0)', 'count(*)')} AS percent_zero,
       {_pct('count(*) FILTER (WHERE velocidade IS NULL)', 'count(*)')} AS percent_null
FROM pings WHERE atualizado_em IS NOT NULL GROUP BY 1, 2
"""

# Headline figures of every check, in the order the checks run.
_CHECK_FIGURES = (
    ("zero", ZERO_SPEED_SUMMARY_SQL, ("avg_percent_zero", "lines_over_threshold", "percent_lines_over_threshold")),
    ("null", NULL_SPEED_SUMMARY_SQL, ("total_lines", "all_null_lines", "percent_all_null", "no_null_lines",
                                      "percent_no_null", "partly_null_lines", "percent_partly_null")),
    ("duplicates", DUPLICATE_RATE_SQL, ("total_rows", "distinct_rows", "percent_duplicates")),
    ("domain", SPEED_DOMAIN_SQL, ("total_valid", "above_110", "percent_above_110", "above_140", "percent_above_140")),
    ("interval", AVG_INTERVAL_OVERALL_SQL, ("overall_avg_seconds",)),
    ("gaps", GAP_METRICS_GLOBAL_SQL, ("total_intervals", "total_gaps", "total_gap_seconds", "gap_rate")),
)

ALL_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, '{metric}' AS metric, CAST({metric} AS DOUBLE) AS value FROM ({sql})"
    for check, sql, metrics in _CHECK_FIGURES
    for metric in metrics
)


# ---- Operator B's raw CSV lines -------------------------------------------------

_FEED_B_SPEC = "feed_schema WHERE feed = 'b' AND trim(spec) <> ''"
_ISO_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _field(i: int) -> str:
    raw = f"f[{i}]"
    inner = f"CASE WHEN {raw} LIKE '\"%\"' AND length({raw}) >= 2 THEN replace({raw}[2:-2], '\"\"', '\"') ELSE {raw} END"
    return f"NULLIF({inner}, '')"


def _typed(text: str, kind: str) -> str:
    if kind == "string":
        return text
    if kind == "int":
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    if kind == "double":
        return (f"CASE WHEN {text} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
                f"WHEN regexp_full_match({text}, '{_NUMBER}') THEN TRY_CAST({text} AS DOUBLE) END")
    if kind == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if kind == "timestamp":
        zoned = (f"CASE WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
                 f"THEN {text} ELSE {text} || '+00:00' END")
        return f"CASE WHEN regexp_full_match({text}, '{_ISO_TS}') THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END"
    raise ValueError(kind)


# Operator B's declared columns, in order, with their types (feed b of feed_schema).
FEED_B_COLUMNS = (
    ("veh_code", "string"), ("route_no", "string"), ("route_dir", "int"), ("speed_kmh", "double"),
    ("gps_lat", "double"), ("gps_lon", "double"), ("accessible", "boolean"), ("event_time", "timestamp"),
)

FEED_B_LINES_CTE = f"""
header AS (SELECT string_agg(trim(split_part(spec, ':', 1)), ',' ORDER BY line_no) AS h FROM {_FEED_B_SPEC}),
cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS t
  FROM feed_lines
),
data_lines AS (
  SELECT c.*, regexp_extract_all(',' || c.t, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM cleaned c, header
  WHERE c.line_no <> 1 AND trim(c.t) <> '' AND c.t <> header.h
),
typed AS (
  SELECT {', '.join(f"{_typed(_field(i + 1), kind)} AS {name}" for i, (name, kind) in enumerate(FEED_B_COLUMNS))},
         file_name, line_no, line, f
  FROM data_lines
)"""

READ_FEED_CSV_SQL = f"""
WITH {FEED_B_LINES_CTE}
SELECT {', '.join(name for name, _ in FEED_B_COLUMNS)}, file_name, line_no FROM typed
"""

CSV_FEED_MALFORMED_LINES_SQL = f"""
WITH {FEED_B_LINES_CTE},
checked AS (
  SELECT file_name, line_no, line,
         CASE WHEN len(f) <> {len(FEED_B_COLUMNS)} THEN 'field_count'
              ELSE concat_ws(',', {', '.join(
                  f"CASE WHEN {_field(i + 1)} IS NOT NULL AND {name} IS NULL THEN '{name}' END"
                  for i, (name, kind) in enumerate(FEED_B_COLUMNS) if kind != 'string')}) END AS reason
  FROM typed
)
SELECT file_name, line_no, line, reason FROM checked WHERE reason <> ''
"""

CSV_FEED_INGEST_SQL = f"""
WITH {FEED_B_LINES_CTE}
SELECT veh_code AS bus_id, route_no AS line_code, route_dir AS line_direction, speed_kmh AS bus_speed,
       gps_lat, gps_lon, accessible, event_time AS updated_at, file_name, line_no,
       {_utc_date('event_time')} AS report_date
FROM typed
"""


def _feed_headline(feed: str, source: str) -> str:
    """Headline figures of one feed given as a relation with role-named columns."""
    return f"""
SELECT '{feed}' AS feed, r.total_rows, r.percent_null_speed, r.percent_zero_speed, r.percent_duplicates,
       r.percent_above_110, g.total_intervals, g.total_gaps, g.gap_rate
FROM (
  SELECT count(*) AS total_rows,
         {_pct('count(*) FILTER (WHERE bus_speed IS NULL)', 'count(*)')} AS percent_null_speed,
         {_pct('count(*) FILTER (WHERE bus_speed = 0)', 'count(*)')} AS percent_zero_speed,
         {_pct('count(*) - (SELECT count(*) FROM (SELECT DISTINCT bus_id, updated_at FROM ' + source + '))', 'count(*)')}
             AS percent_duplicates,
         {_pct('count(*) FILTER (WHERE bus_speed >= 0 AND bus_speed > 110)', 'count(*) FILTER (WHERE bus_speed >= 0)')}
             AS percent_above_110
  FROM {source}
) r,
(
  WITH l AS (SELECT bus_id, updated_at AS t, lag(updated_at) OVER (PARTITION BY bus_id ORDER BY updated_at) AS p
             FROM {source} WHERE updated_at IS NOT NULL),
  i AS (SELECT bus_id, {_sec('t')} - {_sec('p')} AS d FROM l WHERE p IS NOT NULL AND bus_id IS NOT NULL),
  s AS (SELECT bus_id, avg(d) + 3 * stddev_samp(d) AS thr FROM i GROUP BY bus_id)
  SELECT count(*) AS total_intervals,
         CAST(sum(CASE WHEN i.d > s.thr THEN 1 ELSE 0 END) AS BIGINT) AS total_gaps,
         CASE WHEN count(*) = 0 THEN NULL
              ELSE CAST(sum(CASE WHEN i.d > s.thr THEN 1 ELSE 0 END) AS DOUBLE) / count(*) END AS gap_rate
  FROM i JOIN s ON i.bus_id = s.bus_id
) g
"""


CROSS_FEED_QUALITY_SQL = f"""
WITH {FEED_B_LINES_CTE},
feed_a AS (SELECT id AS bus_id, velocidade AS bus_speed, atualizado_em AS updated_at FROM pings),
feed_b AS (SELECT veh_code AS bus_id, speed_kmh AS bus_speed, event_time AS updated_at FROM typed)
{_feed_headline('a', 'feed_a')}
UNION ALL
{_feed_headline('b', 'feed_b')}
"""


# ---- Streaming results (their final state over the whole table) ---------------

SILENCE_ALERTS_SQL = f"""
WITH l AS (SELECT id, atualizado_em AS t, lag(atualizado_em) OVER (PARTITION BY id ORDER BY atualizado_em) AS p
           FROM pings WHERE atualizado_em IS NOT NULL AND id IS NOT NULL)
SELECT id AS bus_id, p AS silent_from, t AS silent_until, {_sec('t')} - {_sec('p')} AS silent_seconds
FROM l WHERE p IS NOT NULL AND {_sec('t')} - {_sec('p')} > 1800
"""

LINE_QUALITY_WINDOWS_SQL = f"""
WITH r AS (
  SELECT codigo_linha AS line_code, velocidade AS v, recebido_em,
         to_timestamp((epoch_us(atualizado_em) // 300000000) * 300) AS window_start
  FROM pings WHERE atualizado_em IS NOT NULL)
SELECT line_code, window_start, count(*) AS total_rows,
       count(*) FILTER (WHERE v = 0) AS zero_rows, count(*) FILTER (WHERE v IS NULL) AS null_rows,
       {_pct('count(*) FILTER (WHERE v = 0)', 'count(*)')} AS percent_zero,
       {_pct('count(*) FILTER (WHERE v IS NULL)', 'count(*)')} AS percent_null
FROM r WHERE epoch_us(recebido_em) <= epoch_us(window_start) + 900000000
GROUP BY line_code, window_start
"""


POSITION_QUALITY_BY_LINE_SQL = f"""
SELECT codigo_linha AS line_code, count(*) AS total_rows,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS missing_position,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_position,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND (abs(lat) > 90 OR abs(lon) > 180)) AS out_of_range,
       {_pct('count(*) FILTER (WHERE lat IS NULL OR lon IS NULL)', 'count(*)')} AS percent_missing_position,
       {_pct('count(*) FILTER (WHERE lat = 0 AND lon = 0)', 'count(*)')} AS percent_zero_position,
       {_pct('count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND (abs(lat) > 90 OR abs(lon) > 180))', 'count(*)')}
           AS percent_out_of_range
FROM pings GROUP BY codigo_linha
"""

LINE_DIRECTION_BALANCE_SQL = f"""
SELECT codigo_linha AS line_code, count(*) AS total_rows,
       count(*) FILTER (WHERE sentido = 0) AS direction_0_rows,
       count(*) FILTER (WHERE sentido = 1) AS direction_1_rows,
       count(*) FILTER (WHERE sentido IS NOT NULL AND sentido NOT IN (0, 1)) AS other_direction_rows,
       count(*) FILTER (WHERE sentido IS NULL) AS null_direction_rows,
       {_pct('count(*) FILTER (WHERE sentido = 0)', 'count(*)')} AS percent_direction_0,
       {_pct('count(*) FILTER (WHERE sentido = 1)', 'count(*)')} AS percent_direction_1,
       CASE WHEN count(*) FILTER (WHERE sentido IN (0, 1)) = 0 THEN NULL
            ELSE CAST(abs(count(*) FILTER (WHERE sentido = 0) - count(*) FILTER (WHERE sentido = 1)) AS DOUBLE)
                 / count(*) FILTER (WHERE sentido IN (0, 1)) END AS imbalance
FROM pings GROUP BY codigo_linha
"""

VEHICLE_TRIPS_SQL = f"""
WITH counted AS (
  SELECT id, codigo_linha, sentido, atualizado_em FROM pings
  WHERE id IS NOT NULL AND codigo_linha IS NOT NULL AND sentido IS NOT NULL AND atualizado_em IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN lag(codigo_linha) OVER w = codigo_linha AND lag(sentido) OVER w = sentido
                  AND {_sec('atualizado_em')} - {_sec('lag(atualizado_em) OVER w')} <= 1800 THEN 0 ELSE 1 END AS starts
  FROM counted WINDOW w AS (PARTITION BY id ORDER BY atualizado_em, codigo_linha, sentido)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY atualizado_em, codigo_linha, sentido ROWS UNBOUNDED PRECEDING) AS trip_no
  FROM flagged
)
SELECT id AS bus_id, CAST(trip_no AS BIGINT) AS trip_no, any_value(codigo_linha) AS line_code, any_value(sentido) AS line_direction,
       min(atualizado_em) AS start_time, max(atualizado_em) AS end_time, count(*) AS reports
FROM numbered GROUP BY id, trip_no
"""

# Why a report is unsound by itself; NULL if it is sound.
_UNSOUND = """CASE WHEN id IS NULL THEN 'no_vehicle' WHEN atualizado_em IS NULL THEN 'no_time'
       WHEN velocidade IS NULL THEN 'no_speed' WHEN velocidade < 0 THEN 'negative_speed'
       WHEN velocidade > 140 THEN 'high_speed' END"""

_LATEST_FIRST = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("recebido_em", "cidade", "codigo_cidade", "adaptado", "agencia", "codigo_linha", "url_linha", "tarifa",
              "lat", "lon", "velocidade", "eletrico", "tipo", "sentido")
)

_RANKED_REPORTS = f"""
SELECT *, {_UNSOUND} AS unsound,
       row_number() OVER (PARTITION BY id, atualizado_em, {_UNSOUND} ORDER BY {_LATEST_FIRST}) AS place
FROM pings
"""

CLEAN_FEED_SQL = f"""
SELECT * EXCLUDE (unsound, place) FROM ({_RANKED_REPORTS}) WHERE unsound IS NULL AND place = 1
"""

HELD_BACK_REPORTS_SQL = f"""
SELECT * EXCLUDE (unsound, place), coalesce(unsound, 'repeat') AS reason
FROM ({_RANKED_REPORTS}) WHERE unsound IS NOT NULL OR place > 1
"""

POSITIONS_OUTSIDE_USUAL_AREA_SQL = f"""
WITH placed AS (
  SELECT codigo_cidade AS city, lat, lon,
         lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(coalesce(lat, 0)) AND NOT isnan(coalesce(lon, 0)) AS positioned
  FROM pings WHERE codigo_cidade IS NOT NULL
),
judged AS (
  SELECT *, positioned AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) AS usable FROM placed
),
quartiles AS (
  SELECT city, quantile_cont(lat, 0.25) AS a1, quantile_cont(lat, 0.75) AS a3,
         quantile_cont(lon, 0.25) AS o1, quantile_cont(lon, 0.75) AS o3
  FROM judged WHERE usable GROUP BY city
),
ranges AS (
  SELECT city, a1 - 3 * (a3 - a1) AS lat_min, a3 + 3 * (a3 - a1) AS lat_max,
         o1 - 3 * (o3 - o1) AS lon_min, o3 + 3 * (o3 - o1) AS lon_max
  FROM quartiles
),
counted AS (
  SELECT j.city, count(*) FILTER (WHERE positioned) AS positioned_reports,
         any_value(lat_min) AS lat_min, any_value(lat_max) AS lat_max, any_value(lon_min) AS lon_min, any_value(lon_max) AS lon_max,
         count(*) FILTER (WHERE positioned AND (NOT usable OR lat < lat_min OR lat > lat_max OR lon < lon_min OR lon > lon_max)) AS outside_reports
  FROM judged j LEFT JOIN ranges r ON j.city = r.city GROUP BY j.city
)
SELECT city AS city_code, positioned_reports, lat_min, lat_max, lon_min, lon_max, outside_reports,
       {_pct('outside_reports', 'positioned_reports')} AS percent_outside
FROM counted
"""


def _rise(part: str) -> str:
    q = f"(({part} + base_{part}) / (total_rows + baseline_rows))"
    return (
        f"CASE WHEN {part} + base_{part} IN (0, total_rows + baseline_rows) THEN 0.0 "
        f"ELSE ({part} / total_rows - base_{part} / baseline_rows) "
        f"/ sqrt({q} * (1 - {q}) * (1 / total_rows + 1 / baseline_rows)) END"
    )


LINE_QUALITY_DRIFT_SQL = f"""
WITH daily AS (
  SELECT codigo_linha AS line_code, {_utc_date('atualizado_em')} AS report_date, count(*) AS total_rows,
         count(*) FILTER (WHERE velocidade IS NULL) AS nulls, count(*) FILTER (WHERE velocidade = 0) AS zeros
  FROM pings WHERE atualizado_em IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT d.*, sum(b.total_rows) AS baseline_rows, sum(b.nulls) AS base_nulls, sum(b.zeros) AS base_zeros
  FROM daily d JOIN daily b
    ON d.line_code IS NOT DISTINCT FROM b.line_code AND b.report_date BETWEEN d.report_date - 7 AND d.report_date - 1
  GROUP BY ALL
),
tested AS (SELECT *, {_rise('nulls')} AS null_z, {_rise('zeros')} AS zero_z FROM compared)
SELECT line_code, report_date, total_rows, CAST(baseline_rows AS BIGINT) AS baseline_rows,
       nulls / total_rows * 100 AS percent_null_speed, base_nulls / baseline_rows * 100 AS baseline_percent_null, null_z,
       zeros / total_rows * 100 AS percent_zero_speed, base_zeros / baseline_rows * 100 AS baseline_percent_zero, zero_z,
       CASE WHEN null_z > 3 OR zero_z > 3 THEN 1 ELSE 0 END AS has_drifted
FROM tested
"""

REPORT_COVERAGE_SQL = f"""
WITH times AS (SELECT DISTINCT id, atualizado_em FROM pings WHERE id IS NOT NULL AND atualizado_em IS NOT NULL),
lagged AS (
  SELECT id, atualizado_em, {_sec('atualizado_em')} - {_sec('lag(atualizado_em) OVER (PARTITION BY id ORDER BY atualizado_em)')} AS seconds
  FROM times
),
steps AS (SELECT * FROM lagged WHERE seconds IS NOT NULL),
typical AS (SELECT id, greatest(1.0, quantile_cont(CAST(seconds AS DOUBLE), 0.5)) AS typical_seconds FROM steps GROUP BY id),
counted AS (
  SELECT s.id, {_utc_date('atualizado_em')} AS report_date, typical_seconds, count(*) AS received,
         CAST(sum(greatest(0, floor(seconds / typical_seconds + 0.5) - 1)) AS BIGINT) AS missing
  FROM steps s JOIN typical t ON s.id = t.id WHERE seconds <= 3600 GROUP BY ALL
)
SELECT id AS bus_id, report_date, typical_seconds, received AS received_reports, missing AS missing_reports,
       received / (received + missing) * 100 AS percent_received
FROM counted
"""


def _consistency(entity: str, attribute: str) -> str:
    return f"""
SELECT '{entity}' AS entity_column, '{attribute}' AS attribute_column, count(*) AS entities,
       count(*) FILTER (WHERE n > 1) AS conflicting_entities, {_pct('count(*) FILTER (WHERE n > 1)', 'count(*)')} AS percent_conflicting,
       CAST(coalesce(sum(total - most), 0) AS BIGINT) AS minority_rows
FROM (SELECT e, count(*) AS n, sum(c) AS total, max(c) AS most
      FROM (SELECT {entity} AS e, {attribute} AS a, count(*) AS c FROM pings
            WHERE {entity} IS NOT NULL AND {attribute} IS NOT NULL GROUP BY ALL) GROUP BY e)"""


ATTRIBUTE_CONSISTENCY_SQL = " UNION ALL ".join(
    _consistency(*pair)
    for pair in (("id", "codigo_cidade"), ("id", "agencia"), ("id", "adaptado"), ("id", "eletrico"), ("id", "tipo"),
                 ("codigo_linha", "tarifa"), ("codigo_cidade", "cidade"))
)

_SPELLINGS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS spelling, count(*) AS n FROM pings WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("id", "codigo_linha", "cidade", "agencia")
)

CODE_SPELLING_REPAIRS_SQL = f"""
WITH coded AS (
  SELECT *, lower(regexp_replace(spelling, '^[\\s\\x0B\\x85\\p{{Z}}]+|[\\s\\x0B\\x85\\p{{Z}}]+$', '', 'g')) AS code FROM ({_SPELLINGS})
),
ranked AS (
  SELECT *, first(spelling) OVER w AS main_spelling, first(n) OVER w AS main_rows FROM coded WHERE code <> ''
  WINDOW w AS (PARTITION BY column_name, code ORDER BY n DESC, spelling)
)
SELECT column_name, spelling, main_spelling, n AS spelling_rows, main_rows FROM ranked WHERE spelling <> main_spelling
"""

_USABLE_POSITION = """id IS NOT NULL AND atualizado_em IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)"""

SPEED_MOVEMENT_SQL = f"""
WITH states AS (SELECT DISTINCT id, atualizado_em, lat, lon, velocidade FROM pings WHERE {_USABLE_POSITION}),
settled AS (SELECT * FROM states QUALIFY count(*) OVER (PARTITION BY id, atualizado_em) = 1),
steps AS (
  SELECT id, lat, lon, velocidade AS v, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(velocidade) OVER w AS v0,
         (epoch_us(atualizado_em) - lag(epoch_us(atualizado_em)) OVER w) / 1e6 AS seconds
  FROM settled WINDOW w AS (PARTITION BY id ORDER BY atualizado_em)),
moved AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
            + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS km
  FROM steps WHERE seconds <= 300),
judged AS (
  SELECT id, coalesce(v = 0 AND v0 = 0 AND km > 0.1, false) AS a,
         coalesce(v > 0 AND v0 > 0 AND lat = lat0 AND lon = lon0, false) AS b, km / (seconds / 3600) > 140 AS c
  FROM moved)
SELECT id AS bus_id, count(*) AS moves, count(*) FILTER (WHERE a) AS zero_but_moved, count(*) FILTER (WHERE b) AS speed_but_still,
       count(*) FILTER (WHERE c) AS impossible_moves, {_pct('count(*) FILTER (WHERE a OR b OR c)', 'count(*)')} AS percent_contradictory
FROM judged GROUP BY id
"""

POSITIONS_BY_MINUTE_SQL = f"""
WITH places AS (SELECT DISTINCT id, epoch_us(atualizado_em) AS t, lat, lon FROM pings WHERE {_USABLE_POSITION}),
settled AS (SELECT * FROM places QUALIFY count(*) OVER (PARTITION BY id, t) = 1),
steps AS (SELECT *, lead(t) OVER w AS t1, lead(lat) OVER w AS lat1, lead(lon) OVER w AS lon1
          FROM settled WINDOW w AS (PARTITION BY id ORDER BY t)),
between_reports AS (
  SELECT *, unnest(range((t // 60000000 + 1) * 60000000, t1, 60000000)) AS m FROM steps WHERE t1 - t <= 300000000)
SELECT id AS bus_id, make_timestamp(t) AS minute, lat, lon FROM settled WHERE t % 60000000 = 0
UNION ALL
SELECT id, make_timestamp(m), lat + (lat1 - lat) * ((m - t) / (t1 - t)), lon + (lon1 - lon) * ((m - t) / (t1 - t)) FROM between_reports
"""

SHARED_SILENCES_SQL = f"""
WITH {INTERVALS_CTE},
silent AS (
  SELECT bus_id, prev_time AS silent_from, updated_at AS silent_until, time_diff AS silent_seconds,
         {_sec('prev_time')} AS a, {_sec('updated_at')} AS b, ({_sec('prev_time')} + {_sec('updated_at')}) // 2 AS m
  FROM flagged WHERE is_gap = 1),
spans AS (SELECT id, min({_sec('atualizado_em')}) AS a, max({_sec('atualizado_em')}) AS b
          FROM pings WHERE id IS NOT NULL AND atualizado_em IS NOT NULL GROUP BY id),
counted AS (
  SELECT s.*, (SELECT count(*) FROM spans o WHERE o.id <> s.bus_id AND o.a <= s.m AND o.b > s.m) AS others_in_service,
         (SELECT count(DISTINCT o.bus_id) FROM silent o WHERE o.bus_id <> s.bus_id AND o.a <= s.m AND o.b > s.m) AS others_silent
  FROM silent s)
SELECT bus_id, silent_from, silent_until, silent_seconds, others_in_service, others_silent,
       {_pct('others_silent', 'others_in_service')} AS percent_silent,
       CAST({_pct('others_silent', 'others_in_service')} > 50 AS INTEGER) AS is_shared
FROM counted
"""

STORED_PROFILE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{profile}' AS profile, '{metric}' AS metric, CAST({metric} AS DOUBLE) AS value FROM ({sql})"
    for profile, sql, metrics in (
        ("zero", ZERO_SPEED_SUMMARY_SQL, ("avg_percent_zero", "lines_over_threshold", "percent_lines_over_threshold")),
        ("null", NULL_SPEED_SUMMARY_SQL, ("total_lines", "all_null_lines", "percent_all_null", "no_null_lines",
                                          "percent_no_null", "partly_null_lines", "percent_partly_null")),
    )
    for metric in metrics
)
