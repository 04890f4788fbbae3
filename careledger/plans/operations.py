"""Operations reports over the serving API's logs and scraped gauges.

:mod:`careledger.streaming.requests` keeps the typed events of arriving log
lines, to which the same operators apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import monitoring as mon
from careledger.operators import requests as req
from careledger.session import run_dir
from careledger.sources.tables import Tables, as_utc, write_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return req.request_events(Tables(spark, root).request_log)


def request_events(spark: SparkSession, root: str) -> DataFrame:
    """Shipped log lines as typed request events with a route handler.

    Unparseable lines, the unmetered paths and repeated deliveries (same
    instance and line) are left out.
    """
    return _events(spark, root)


def request_rate(spark: SparkSession, root: str, width: str = "5 minutes",
                 slide: str = "30 seconds") -> DataFrame:
    """Requests per second by method, handler and status over sliding windows."""
    return req.request_rate(_events(spark, root), width, slide)


def server_error_rate(spark: SparkSession, root: str, width: str = "5 minutes",
                      slide: str = "30 seconds") -> DataFrame:
    """Server errors per second over sliding windows (windows with events)."""
    return req.server_error_rate(_events(spark, root), width, slide)


def error_success_ratio(spark: SparkSession, root: str, width: str = "5 minutes",
                        slide: str = "30 seconds") -> DataFrame:
    """Share of server errors and its complement over sliding windows."""
    return req.error_success_ratio(_events(spark, root), width, slide)


def latency_p95(spark: SparkSession, root: str, width: str = "5 minutes",
                slide: str = "30 seconds") -> DataFrame:
    """Exact p95 duration per sliding window, per handler and overall ('*')."""
    path = f"{run_dir(spark, 'duration_counts')}/counts.parquet"
    write_table(req.duration_counts(_events(spark, root), width, slide), path)
    return req.p95_of_counts(as_utc(spark.read.parquet(path)), width, slide)


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95, p99 duration per handler over the whole log."""
    return req.approx_latency_quantiles(_events(spark, root))


def idle_periods(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """Spells of at least ``gap_seconds`` without a metered request, per instance."""
    return req.idle_periods(_events(spark, root), gap_seconds)


def latest_gauges(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest value of each gauge per instance, plus uptime at ``as_of``.

    ``as_of`` defaults to the newest sample time, so the report describes
    the end of the scraped period.
    """
    return mon.latest_gauges(Tables(spark, root).metric_samples, as_of)


def _alerts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Days with ticks, and the episodes; lines are parsed and counted once."""
    out, samples = run_dir(spark, "alerts"), Tables(spark, root).metric_samples

    def kept(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}.parquet")
        return as_utc(spark.read.parquet(f"{out}/{name}.parquet"))

    ticks = kept(mon.event_ticks(_events(spark, root)), "event_ticks")
    days = kept(mon.tick_days(samples, ticks), "days")
    return days, mon.sustained_alerts(mon.alert_changes(samples, ticks, days), days)


def sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert episodes that held for their rule's hold time."""
    return _alerts(spark, root)[1]


def firing_alert_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of alerts firing at each 30-second evaluation tick."""
    return mon.firing_alert_count(*_alerts(spark, root))


def key_usage(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Requests and last use per active, unexpired API key.

    Writes the keys table with ``usage_count`` increased and ``last_used_at``
    moved forward, and returns the usage per key.
    """
    t = Tables(spark, root)
    out = (out_dir or run_dir(spark, "key_usage")).rstrip("/")
    usage_path = f"{out}/key_usage.parquet"
    write_table(mon.key_usage(_events(spark, root), t.api_keys), usage_path)
    usage = as_utc(spark.read.parquet(usage_path))
    write_table(mon.apply_key_usage(t.api_keys, usage), f"{out}/api_keys.parquet")
    return usage


# ---------------------------------------------------------------- reference SQL

_EVENTS_CTE = """
dedup AS (SELECT DISTINCT instance, line FROM request_log),
parsed AS (SELECT instance, try(json(line)) AS j FROM dedup),
typed AS (
  SELECT instance, try(strptime(j->>'asctime', '%Y-%m-%d %H:%M:%S,%g'))::TIMESTAMP AS ts,
         j->>'method' AS method, j->>'path' AS path,
         try((j->>'status_code')::INTEGER) AS status_code,
         try((j->>'duration_ms')::DOUBLE) AS duration_ms, try((j->>'key_id')::BIGINT) AS key_id
  FROM parsed WHERE j IS NOT NULL),
events AS (
  SELECT ts, instance, method, path,
         CASE WHEN regexp_full_match(path, '/api/corporations/[^/]+(/financials|/facilities)?')
                THEN '/api/corporations/{corporation_id}' ||
                     coalesce(nullif(regexp_extract(path, '(/financials|/facilities)$', 1), ''), '')
              WHEN regexp_full_match(path, '/api/facilities/prefecture/[^/]+/summary')
                THEN '/api/facilities/prefecture/{prefecture}/summary'
              WHEN regexp_full_match(path, '/api/facilities/[^/]+') THEN '/api/facilities/{facility_id}'
              ELSE path END AS handler,
         status_code, duration_ms, key_id
  FROM typed
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL AND status_code IS NOT NULL
    AND duration_ms IS NOT NULL AND path NOT IN ('/metrics', '/health', '/docs', '/openapi.json'))
"""

REQUEST_EVENTS_SQL = "WITH " + _EVENTS_CTE + "SELECT * FROM events"

_WINDOWS_CTE = _EVENTS_CTE + """,
win AS (
  SELECT e.*, make_timestamp((k * 30000000)::BIGINT) AS window_start
  FROM events e, unnest(generate_series(floor(epoch_us(ts) / 30000000)::BIGINT - 9,
                                        floor(epoch_us(ts) / 30000000)::BIGINT)) AS g(k))
"""

REQUEST_RATE_SQL = "WITH " + _WINDOWS_CTE + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, method, handler, status_code,
       count(*)::BIGINT AS requests, count(*) / 300.0 AS rate
FROM win GROUP BY window_start, method, handler, status_code
"""

SERVER_ERROR_RATE_SQL = "WITH " + _WINDOWS_CTE + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599)::BIGINT AS errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / 300.0 AS rate
FROM win GROUP BY window_start
"""

ERROR_SUCCESS_RATIO_SQL = "WITH " + _WINDOWS_CTE + """
SELECT window_start, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599)::BIGINT AS errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) AS error_ratio,
       1 - count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) AS success_ratio
FROM win GROUP BY window_start
"""

LATENCY_P95_SQL = "WITH " + _WINDOWS_CTE + """
SELECT window_start, handler, count(*)::BIGINT AS requests,
       list_sort(list(duration_ms))[(95 * count(*) + 99) // 100] AS p95_ms
FROM win GROUP BY window_start, handler
UNION ALL
SELECT window_start, '*', count(*)::BIGINT,
       list_sort(list(duration_ms))[(95 * count(*) + 99) // 100]
FROM win GROUP BY window_start
"""

IDLE_PERIODS_SQL = "WITH " + _EVENTS_CTE + """,
seq AS (SELECT instance, ts, lead(ts) OVER (PARTITION BY instance ORDER BY ts) AS nxt FROM events)
SELECT instance, ts AS idle_from, nxt AS idle_until, (epoch_us(nxt) - epoch_us(ts)) / 1e6 AS idle_seconds
FROM seq WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(ts) >= 3600000000::BIGINT
"""

LATEST_GAUGES_SQL = """
WITH good AS (SELECT DISTINCT * FROM metric_samples WHERE value IS NOT NULL),
latest AS (
  SELECT instance, metric, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY instance, metric ORDER BY ts DESC, value DESC) AS rn
    FROM good) WHERE rn = 1),
newest AS (SELECT max(ts) AS as_of FROM metric_samples)
SELECT * FROM latest
UNION ALL
SELECT l.instance, 'uptime_seconds', a.as_of, epoch_us(a.as_of) / 1e6 - l.value
FROM latest l, newest a WHERE l.metric = 'process_start_time_seconds'
"""

KEY_USAGE_SQL = "WITH " + _EVENTS_CTE + """
SELECT e.key_id, count(*)::BIGINT AS requests, max(e.ts) AS last_used_at
FROM events e JOIN api_keys k ON k.id = e.key_id
WHERE k.is_active AND (k.expires_at IS NULL OR k.expires_at > e.ts)
GROUP BY e.key_id
"""
