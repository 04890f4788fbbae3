"""Access-log parsing and request metrics: rates, ratios, percentiles, idle spells.

Every function takes a DataFrame and returns one, so the same code runs on a
stored log and on the events that :mod:`careledger.streaming.requests` keeps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Paths the request metrics leave out (scrapes, health checks, docs).
UNMETERED_PATHS = ("/metrics", "/health", "/docs", "/openapi.json")

#: Fields of one shipped log line.
LINE_SCHEMA = T.StructType([
    T.StructField("asctime", T.StringType()), T.StructField("levelname", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("duration_ms", T.DoubleType()),
    T.StructField("key_id", T.LongType()),
])

#: Ranges of durations from one value to its double, in which percentiles are located first.
RANGES = 2

EVENT_COLUMNS = ["ts", "instance", "method", "path", "handler", "status_code", "duration_ms",
                 "key_id"]


def handler_of(path: Column) -> Column:
    """The route template of a request path; other paths stay as they are."""
    corp = r"^/api/corporations/[^/]+(/financials|/facilities)?$"
    pref = r"^/api/facilities/prefecture/[^/]+/summary$"
    fac = r"^/api/facilities/[^/]+$"
    return (F.when(path.rlike(corp),
                   F.concat(F.lit("/api/corporations/{corporation_id}"), F.regexp_extract(path, corp, 1)))
            .when(path.rlike(pref), F.lit("/api/facilities/prefecture/{prefecture}/summary"))
            .when(path.rlike(fac), F.lit("/api/facilities/{facility_id}"))
            .otherwise(path))


def parse_lines(log: DataFrame) -> DataFrame:
    """Log rows with the parsed line in ``_p`` and ``_ok`` telling if it counts."""
    p = F.from_json(F.col("line"), LINE_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = log.withColumn("_p", p)
    ts = F.try_to_timestamp(F.col("_p.asctime"), F.lit("yyyy-MM-dd HH:mm:ss,SSS"))
    ok = (F.col("_p").isNotNull() & ts.isNotNull() & F.col("_p.method").isNotNull()
          & F.col("_p.path").isNotNull() & F.col("_p.status_code").isNotNull()
          & F.col("_p.duration_ms").isNotNull())
    return parsed.withColumn("_ts", ts).withColumn("_ok", F.coalesce(ok, F.lit(False)))


def to_events(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counted lines of :func:`parse_lines` as typed request events."""
    good = parsed.where(F.col("_ok") & ~F.col("_p.path").isin(list(UNMETERED_PATHS)))
    return good.select(*keep,
        F.col("_ts").alias("ts"), "instance", F.col("_p.method").alias("method"),
        F.col("_p.path").alias("path"), handler_of(F.col("_p.path")).alias("handler"),
        F.col("_p.status_code").alias("status_code"), F.col("_p.duration_ms").alias("duration_ms"),
        F.col("_p.key_id").alias("key_id"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that are not a usable JSON request record."""
    return parsed.where(~F.col("_ok")).select("received_at", "instance", "line")


def request_events(log: DataFrame) -> DataFrame:
    """Typed request events; a line delivered twice (same instance and text) counts once."""
    return to_events(parse_lines(log.dropDuplicates(["instance", "line"])))


# ---------------------------------------------------------------- windows

def _windowed(events: DataFrame, width: str, slide: str) -> DataFrame:
    return events.withColumn("w", F.window("ts", width, slide))


def _seconds(duration: str) -> float:
    n, unit = duration.split()
    return float(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600,
                       "hours": 3600}[unit]


def _pane(width: str, slide: str) -> str:
    """The longest stretch of time that no window edge cuts."""
    return f"{math.gcd(int(_seconds(width)), int(_seconds(slide)))} seconds"


def request_counts(events: DataFrame, width: str = "5 minutes", slide: str = "30 seconds") -> DataFrame:
    """Requests per pane, method, handler and status: ``ts, method, handler, status_code, n``.

    Counts of separate parts of a log stand for its events in all rates below.
    """
    keys = ("method", "handler", "status_code")
    return events.groupBy(F.window("ts", _pane(width, slide)).start.alias("ts"), *keys).agg(F.count(F.lit(1)).alias("n"))


def _window_counts(source: DataFrame, width: str, slide: str, keys: list[str], **counted: Column) -> DataFrame:
    """Requests for which the ``counted`` conditions hold, per sliding window ``w`` and ``keys``.

    ``source`` holds events or :func:`request_counts`.  They are counted once, in
    panes that no window edge cuts; only the panes' rows are then copied into the
    windows that cover them.
    """
    times = F.col("n") if "n" in source.columns else F.lit(1)
    panes = (source.groupBy(F.window("ts", _pane(width, slide)).alias("pane"), *keys)
             .agg(*[F.sum(F.when(cond, times).otherwise(0)).alias(name) for name, cond in counted.items()])
             .select(F.col("pane.start").alias("ts"), *keys, *counted))
    return _windowed(panes, width, slide).groupBy("w", *keys).agg(*[F.sum(name).alias(name) for name in counted])


def request_rate(requests: DataFrame, width: str = "5 minutes", slide: str = "30 seconds") -> DataFrame:
    """Requests and requests per second by method, handler and status per window."""
    g = _window_counts(requests, width, slide, ["method", "handler", "status_code"], requests=F.lit(True))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "method", "handler", "status_code", "requests",
                    (F.col("requests") / F.lit(_seconds(width))).alias("rate"))


def _is_error(status: Column) -> Column:
    return status.between(500, 599)


def server_error_rate(requests: DataFrame, width: str = "5 minutes", slide: str = "30 seconds") -> DataFrame:
    """Server errors (status 500-599) and errors per second per window."""
    g = _window_counts(requests, width, slide, [], errors=_is_error(F.col("status_code")))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("errors").cast("long"),
                    (F.col("errors") / F.lit(_seconds(width))).alias("rate"))


def error_success_ratio(requests: DataFrame, width: str = "5 minutes",
                        slide: str = "30 seconds") -> DataFrame:
    """Share of server errors among all requests per window, and its complement."""
    g = _window_counts(requests, width, slide, [], requests=F.lit(True),
                       errors=_is_error(F.col("status_code")))
    ratio = F.col("errors") / F.col("requests")
    return g.select(F.col("w.start").alias("window_start"), F.col("requests").cast("long"),
                    F.col("errors").cast("long"), ratio.alias("error_ratio"),
                    (F.lit(1.0) - ratio).alias("success_ratio"))


def duration_counts(events: DataFrame, width: str = "5 minutes", slide: str = "30 seconds") -> DataFrame:
    """Requests per pane, handler and duration: ``pane, handler, duration_ms, n``.

    Counts of separate parts of a log add up to those of the whole.
    """
    return events.groupBy(F.window("ts", _pane(width, slide)).start.alias("pane"), "handler", "duration_ms").agg(
        F.count(F.lit(1)).alias("n"))


def p95_of_counts(counts: DataFrame, width: str = "5 minutes", slide: str = "30 seconds") -> DataFrame:
    """Exact p95 per window and handler from :func:`duration_counts`, plus handler '*' overall.

    Durations fall into ranges, ``RANGES`` to a doubling.  The number of
    requests per pane and range is enough to find the range that holds a
    window's p95, and how far into it the value lies; only the durations in
    that range are then looked at.
    """
    pane = _pane(width, slide)
    size = F.when(F.col("duration_ms") > 0, F.floor(F.log2("duration_ms") * RANGES)).otherwise(F.lit(-(1 << 20)))
    both = counts.select("pane", F.explode(F.array("handler", F.lit("*"))).alias("handler"), size.alias("size"), "duration_ms", "n")
    in_panes = both.groupBy(F.col("pane").alias("ts"), "handler", "size").agg(F.sum("n").alias("n"))
    in_windows = _windowed(in_panes, width, slide).groupBy("w", "handler", "size").agg(F.sum("n").alias("n"))
    of_window = Window.partitionBy("w", "handler")
    rank = F.floor((F.col("requests") * 95 + 99) / 100)
    found = (in_windows.withColumn("requests", F.sum("n").over(of_window))
             .withColumn("up_to", F.sum("n").over(of_window.orderBy("size")))
             .where((F.col("up_to") >= rank) & (F.col("up_to") - F.col("n") < rank))
             .select("w", "handler", "size", "requests", (rank - F.col("up_to") + F.col("n")).alias("place"),
                     F.explode(F.sequence("w.start", F.col("w.end") - F.expr(f"INTERVAL {pane}"), F.expr(f"INTERVAL {pane}"))).alias("pane")))
    durations = found.join(both, ["pane", "handler", "size"]).groupBy("w", "handler", "requests", "place", "duration_ms").agg(
        F.sum("n").alias("n"))
    reached = durations.withColumn("up_to", F.sum("n").over(of_window.orderBy("duration_ms"))).where("up_to >= place")
    return reached.groupBy("w", "handler", "requests").agg(F.min("duration_ms").alias("p95_ms")).select(
        F.col("w.start").alias("window_start"), "handler", "requests", "p95_ms")


def latency_p95(events: DataFrame, width: str = "5 minutes", slide: str = "30 seconds") -> DataFrame:
    """Smallest duration with at least 95% of a window's durations at or below it, per handler and overall ('*')."""
    return p95_of_counts(duration_counts(events, width, slide), width, slide)


def approx_latency_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of durations per handler (rank error 1/accuracy)."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    g = events.groupBy("handler").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return g.select("handler", F.col("requests").cast("long"),
                    F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms"))


def active_spans(events: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """First and last event per instance and stretch of ``gap_seconds``: ``instance, bucket, first, last``."""
    b = F.floor(F.unix_micros("ts") / F.lit(gap_seconds * 1_000_000)).alias("bucket")
    return events.groupBy("instance", b).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def idle_between(spans: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Idle periods from the :func:`active_spans` of one log or of several parts of it.

    Two events in one stretch are always closer than the gap, so every idle
    spell runs from the last event of one stretch to the first event of the
    next.  Only these few rows per instance are ordered: no task ever sorts the
    events of a busy instance, and a late event only moves the ends of its stretch.
    """
    per = spans.groupBy("instance", "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    nxt = F.lead("first").over(Window.partitionBy("instance").orderBy("bucket"))
    idle = per.select("instance", F.col("last").alias("idle_from"), nxt.alias("idle_until"))
    secs = (F.unix_micros("idle_until") - F.unix_micros("idle_from")) / F.lit(1_000_000.0)
    return (idle.where(F.col("idle_until").isNotNull())
            .select("instance", "idle_from", "idle_until", secs.alias("idle_seconds"))
            .where(F.col("idle_seconds") >= F.lit(float(gap_seconds))))


def idle_periods(events: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Consecutive events of an instance at least ``gap_seconds`` apart."""
    return idle_between(active_spans(events, gap_seconds), gap_seconds)
