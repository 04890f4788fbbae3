"""Gauges and alert episodes from scraped samples and request events.

Alert rules hold at ticks, every 30 seconds.  No rule is evaluated tick by
tick: samples and events are first reduced to one row per (tick bucket,
series) with partial aggregates, and from these follow the ticks at which a
condition can change.  Between two changes it stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TICK_SECONDS = 30
_MICROS = 1_000_000

#: Alert rules: name, hold time in seconds.
ALERT_HOLDS = {
    "BackendDown": 60,
    "HighErrorRate": 120,
    "HighLatency": 300,
    "HighMemoryUsage": 300,
    "NoDatabaseActivity": 300,
}
#: Thresholds of the rules: error share, p95 latency (ms), memory (bytes),
#: and the window without any request (seconds).
ERROR_SHARE = 0.05
LATENCY_MS = 2000.0
MEMORY_BYTES = 512 * 1024 * 1024
ACTIVITY_WINDOW = 3600
RATE_WINDOW = 300


def latest_gauges(samples: DataFrame, as_of=None) -> DataFrame:
    """Latest value per (instance, metric), plus uptime per instance.

    Samples with a NULL value are ignored and repeated samples count once;
    on equal times the greater value wins.  ``uptime_seconds`` is ``as_of``
    (default: the newest sample time) minus the latest process start.
    """
    good = samples.where(F.col("value").isNotNull())
    latest = (good.groupBy("instance", "metric")
              .agg(F.max(F.struct("ts", "value")).alias("s"))
              .select("instance", "metric", F.col("s.ts").alias("ts"), F.col("s.value").alias("value")))
    starts = latest.where(F.col("metric") == "process_start_time_seconds")
    if as_of is None:
        # one global-aggregate row
        starts = starts.crossJoin(samples.agg(F.max("ts").alias("_as_of")))
        at = F.col("_as_of")
    else:
        at = F.lit(as_of).cast("timestamp")
    uptime = starts.select("instance", F.lit("uptime_seconds").alias("metric"), at.alias("ts"),
                           (F.unix_micros(at) / F.lit(float(_MICROS)) - F.col("value")).alias("value"))
    return latest.unionByName(uptime)


def _tick_of(ts: Column) -> Column:
    """The first tick at or after ``ts`` (ticks are whole multiples of 30 s)."""
    step = TICK_SECONDS * _MICROS
    return F.timestamp_micros((F.ceil(F.unix_micros(ts) / F.lit(step)) * F.lit(step)).cast("long"))


def tick_days(samples: DataFrame, events: DataFrame) -> DataFrame:
    """The first and last tick of every day with samples or events; the newest day ends with its data."""
    days = (samples.select("ts").unionByName(events.select("ts")).where("ts is not null")
            .groupBy(F.date_trunc("day", "ts").alias("first")).agg(F.max("ts").alias("newest")))
    # one row per day, so a single ordered pass is small
    is_last = F.lead("first").over(Window.orderBy("first")).isNull()
    end_of_day = F.col("first") + F.expr(f"INTERVAL 1 DAY - INTERVAL {TICK_SECONDS} SECONDS")
    return days.select("first", F.when(is_last, F.col("newest")).otherwise(end_of_day).alias("last"))


def ticks_of(days: DataFrame, *keys: str) -> DataFrame:
    """Ticks every 30 s within the rows of :func:`tick_days`, with the columns ``keys``."""
    step = F.expr(f"INTERVAL {TICK_SECONDS} SECONDS")
    return days.select(*keys, F.explode(F.sequence("first", "last", step)).alias("tick"))


def sample_ticks(samples: DataFrame) -> DataFrame:
    """Latest non-NULL sample per (instance, metric, tick bucket)."""
    return (samples.where(F.col("value").isNotNull())
            .groupBy("instance", "metric", _tick_of(F.col("ts")).alias("tick"))
            .agg(F.max(F.struct("ts", "value")).alias("s"))
            .select("instance", "metric", "tick", F.col("s.value").alias("value")))


def event_ticks(events: DataFrame) -> DataFrame:
    """Events, server errors, fast requests and the newest time per (instance, tick bucket)."""
    return (events.groupBy("instance", _tick_of(F.col("ts")).alias("tick"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("status_code").between(500, 599)).alias("err"),
                 F.count_if(F.col("duration_ms") <= F.lit(LATENCY_MS)).alias("fast"), F.max("ts").alias("ts")))


def calendar(days: DataFrame) -> DataFrame:
    """Where each date's ticks lie: ``date, first, last``; a date without data has those of the next one with data.

    One row per date, so it is small enough to be sent to every task.
    """
    date = F.to_date("first")
    ordered = days.withColumn("before", F.lag(date).over(Window.orderBy("first")))
    return ordered.select(F.explode(F.sequence(F.coalesce(F.date_add("before", 1), date), date)).alias("date"), "first", "last")


def _next_tick(df: DataFrame, at: str, dates: DataFrame) -> DataFrame:
    """Move times in ``at`` that lie on days without ticks to the next tick; drop rows beyond the last tick."""
    return (df.join(F.broadcast(dates), F.to_date(at) == F.col("date")).where(F.col(at) <= F.col("last"))
            .withColumn("tick", F.greatest(at, "first")).drop("date", "first", "last"))


def _gauge_states(per_ticks: DataFrame, metric: str, alert: str, cond: Column) -> DataFrame:
    return per_ticks.where(F.col("metric") == metric).select(
        F.lit(alert).alias("alert"), "instance", F.col("tick").alias("at"), cond.alias("cond"))


def _rate_states(per_instance: DataFrame) -> DataFrame:
    """States of the rules on all events of the last five minutes.

    A tick's events enter the window at the tick and leave it five minutes
    later; in between the sums stay as they are.  Each day is summed on its
    own: events still in the window at midnight enter the new day there.
    """
    counts = ("n", "err", "fast")
    per_tick = per_instance.groupBy("tick").agg(*[F.sum(c).alias(c) for c in counts])
    leaves = F.col("tick") + F.make_dt_interval(secs=F.lit(RATE_WINDOW))
    midnight = F.date_trunc("day", leaves)
    step = lambda at, sign: F.struct(at.alias("at"), F.lit(sign).alias("sign"))
    steps = F.array(step(F.col("tick"), 1), step(leaves, -1), step(F.when(midnight > F.col("tick"), midnight), 1))
    changes = (per_tick.select(*counts, F.explode(steps).alias("s")).where("s.at is not null")
               .groupBy(F.col("s.at").alias("at")).agg(*[F.sum(F.col(c) * F.col("s.sign")).alias(c) for c in counts]))
    so_far = Window.partitionBy(F.to_date("at")).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select("at", *[F.sum(c).over(so_far).alias(c) for c in counts])
    rule = lambda alert, cond: F.struct(F.lit(alert).alias("alert"), cond.alias("cond"))
    # p95 > limit exactly when fewer than 95% of the durations are <= limit
    rules = F.array(rule("HighErrorRate", F.col("err") * F.lit(1.0 / ERROR_SHARE) > F.col("n")),
                    rule("HighLatency", F.col("fast") * 100 < F.col("n") * 95))
    return sums.select("at", "n", F.explode(rules).alias("r")).select(
        "r.alert", F.lit("").alias("instance"), "at", ((F.col("n") > 0) & F.col("r.cond")).alias("cond"))


def _activity_states(per_instance: DataFrame, days: DataFrame) -> DataFrame:
    """States of the rule on instances without any event for an hour.

    Events in one clock hour are less than an hour apart, so only the first
    and the last of each hour can border such a spell.
    """
    hour = F.date_trunc("hour", "tick").alias("hour")
    spans = per_instance.groupBy("instance", hour).agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
    state = lambda at, cond: F.struct(at.alias("at"), F.lit(cond).alias("cond"))
    states = F.array(state(F.col("first"), False), state(F.col("last") + F.make_dt_interval(secs=F.lit(ACTIVITY_WINDOW)), True))
    following = F.lead("first").over(Window.partitionBy("instance").orderBy("hour"))
    changes = (spans.withColumn("following", following).select("instance", "following", F.explode(states).alias("s"))
               .where("not s.cond or following is null or s.at < following").select("instance", "s.at", "s.cond"))
    # before its first event an instance is idle from the first tick on
    start = per_instance.select("instance").distinct().crossJoin(F.broadcast(days.agg(F.min("first").alias("at"))))
    begins = start.join(spans.groupBy("instance").agg(F.min("first").alias("first")), "instance").where("at < first")
    return changes.unionByName(begins.select("instance", "at", F.lit(True).alias("cond"))).select(
        F.lit("NoDatabaseActivity").alias("alert"), "instance", "at", "cond")


def alert_changes(samples: DataFrame, per_instance: DataFrame, days: DataFrame) -> DataFrame:
    """Ticks at which a rule's condition turns true or false: ``alert, instance, tick, cond``.

    ``per_instance`` holds the events as :func:`event_ticks` counts them.
    Before its first row a condition is false, and it holds until the next
    row.  States come from samples and events, not from ticks, so their
    number follows the data, and unchanged ones go day by day before the
    rest of a series is put in order.
    """
    per_sample = sample_ticks(samples)
    states = _gauge_states(per_sample, "up", "BackendDown", F.col("value") == 0)
    for part in (_gauge_states(per_sample, "process_resident_memory_bytes", "HighMemoryUsage",
                               F.col("value") > F.lit(float(MEMORY_BYTES))),
                 _rate_states(per_instance), _activity_states(per_instance, days)):
        states = states.unionByName(part)
    # of several states before the same tick the last one counts
    ticks = _next_tick(states, "at", calendar(days)).groupBy("alert", "instance", "tick").agg(F.max_by("cond", "at").alias("cond"))
    of_day = Window.partitionBy("alert", "instance", F.to_date("tick")).orderBy("tick")
    series = Window.partitionBy("alert", "instance").orderBy("tick")
    kept = ticks.withColumn("before", F.lag("cond").over(of_day)).where("before is null or before != cond")
    return (kept.withColumn("before", F.coalesce(F.lag("cond").over(series), F.lit(False)))
            .where("before != cond").drop("before"))


def sustained_alerts(changes: DataFrame, days: DataFrame) -> DataFrame:
    """Episodes that held for their rule's hold time: fired and resolved ticks.

    A condition that turns true at ``s`` fires at the first tick at or after
    ``s + hold``, if it has not turned false by then, and is resolved when
    it does (NULL if it never does).  A day without data has no ticks and
    breaks no run.
    """
    holds = F.create_map(*[x for k, v in ALERT_HOLDS.items() for x in (F.lit(k), F.lit(v))])
    series = Window.partitionBy("alert", "instance").orderBy("tick")
    runs = changes.withColumn("resolved_at", F.lead("tick").over(series)).where("cond").select(
        "alert", "instance", "resolved_at", (F.col("tick") + F.make_dt_interval(secs=holds[F.col("alert")])).alias("held"))
    return (_next_tick(runs, "held", calendar(days)).where("resolved_at is null or tick < resolved_at")
            .select("alert", "instance", F.col("tick").alias("fired_at"), "resolved_at"))


def firing_alert_count(days: DataFrame, episodes: DataFrame) -> DataFrame:
    """Alerts firing at each tick: fired at or before it, not yet resolved.

    Each episode adds 1 at its firing tick and takes 1 at its resolution.
    Days are summed side by side, each from the count that the days before leave.
    """
    change = lambda at, d: F.struct(F.col(at).alias("tick"), F.lit(d).alias("d"))
    changes = episodes.select(F.inline(F.array(change("fired_at", 1), change("resolved_at", -1))))
    changes = changes.where("tick is not null").groupBy("tick").agg(F.sum("d").alias("d"))
    # one row per day
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = (days.select(F.to_date("first").alias("day"))
               .join(changes.groupBy(F.to_date("tick").alias("day")).agg(F.sum("d").alias("total")), "day", "left")
               .select("day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("open")))
    so_far = Window.partitionBy("day").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    return (ticks_of(days).join(changes, "tick", "left").withColumn("day", F.to_date("tick"))
            .withColumn("within", F.coalesce(F.sum("d").over(so_far), F.lit(0)))
            .join(F.broadcast(per_day), "day").select("tick", (F.col("open") + F.col("within")).cast("long").alias("firing")))


def key_usage(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Requests and last use per key, counting only active, unexpired keys."""
    k = keys.select(F.col("id").alias("key_id"), "is_active", "expires_at")
    j = events.where(F.col("key_id").isNotNull()).join(k, "key_id", "inner")
    ok = j.where(F.col("is_active") & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("ts"))))
    return ok.groupBy("key_id").agg(F.count(F.lit(1)).cast("long").alias("requests"),
                                    F.max("ts").alias("last_used_at"))


def apply_key_usage(keys: DataFrame, usage: DataFrame) -> DataFrame:
    """The keys table with usage counts added and last use moved forward."""
    u = usage.select(F.col("key_id").alias("id"), "requests", F.col("last_used_at").alias("_new_last"))
    j = keys.join(u, "id", "left")
    return j.select(*[
        F.when(F.col("requests").isNull(), F.col("usage_count"))
        .otherwise(F.coalesce(F.col("usage_count"), F.lit(0)) + F.col("requests")).cast("int")
        .alias("usage_count") if c == "usage_count" else
        F.greatest(F.col("last_used_at"), F.col("_new_last")).alias("last_used_at")
        if c == "last_used_at" else F.col(c)
        for c in keys.columns])
