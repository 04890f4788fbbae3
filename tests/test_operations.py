"""Operations reports against SQL, brute force and accuracy bounds."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from careledger.operators import monitoring as mon
from careledger.operators import requests as req
from careledger.plans import operations as O
from tests.oracle import assert_same, duck

CASES = [
    (O.request_events, O.REQUEST_EVENTS_SQL),
    (O.request_rate, O.REQUEST_RATE_SQL),
    (O.server_error_rate, O.SERVER_ERROR_RATE_SQL),
    (O.error_success_ratio, O.ERROR_SUCCESS_RATIO_SQL),
    (O.latency_p95, O.LATENCY_P95_SQL),
    (O.idle_periods, O.IDLE_PERIODS_SQL),
    (O.latest_gauges, O.LATEST_GAUGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_operations_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_p95_of_any_durations(spark):
    """Made-up durations with many ties, none at all, below zero and over the whole range."""
    rng = random.Random(6)
    start = dt.datetime(2026, 3, 1, 23, 57)
    rows = [(start + dt.timedelta(seconds=rng.randrange(400)), rng.choice("aab*"),
             rng.choice((0.0, -1.5, 1e-300, 5.0, 5.0, 5.25, 1e9, rng.expovariate(0.01)))) for _ in range(700)]
    events = spark.createDataFrame(rows, "ts timestamp, handler string, duration_ms double")
    want = {}
    for ts, handler, duration in rows:
        last = int((ts - start).total_seconds()) // 30
        for k in range(last - 9, last + 1):
            for name in (handler, None):
                want.setdefault((start + dt.timedelta(seconds=30 * k), name), []).append(duration)
    found = req.latency_p95(events.withColumn("handler", F.translate("handler", "*", "c"))).collect()
    got = {(r.window_start, {"*": None, "c": "*"}.get(r.handler, r.handler)): (r.requests, r.p95_ms) for r in found}
    assert got == {key: (len(d), sorted(d)[-(-95 * len(d) // 100) - 1]) for key, d in want.items()}


def test_key_usage(spark, sf_mid, scratch_dir):
    assert_same(O.key_usage(spark, sf_mid, out_dir=scratch_dir), duck(sf_mid), O.KEY_USAGE_SQL)
    keys = spark.read.parquet(scratch_dir + "/api_keys.parquet")
    assert keys.count() == 48


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n + 1e-9 for r in ranks)


def test_approx_latency_quantiles(spark, sf_mid):
    con = duck(sf_mid)
    rows = con.sql("WITH " + O._EVENTS_CTE + " SELECT handler, list(duration_ms) FROM events GROUP BY 1").fetchall()
    exact = dict(rows)
    got = O.approx_latency_quantiles(spark, sf_mid).collect()
    assert {r.handler for r in got} == set(exact)
    for r in got:
        vals = exact[r.handler]
        assert r.requests == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, q, v), (r.handler, q)


def _stored_rows(con):
    """Events and usable samples of the stored tables."""
    ev = con.sql("WITH " + O._EVENTS_CTE + " SELECT ts, instance, status_code, duration_ms FROM events").fetchall()
    sm = con.sql("SELECT ts, metric, instance, value FROM metric_samples WHERE value IS NOT NULL").fetchall()
    return ev, sm


def _brute_alerts(ev, sm):
    """Evaluate every rule at every tick by scanning the raw rows (slow, exact)."""
    times = [r[0] for r in ev] + [r[0] for r in sm]
    ticks = [dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=30 * k)
             for day in sorted({t.date() for t in times}) for k in range(2880)]
    ticks = [t for t in ticks if t <= max(times)]
    import bisect
    ev_sorted = sorted(ev)
    ev_ts = [r[0] for r in ev_sorted]
    series = {}
    for ts, metric, inst, val in sorted(sm, key=lambda r: (r[0], r[3])):
        series.setdefault((metric, inst), []).append((ts, val))
    by_inst = {}
    for r in ev_sorted:
        by_inst.setdefault(r[1], []).append(r[0])
    conds = {}
    for i, t in enumerate(ticks):
        a = bisect.bisect_right(ev_ts, t - dt.timedelta(minutes=5))
        b = bisect.bisect_right(ev_ts, t)
        window = ev_sorted[a:b]
        n = len(window)
        errs = sum(1 for r in window if 500 <= r[2] <= 599)
        conds.setdefault(("HighErrorRate", ""), []).append(n > 0 and errs / n > 0.05)
        if n:
            d = sorted(r[3] for r in window)
            p95 = d[math.ceil(0.95 * n) - 1]
        conds.setdefault(("HighLatency", ""), []).append(n > 0 and p95 > 2000)
        for (metric, inst), pts in series.items():
            name = {"up": "BackendDown", "process_resident_memory_bytes": "HighMemoryUsage"}.get(metric)
            if not name:
                continue
            j = bisect.bisect_right([p[0] for p in pts], t)
            v = pts[j - 1][1] if j else None
            ok = v is not None and ((v == 0) if name == "BackendDown" else (v > 512 * 1024 * 1024))
            conds.setdefault((name, inst), []).append(ok)
        for inst, tss in by_inst.items():
            a = bisect.bisect_right(tss, t - dt.timedelta(hours=1))
            b = bisect.bisect_right(tss, t)
            conds.setdefault(("NoDatabaseActivity", inst), []).append(b - a == 0)
    holds = {"BackendDown": 60, "HighErrorRate": 120, "HighLatency": 300, "HighMemoryUsage": 300,
             "NoDatabaseActivity": 300}
    out = set()
    for (name, inst), flags in conds.items():
        i = 0
        while i < len(flags):
            if flags[i]:
                j = i
                while j + 1 < len(flags) and flags[j + 1]:
                    j += 1
                s = ticks[i]
                if ticks[j] >= s + dt.timedelta(seconds=holds[name]):
                    resolved = ticks[j + 1] if j + 1 < len(ticks) else None
                    out.add((name, inst, next(t for t in ticks[i:] if t >= s + dt.timedelta(seconds=holds[name])), resolved))
                i = j + 1
            else:
                i += 1
    return out


def test_sustained_alerts_equal_brute_force(spark, sf_small):
    want = _brute_alerts(*_stored_rows(duck(sf_small)))
    got = {(r.alert, r.instance, r.fired_at, r.resolved_at) for r in O.sustained_alerts(spark, sf_small).collect()}
    assert got == want
    counts = {r.tick: r.firing for r in O.firing_alert_count(spark, sf_small).collect()}
    for tick, n in list(counts.items())[::97]:
        assert n == sum(1 for _, _, f, r in want if f <= tick and (r is None or r > tick))


def test_alerts_over_several_days(spark):
    """Made-up bursts around midnight and before a day without data."""
    rng = random.Random(3)
    start, instances = dt.datetime(2026, 3, 1), ("a", "b")
    spells = [start + dt.timedelta(hours=h) for h in (0, 1.2, 23.8, 24.1, 46.9, 72, 73.5, 74.49)]
    ev = [(spell + dt.timedelta(seconds=rng.randrange(1500)), rng.choice(instances), rng.choice((200, 200, 500)), float(rng.choice((10, 20, 3000))))
          for spell in spells for _ in range(rng.randrange(3, 40))]
    sm = [(spell + dt.timedelta(seconds=30 * k + rng.randrange(3)), metric, i, value * (rng.random() < 0.8))
          for spell in spells for k in range(12) for i in instances
          for metric, value in (("up", 1.0 if spell.day % 2 else 0.0), ("process_resident_memory_bytes", 2.0 ** 30))]
    events = spark.createDataFrame(ev, "ts timestamp, instance string, status_code int, duration_ms double")
    samples = spark.createDataFrame(sm, "ts timestamp, metric string, instance string, value double")
    days = mon.tick_days(samples, events)
    changes = mon.alert_changes(samples, mon.event_ticks(events), days)
    episodes = mon.sustained_alerts(changes, days)
    want = _brute_alerts(ev, sm)
    assert {tuple(r) for r in episodes.collect()} == want and len(want) > 10
    assert days.count() == 3 and changes.count() < len(ev) + len(sm) < 3 * 2880
    for tick, firing in mon.firing_alert_count(days, episodes).collect():
        assert firing == sum(1 for _, _, f, r in want if f <= tick and (r is None or r > tick))


def test_days_without_data_have_no_ticks(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-{text}")
    # made-up samples: nothing arrives on the 2nd
    samples = spark.createDataFrame([
        (at("01 23:59:45"), "up", "a", 0.0), (at("03 00:02:10"), "up", "a", 1.0), (at("01 23:59:10"), "up", "b", 0.0),
        (at("03 00:05:10"), "up", "c", None)], "ts timestamp, metric string, instance string, value double")
    events = spark.createDataFrame([], "ts timestamp, instance string, status_code int, duration_ms double")
    ticks = [r.tick for r in mon.ticks_of(mon.tick_days(samples, events)).orderBy("tick").collect()]
    assert len(ticks) == 2880 + 11 and ticks[2879:2881] == [at("01 23:59:30"), at("03 00:00:00")]
    days = mon.tick_days(samples, events)
    alerts = mon.sustained_alerts(mon.alert_changes(samples, mon.event_ticks(events), days), days).orderBy("instance").collect()
    assert [tuple(r) for r in alerts] == [("BackendDown", "a", at("03 00:01:00"), at("03 00:02:30")),
                                          ("BackendDown", "b", at("03 00:00:00"), None)]
