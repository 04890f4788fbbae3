"""Linkage against brute-force difflib over every same-prefecture pair."""

from __future__ import annotations

import datetime as dt
import random
import re
from difflib import SequenceMatcher

import pytest
from pyspark.sql import functions as F

from careledger.operators import linkage as ops
from careledger.plans import linkage as jobs
from careledger.sources.tables import Tables
from tests.oracle import assert_same, duck

NOISE = ("デイサービス", "訪問介護", "施設")


def _brute(spark, root):
    t = Tables(spark, root)
    facs = [r for r in t.facilities.collect()
            if r.match_status == "unmatched" and r.prefecture]
    corps = [r for r in t.corporations.collect() if r.prefecture and r.name is not None]
    by_pref = {}
    for c in corps:
        by_pref.setdefault(c.prefecture, []).append(c)
    scores = {}
    for f in facs:
        name = f.name
        for w in NOISE:
            name = name.replace(w, "")
        name = name.strip().lower()
        if not name:
            continue
        for c in by_pref.get(f.prefecture, []):
            scores[(f.facility_id, c.corporation_id)] = SequenceMatcher(None, name, c.name.lower()).ratio()
    return scores


def _best(scores, threshold, strict):
    best = {}
    for (fid, cid), s in scores.items():
        if (s > threshold) if strict else (s >= threshold):
            cur = best.get(fid)
            if cur is None or s > cur[1] or (s == cur[1] and cid < cur[0]):
                best[fid] = (cid, s)
    return best


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_candidates_and_best_match_equal_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    scores = _brute(spark, root)
    for t in (0.8, 0.6):
        got = {(r.facility_id, r.corporation_id): r.score
               for r in jobs.match_candidates(spark, root, threshold=t).collect()}
        want = {k: s for k, s in scores.items() if s >= t}
        assert got.keys() == want.keys()
        for k in got:
            assert got[k] == pytest.approx(want[k])
    got = {r.facility_id: (r.corporation_id, r.score) for r in jobs.best_match(spark, root).collect()}
    want = _best(scores, 0.0, strict=True)
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1])


def test_best_match_of_odd_names(spark):
    """Made-up names over few characters: many ties, repeated names, and names long enough for every special case."""
    rng = random.Random(8)
    word = lambda low, high: "".join(rng.choices("あいうえ会 福", k=rng.randint(low, high)))
    facs = [(f"f{i:03}", rng.choice("AB"), word(0, 9)) for i in range(120)]
    corps = [(f"c{i:03}", rng.choice("AB"), word(0, 7)) for i in range(60)]
    facs += [("g1", "A", word(60, 60)), ("g2", "A", word(250, 250)), ("g3", "A", "𠮷野家"), ("g4", "A", "zzz"), ("g5", "C", "あ")]
    corps += [("d1", "A", word(55, 55)), ("d2", "A", word(260, 260)), ("d3", "A", "𠮷"), ("d4", "A", "z" * 300), ("d5", "A", corps[0][2]), ("d6", "A", None)]
    facilities = spark.createDataFrame([(*f, "unmatched") for f in facs], "facility_id string, prefecture string, name string, match_status string")
    corporations = spark.createDataFrame(corps, "corporation_id string, prefecture string, name string")
    scores = {(f, c): SequenceMatcher(None, name.strip(), other).ratio() for f, place, name in facs if name.strip()
              for c, home, other in corps if home == place and other is not None}
    want = _best(scores, 0.0, strict=True)
    got = {r.facility_id: (r.corporation_id, r.score) for r in ops.best_match(facilities, corporations).collect()}
    assert got == want


def test_best_match_scores_few_pairs(spark, sf_mid):
    """A facility is compared with about as many corporations as may be its best, not with its whole prefecture."""
    t = Tables(spark, sf_mid)
    facilities = ops.facility_candidates(t.facilities)
    everything = facilities.join(ops.corporation_names(t.corporations), "prefecture").count()
    assert ops.possible_best_pairs(t.facilities, t.corporations).count() < min(2 * facilities.count(), everything / 10)


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_best_match_sends_no_names_to_the_driver(spark, sf_mid):
    """Only the number of pages of each prefecture is broadcast."""
    t = Tables(spark, sf_mid)
    joins = re.findall(r"BroadcastHashJoin \[(.*?)\]", _plan(ops.best_match(t.facilities, t.corporations)))
    assert {re.sub(r"#\d+", "", keys) for keys in joins} == {"prefecture"}


def test_best_match_across_pages(spark, monkeypatch):
    """Made-up names: the best of a prefecture is found when its names fill many pages, ties included."""
    monkeypatch.setattr(ops, "FACILITY_PAGE", 7)
    monkeypatch.setattr(ops, "CORPORATION_PAGE", 5)
    test_best_match_of_odd_names(spark)


def test_candidates_move_names_not_characters(spark, sf_mid):
    """No row per character of a name is made, so what is shuffled grows with the names."""
    t = Tables(spark, sf_mid)
    assert "Generate" not in _plan(ops.match_candidates(t.facilities, t.corporations))


def test_candidates_across_pages(spark, monkeypatch, sf_small):
    """Repeated names give a row for each corporation, on whichever pages the names lie."""
    t = Tables(spark, sf_small)
    # made-up second corporations with the names of the first
    corporations = t.corporations.unionByName(t.corporations.withColumn("corporation_id", F.concat(F.lit("x"), "corporation_id")))
    once = {tuple(r) for r in ops.match_candidates(t.facilities, t.corporations, 0.5).collect()}
    monkeypatch.setattr(ops, "FACILITY_PAGE", 2)
    monkeypatch.setattr(ops, "CORPORATION_PAGE", 2)
    got = [tuple(r) for r in ops.match_candidates(t.facilities, corporations, 0.5).collect()]
    assert once and sorted(got) == sorted(once | {(f, "x" + c, s) for f, c, s in once})


def test_links_take_one_corporation_of_a_name(spark):
    """Made-up copies of a corporation do not multiply the pairs that a link is chosen from."""
    facilities = spark.createDataFrame([("f1", "A", "さくら福祉会", "unmatched"), ("f2", "A", "さくら福祉会", "unmatched")],
                                       "facility_id string, prefecture string, name string, match_status string")
    corporations = spark.createDataFrame([(f"c{i:02}", "A", "さくら福祉会") for i in range(50)],
                                         "corporation_id string, prefecture string, name string")
    assert ops.scored_pairs(facilities, corporations, 0.8).count() == 1
    got = sorted(tuple(r) for r in ops.best_links(facilities, corporations, 0.8).collect())
    assert got == [("f1", "c00", 1.0), ("f2", "c00", 1.0)]


def test_score_examples(spark):
    df = spark.createDataFrame([("さくら福祉会", "さくら福祉協会"), ("さくら福祉会", "社会福祉法人さくら福祉会"),
                                ("福祉法人c", "福祉法人a"), ("tide", "diet"), ("diet", "tide")], "a string, b string")
    got = [r.s for r in df.select(ops.ratcliff_obershelp("a", "b").alias("s")).collect()]
    assert got == pytest.approx([12 / 13, 2 / 3, 0.8, 0.25, 0.5])


def test_facility_linkage_writes_links(spark, sf_small, scratch_dir):
    as_of = dt.datetime(2026, 4, 1)
    links = jobs.facility_linkage(spark, sf_small, as_of=as_of, out_dir=scratch_dir)
    want = _best(_brute(spark, sf_small), 0.8, strict=False)
    assert {r.facility_id: r.corporation_id for r in links.collect()} == {k: v[0] for k, v in want.items()}
    fac = spark.read.parquet(scratch_dir + "/facilities.parquet")
    linked = fac.where(F.col("updated_at") == F.lit(as_of))
    assert linked.count() == len(want)
    assert linked.where(F.col("match_status") != "matched").count() == 0
    summary = spark.read.parquet(scratch_dir + "/unmatched_summary.parquet").first()
    before = Tables(spark, sf_small).facilities.where(F.col("match_status") == "unmatched").count()
    assert summary.unmatched_count == before - len(want)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_unmatched_summary(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(jobs.unmatched_summary(spark, root), duck(root), jobs.UNMATCHED_SUMMARY_SQL)


def test_prefix_length_never_drops_a_match():
    # a name pair reaching t always shares a prefix token; the prefix is
    # never longer than the name and never empty
    for n in range(1, 60):
        for t in (0.3, 0.5, 0.8, 0.95):
            p = ops.prefix_length(n, t)
            assert 1 <= p <= n
