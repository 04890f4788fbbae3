"""Randomised checks of the exact rounding and of the pair weighting."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careledger.functions.numeric import round_half_away, round_half_even
from careledger.operators.rollup import corporation_year_pairs


def _half_away(num, den, places):
    q = Fraction(num, den) * 10 ** places
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = q.numerator // q.denominator
    if q - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole / 10 ** places


def _half_even(num, den, places):
    return float(round(Fraction(num, den), places))


_pairs = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None)
@given(_pairs)
def test_roundings_are_exact(spark, pairs):
    # ties are frequent with small denominators
    pairs = pairs + [(n * 5, 1000) for n, _ in pairs[:5]] + [(267_5, 1000), (-5, 2000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select(round_half_away(F.col("n"), F.col("d"), 2).alias("a"),
                     round_half_even(F.col("n"), F.col("d"), 2).alias("e")).collect()
    for (n, d), r in zip(pairs, rows):
        assert r.a == _half_away(n, d, 2), (n, d)
        assert r.e == _half_even(n, d, 2), (n, d)


_ids = st.sampled_from(["c1", "c2", "c3", "c4"])
_fin = st.lists(st.tuples(_ids, st.sampled_from([2021, 2022]), st.one_of(st.none(), st.integers(0, 1000))),
                max_size=12)
_fac = st.lists(st.tuples(st.one_of(st.none(), _ids), st.one_of(st.none(), st.integers(0, 50))), max_size=12)


@settings(max_examples=25, deadline=None)
@given(_fin, _fac, st.sets(_ids, max_size=4))
def test_weights_equal_the_explicit_pairs(spark, fin, fac, stored):
    fin_df = spark.createDataFrame(fin, "corporation_id string, fiscal_year int, revenue long")
    fac_df = spark.createDataFrame([(f"f{i}", c, cap) for i, (c, cap) in enumerate(fac)],
                                   "facility_id string, corporation_id string, capacity int")
    corp_df = spark.createDataFrame([(c, "p") for c in sorted(stored)], "corporation_id string, prefecture string")
    got = {(r.corporation_id, r.fiscal_year): r for r in
           corporation_year_pairs(fin_df, corp_df, fac_df, ("corporation_id", "fiscal_year"),
                                  ("prefecture",)).collect()}
    # explicit pairs: each stored financial row with each facility of its corporation, or once alone
    want = {}
    for cid, fy, rev in fin:
        if cid not in stored:
            continue
        mine = [cap for c, cap in fac if c == cid]
        w = want.setdefault((cid, fy), {"rev": None, "cap": 0, "n": len(mine)})
        for cap in (mine or [None]):
            if rev is not None:
                w["rev"] = (w["rev"] or 0) + rev
            if cap is not None:
                w["cap"] += cap
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        weighted = None if r.revenue_sum is None else r.revenue_sum * max(r.n_fac, 1)
        assert weighted == w["rev"]
        assert r.fin_rows * r.cap_sum == w["cap"]
        assert r.n_fac == w["n"]
