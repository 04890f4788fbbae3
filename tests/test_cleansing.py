"""Cell cleaning and parsing: documented edge cases and random text."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from careledger.functions import cleansing as C


def _eval(spark, expr_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr_fn("v")).collect()]


def test_strip_and_blank(spark):
    # U+3000 and tabs are white space; an absent cell reads as ''
    got = _eval(spark, C.clean_cell, ["　さくら\t", " a b ", None, "　", "x　y"])
    assert got == ["さくら", "a b", "", "", "x　y"]
    assert _eval(spark, C.blank_to_null, [" ", "a", None]) == [None, "a", None]


def test_decode_prefecture(spark):
    got = _eval(spark, C.decode_prefecture, ["13101", "01100", "1100", "99", "", None, " 47 "])
    assert got == ["東京都", "北海道", "埼玉県", "", "", "", "沖縄県"]


def test_parse_capacity(spark):
    got = _eval(spark, C.parse_capacity, ["30", "３０", "0", "-1", "1.5", "1,000", "", "²", "二十", None])
    assert got == [30, 30, 0, None, None, None, None, None, None, None]


def test_parse_amount(spark):
    got = _eval(spark, C.parse_amount, ["12.9", "-12.9", "1e3", "１２.５", "1,000", "1d", "inf", "", "5.0",
                                        "12e3", "-0.5", ".5", "1_000", None])
    assert got == [12, -12, 1000, 12, None, None, None, None, 5, 12000, 0, 0, None, None]


def test_parse_date(spark):
    import datetime as dt
    got = _eval(spark, C.parse_date, ["2010-04-01", "2010/4/1", "2010-04", "2010年4月1日", "junk", "",
                                      "2010-02-30", "2010-4-1", None])
    d = dt.date(2010, 4, 1)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_clean_facility_name(spark):
    got = _eval(spark, C.clean_facility_name, ["さくらデイサービス", " 訪問介護ABC施設 ", "デイ訪問介護サービス"])
    # removing one word can join another's pieces; the words are removed in order
    assert got == ["さくら", "abc", "デイサービス"]


def _py_amount(text):
    s = (text or "").strip().translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = int(Decimal(s))
    return v if -2**63 <= v < 2**63 else None


_cells = st.text(alphabet=st.sampled_from(list("0123456789０１２ .,-+eE　\tx")), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(_cells, min_size=1, max_size=30))
def test_amounts_match_python(spark, values):
    assert _eval(spark, C.parse_amount, values) == [_py_amount(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t　 ab\n")), max_size=6), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert _eval(spark, C.strip_ws, values) == [v.strip() for v in values]


def test_large_amounts_stay_exact_or_give_null(spark):
    cells = spark.createDataFrame([("9007199254740993",), ("3000000000",), ("-12",), ("99999999999999999999",),
                                   ("9007199254740993.5",), ("9007199254740.9935e3",), ("0." + "9" * 30,)], "c string")
    found = cells.select(C.parse_amount("c").alias("a"), C.parse_amount("c", "int").alias("b")).collect()
    assert [tuple(r) for r in found] == [(9007199254740993, None), (3000000000, None), (-12, -12), (None, None),
                                         (9007199254740993, None), (9007199254740993, None), (0, 0)]
