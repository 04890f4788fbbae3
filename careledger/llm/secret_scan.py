"""Secrets in texts: known formats, and random-looking strings found by their entropy.

Everything here is built from SQL functions.  Places are counted in code
points, from 0, with exclusive ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known formats in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Matches as arrays of these, gathered in parts of this many.
SPAN, PART = "struct<found:string,start:int,end:int>", 32
#: Strings that may be random: encoded keys and tokens.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character that a window must reach, by the characters of the string:
#: hexadecimal digits, letters of one case with digits, and others.  About one in
#: a hundred windows of random characters stays below.
THRESHOLDS = {r"^[0-9A-Fa-f]+$": 2.9, r"^([A-Z0-9/_=+-]+|[a-z0-9/_=+-]+)$": 3.4, r".": 3.64}
#: Strings that are no secrets however random they look: words and compounds, also
#: with numbers, numbers and dates, UUIDs, paths and repeated filler.
ALLOWED = (r"^[A-Za-z/_=+-]+$", r"^[0-9/_=+-]+$",
           r"^[/_=+-]*+(?:(?:[A-Z]?[a-z]++[0-9]{0,2}|[0-9]++)(?:[/_=+-]++|$))++$",
           r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^/?(?:[a-z0-9_-]++/)++[a-z0-9_-]*+$", r"(?i)example")


def _gathered(items: Column, kind: str, start: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk through ``items`` with a state and gather what each ``step`` puts out; nulls are left out.

    Appending copies an array, so what is put out gathers in parts of ``PART``, and long lists take no quadratic time.
    """
    none = F.array().cast(f"array<{kind}>")
    begin = F.struct(start.alias("state"), none.alias("part"), F.array().cast(f"array<array<{kind}>>").alias("parts"))

    def add(done: Column, item: Column) -> Column:
        state, out = step(done["state"], item)
        full = F.size(done["part"]) >= PART
        part = F.when(out.isNull(), done["part"]).when(full, F.array(out)).otherwise(F.concat(done["part"], F.array(out)))
        parts = F.when(out.isNotNull() & full, F.concat(done["parts"], F.array(done["part"]))).otherwise(done["parts"])
        return F.struct(state.alias("state"), part.alias("part"), parts.alias("parts"))

    return F.aggregate(items, begin, add, lambda done: F.flatten(F.concat(done["parts"], F.array(done["part"]))))


def located(text: Column, pattern: str) -> Column:
    """All matches, leftmost and without overlap, as ``found, start, end``."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), gaps.alias("gap"))

    def place(end: Column, pair: Column) -> tuple[Column, Column]:
        start = end + pair["gap"]
        after = start + F.length(pair["found"])
        return after, F.struct(pair["found"].alias("found"), start.alias("start"), after.alias("end"))

    return _gathered(F.filter(pairs, lambda p: p["found"].isNotNull()), SPAN, F.lit(0), place)


def apart(spans: Column, others: Column) -> Column:
    """Those of the ``spans`` that overlap none of the ``others``; spans do not overlap each other."""
    listed = lambda array, rank: F.transform(array, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["found"].alias("found")))
    waiting = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(SPAN).alias("open"))
    last = F.array(F.struct(F.lit((1 << 31) - 1).alias("start"), F.lit(1).alias("rank"), F.lit(0).alias("end"), F.lit("").alias("found")))

    def sweep(state: Column, item: Column) -> tuple[Column, Column]:
        # a span waits until the next one begins, as another one may still begin inside it
        other, open_ = item["rank"] == 0, state["open"]
        span = F.struct(item["found"].alias("found"), item["start"].alias("start"), item["end"].alias("end"))
        reach = F.when(other, F.greatest(state["reach"], item["end"])).otherwise(state["reach"])
        kept = F.when(other, F.when(open_["end"] <= item["start"], open_)).when(item["start"] >= state["reach"], span)
        return F.struct(reach.alias("reach"), kept.alias("open")), F.when(~other, open_)

    return _gathered(F.concat(F.array_sort(F.concat(listed(others, 0), listed(spans, 1))), last), SPAN, waiting, sweep)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII string.

    One pass keeps the count of every character in the window.  With counts c,
    the entropy is log2(window) - sum(c * log2(c)) / window, so a step only
    changes the terms of the character that enters and the one that leaves.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    code = lambda at: F.ascii(F.substring(string, at, F.lit(1)))

    def step(state: Column, at: Column) -> Column:
        enters, leaves = code(at), F.when(at > window, code(at - window)).otherwise(F.lit(-1))
        count_in, count_out = F.get(state["counts"], enters), F.get(state["counts"], F.greatest(leaves, F.lit(0)))
        change = F.get(terms, count_in + 1) - F.get(terms, count_in) + F.when(
            leaves >= 0, F.get(terms, count_out - 1) - F.get(terms, count_out)).otherwise(0.0)
        total = F.when(enters == leaves, state["total"]).otherwise(state["total"] + change)
        counts = F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
        entropy = F.when(at >= window, math.log2(window) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, step, lambda state: state["best"])


def _looks_random(string: Column) -> Column:
    needed = F.coalesce(*(F.when(string.rlike(chars), bits) for chars, bits in THRESHOLDS.items()))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(string) >= needed)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each text: ``doc_id, secrets``, an array of ``start, rank, kind, end`` in order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Kinds:
    ``assign`` (a value of 6 or more characters given to a password, secret,
    token or key), ``access`` (access key ids), ``hex`` (24 or more hexadecimal
    digits) and ``entropy`` (other random-looking strings that overlap none of
    these).  Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        F.filter(located(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= 6).alias("assign"),
        F.filter(located(text, "AKIA[A-Z0-9]+"), lambda m: F.length(m["found"]) >= 20).alias("access"),
        located(text, "[0-9a-f]{24,}").alias("hex"),
        located(text, CANDIDATE).alias("entropy"))
    alone = F.filter(apart(F.col("entropy"), F.concat("assign", "access", "hex")), lambda m: _looks_random(m["found"]))

    def spans(rank: int, kind: str) -> Column:
        return F.transform(alone if kind == "entropy" else F.col(kind), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    return found.select("doc_id", F.array_sort(F.concat(*(spans(*x) for x in enumerate(KINDS)))).alias("secrets"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the stored documents: counts by kind, a digest of known formats, and all spans."""
    secrets = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.select(
        "doc_id", *(count(kind) for kind in KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
