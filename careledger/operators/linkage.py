"""Name-similarity linkage of unowned facilities to corporations.

The score is the Ratcliff/Obershelp ratio ``2M / (len(a) + len(b))`` of
Python's ``difflib.SequenceMatcher`` with the facility name first (and its
junk rule for long second names).  Only same-prefecture pairs are compared.

Names share few characters by chance but many pairs share some, so a join on
characters would move far more rows than there are names.  Instead:

1. **Pages.**  The distinct names of a prefecture are dealt into pages of
   bounded size, and each page of facility names meets each page of
   corporation names in one task.  Only the names move, not the pairs.
2. **Overlap bound.**  The matched characters M never exceed the multiset
   overlap of the two names.  A matrix product bounds the overlap of all
   pairs of two pages at once, and only pairs that can reach the wanted score
   go on.
3. **Tighter bounds.**  The matching blocks form a common subsequence, which
   bounds the score by the edit distance or the longest common subsequence.
4. **Exact score** of the survivors.

Nothing is lost: each bound only drops pairs that cannot reach the score.
The work of step 2 grows with the number of pairs of a prefecture, in memory
that does not; what is moved between tasks grows with the names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careledger.functions.cleansing import clean_facility_name

_EPS = 1e-9
#: Names in a page of facility names and in one of corporation names, about.
FACILITY_PAGE, CORPORATION_PAGE = 4096, 32768
#: Facility names whose overlaps with a page of corporation names are held at a time.
ROWS_AT_ONCE = 64
#: Columns that the tokens of all names share.
TOKEN_COLUMNS = 256
#: Leading characters of a name that the common subsequence is looked up in; they fit the bits of a word.
LEADING = 63


def _ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    # the matcher indexes its second string; score each batch grouped by it
    # so that the index is built once per distinct corporation name
    firsts, seconds = a.tolist(), b.tolist()
    by_name: dict[str, list[int]] = {}
    for i, name in enumerate(seconds):
        by_name.setdefault(name, []).append(i)
    out = [0.0] * len(firsts)
    matcher = SequenceMatcher(None)
    for name, rows in by_name.items():
        matcher.set_seq2(name)
        for i in rows:
            matcher.set_seq1(firsts[i])
            out[i] = matcher.ratio()
    return pd.Series(out, index=a.index, dtype="float64")


#: ``difflib.SequenceMatcher(None, a, b).ratio()`` per row, in Arrow batches.
#: Declared non-deterministic only so that Spark evaluates it once per row:
#: otherwise a filter on the score is pushed below the projection and the
#: scorer runs twice.
ratcliff_obershelp = F.pandas_udf(_ratio, T.DoubleType()).asNondeterministic()


def facility_candidates(facilities: DataFrame) -> DataFrame:
    """Unmatched facilities with a prefecture and a non-empty cleaned name."""
    return (facilities
            .where((F.col("match_status") == "unmatched") & F.col("prefecture").isNotNull()
                   & (F.col("prefecture") != ""))
            .select(F.col("facility_id"), F.col("prefecture"),
                    clean_facility_name("name").alias("fname"))
            .where(F.col("fname") != ""))


def corporation_names(corporations: DataFrame) -> DataFrame:
    """Corporations with a prefecture and their lower-cased names."""
    return (corporations.where(F.col("prefecture").isNotNull() & (F.col("prefecture") != ""))
            .select("corporation_id", "prefecture", F.lower(F.col("name")).alias("cname"))
            .where(F.col("cname").isNotNull()))


def _pages(names: DataFrame, size: int, page: str, column: str) -> DataFrame:
    """``prefecture, page, column``: the ``name`` values of each prefecture, sorted, in arrays of about ``size``."""
    # one row per prefecture
    counts = names.groupBy("prefecture").agg(F.ceil(F.count(F.lit(1)) / size).alias("pages"))
    return (names.join(F.broadcast(counts), "prefecture")
            .groupBy("prefecture", F.pmod(F.xxhash64("name"), F.col("pages")).alias(page))
            .agg(F.array_sort(F.collect_list("name")).alias(column)))


def _compare(fac: DataFrame, corp: DataFrame, reach: Callable[[list[str], list[str]], Iterator]) -> DataFrame:
    """Pairs of names that ``reach`` finds: ``prefecture, fname, corporation_id, cname, score``.

    ``reach`` gets a page of facility names and one of corporation names, and
    yields the places of pairs in them and their scores (or None).  Equal names of a
    prefecture count once, with the smallest corporation id.
    """
    firsts = fac.select("prefecture", F.col("fname").alias("name")).distinct()
    seconds = (corp.groupBy("prefecture", "cname").agg(F.min(F.struct("corporation_id")).alias("least"))
               .select("prefecture", F.struct("least.corporation_id", "cname").alias("name")))
    # pages are merged by prefecture, never sent to every task by way of the driver
    met = (_pages(firsts, FACILITY_PAGE, "fpage", "firsts").hint("merge")
           .join(_pages(seconds, CORPORATION_PAGE, "cpage", "seconds"), "prefecture")
           .select("prefecture", "firsts", "seconds"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                prefecture, (first, second) = batch["prefecture"][row], (batch[c][row].values for c in ("firsts", "seconds"))
                ids, names = second.flatten()
                for i, j, score in reach(first.to_pylist(), names.to_pylist()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(prefecture, len(i)), first.take(pa.array(i)), ids.take(pa.array(j)),
                         names.take(pa.array(j)), pa.nulls(len(i), pa.float64()) if score is None else pa.array(score)],
                        ["prefecture", "fname", "corporation_id", "cname", "score"])

    kind = corp.schema["corporation_id"].dataType.simpleString()
    return (met.repartition(4 * fac.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(pairs, f"prefecture string, fname string, corporation_id {kind}, cname string, score double"))


def _token_counts(names: list[str]) -> np.ndarray:
    """Tokens of each name, a row per name.

    A token is a character with its occurrence number in the name (the second
    'a' is ('a', 2)), so common tokens are the multiset overlap.  Tokens share
    columns, so the product of two rows is at least the overlap.
    """
    counts = np.zeros((len(names), TOKEN_COLUMNS), "float32")
    for row, name in zip(counts, names, strict=True):
        seen = Counter()
        for char in name:
            seen[char] += 1
            row[(ord(char) + 97 * seen[char]) % TOKEN_COLUMNS] += 1
    return counts


def _highest(firsts: list[str], seconds: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Bounds on the scores of all pairs, for some rows of ``firsts`` at a time: first row, matrix."""
    tokens, others = _token_counts(firsts), _token_counts(seconds).T
    la, lb = (np.array([len(name) for name in names], "float32") for names in (firsts, seconds))
    for at in range(0, len(firsts), ROWS_AT_ONCE):
        bound = tokens[at:at + ROWS_AT_ONCE] @ others
        bound /= (la[at:at + ROWS_AT_ONCE, None] + lb) / 2
        yield at, bound


def _reaching(threshold: float) -> Callable[[list[str], list[str]], Iterator]:
    """All pairs that can score ``threshold``, not scored yet."""
    def reach(firsts: list[str], seconds: list[str]) -> Iterator:
        for at, bound in _highest(firsts, seconds):
            i, j = np.nonzero(bound >= threshold - 1e-5)
            for k in range(0, len(i), 100_000):
                yield i[k:k + 100_000] + at, j[k:k + 100_000], None
    return reach


def _letters(names: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """The leading characters of each name as numbers, and the number of each character."""
    width = max(1, min(LEADING, max(map(len, names))))
    points = np.array(names, f"U{width}").view("uint32").reshape(len(names), width)
    known, numbers = np.unique(points, return_inverse=True)
    return {chr(point): number for number, point in enumerate(known)}, numbers.reshape(points.shape)


def _common_at_most(name: str, known: dict[str, int], letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bound on the longest common subsequence of ``name`` with each row of ``letters``.

    Bit-parallel (Hyyrö, 2004), for all rows at once; characters behind the
    leading ones count as common.
    """
    places = np.zeros(len(known), "uint64")
    for i, char in enumerate(name[:LEADING]):
        if char in known:
            places[known[char]] |= np.uint64(1 << i)
    free = np.full(len(letters), 2**64 - 1, "uint64")
    for column in letters[:, :lengths.max()].T:
        met = free & places[column]
        free = (free + met) | (free - met)
    used = ~free & np.uint64((1 << min(len(name), LEADING)) - 1)
    return np.bitwise_count(used) + np.maximum(lengths - LEADING, 0) + max(len(name) - LEADING, 0)


def _best_of_page(firsts: list[str], seconds: list[str]) -> Iterator:
    """The best-scoring second name of each first name, the earliest of equals, if any scores above 0."""
    (known, letters), lengths = _letters(seconds), np.array([len(name) for name in seconds])
    for start, bounds in _highest(firsts, seconds):
        found = []
        for i, bound in enumerate(bounds, start):
            name = firsts[i]
            # a score that is surely reached leaves few names that may reach it too
            likely = np.argpartition(bound, -3)[-3:] if len(bound) > 3 else range(len(bound))
            best = max((SequenceMatcher(None, name, seconds[j]).ratio(), -int(j)) for j in likely)
            near = np.flatnonzero(bound >= max(best[0] - 1e-5, 1e-5))
            if len(near):
                # the same division as in the score, so that equal means equal
                most = 2.0 * _common_at_most(name, known, letters[near], lengths[near]) / (len(name) + lengths[near])
                for k in np.lexsort((near, -most)):
                    if (most[k], -near[k]) <= best:
                        break
                    best = max(best, (SequenceMatcher(None, name, seconds[near[k]]).ratio(), -int(near[k])))
            if best[0] > 0:
                found.append((i, -best[1], best[0]))
        if found:
            yield tuple(map(np.array, zip(*found, strict=True)))


def scored_pairs(facilities: DataFrame, corporations: DataFrame, threshold: float) -> DataFrame:
    """Same-prefecture pairs of names that can reach ``threshold`` (above 0), with exact scores.

    Returns ``prefecture, fname, corporation_id, cname, score`` for every pair of
    distinct names that survives the exact filters, with the smallest id of that
    name; pairs below ``threshold`` may remain and are filtered by the caller.
    """
    t = float(threshold)
    pairs = _compare(facility_candidates(facilities), corporation_names(corporations), _reaching(t))
    la, lb = F.char_length("fname"), F.char_length("cname")
    bound = F.floor((la + lb) * F.lit(1.0 - t) + F.lit(_EPS)).cast("int")
    pairs = pairs.where(F.least(la, lb) * 2 >= (la + lb) * F.lit(t) - F.lit(_EPS))
    pairs = pairs.where(F.levenshtein("fname", "cname") <= bound)
    return pairs.withColumn("score", ratcliff_obershelp(F.col("fname"), F.col("cname")))


def match_candidates(facilities: DataFrame, corporations: DataFrame,
                     threshold: float = 0.8) -> DataFrame:
    """Every candidate pair scoring at least ``threshold`` (inclusive)."""
    pairs = scored_pairs(facilities, corporations, threshold).where(F.col("score") >= F.lit(threshold))
    return (pairs.drop("corporation_id").hint("merge")
            .join(facility_candidates(facilities), ["prefecture", "fname"]).hint("merge")
            .join(corporation_names(corporations), ["prefecture", "cname"])
            .select("facility_id", "corporation_id", "score").dropDuplicates(["facility_id", "corporation_id"]))


def _best(pairs: DataFrame, *keys: str) -> DataFrame:
    """The best pair per ``keys``; ties go to the smallest corporation id."""
    return pairs.groupBy(*keys).agg(
        F.min_by(F.struct("corporation_id", "score"),
                 F.struct((-F.col("score")).alias("s"), F.col("corporation_id"))).alias("b")
    ).select(*keys, "b.corporation_id", "b.score")


def _best_by_facility(pairs: DataFrame, facilities: DataFrame) -> DataFrame:
    """The best of the pairs of names for each candidate facility."""
    names = _best(pairs, "prefecture", "fname")
    return _best(names.hint("merge").join(facility_candidates(facilities), ["prefecture", "fname"]), "facility_id")


def best_links(facilities: DataFrame, corporations: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The best-scoring corporation per candidate facility, among scores of at least ``threshold``."""
    pairs = scored_pairs(facilities, corporations, threshold)
    return _best_by_facility(pairs.where(F.col("score") >= F.lit(threshold)), facilities)


def possible_best_pairs(facilities: DataFrame, corporations: DataFrame) -> DataFrame:
    """The best pair of each facility name within each page of corporation names, with its score."""
    return _compare(facility_candidates(facilities), corporation_names(corporations), _best_of_page)


def best_match(facilities: DataFrame, corporations: DataFrame) -> DataFrame:
    """The best-scoring corporation per candidate facility, any score above 0."""
    return _best_by_facility(possible_best_pairs(facilities, corporations), facilities)


def link_facilities(facilities: DataFrame, links: DataFrame, as_of) -> DataFrame:
    """Facilities with each linked one's winning corporation; others unchanged."""
    l = links.select("facility_id", F.col("corporation_id").alias("_won"))
    j = facilities.join(l, "facility_id", "left")
    linked = F.col("_won").isNotNull()
    return j.select(*[
        (F.when(linked, F.col("_won")).otherwise(F.col(c)).alias(c) if c == "corporation_id" else
         F.when(linked, F.lit("matched")).otherwise(F.col(c)).alias(c) if c == "match_status" else
         F.when(linked, F.lit(as_of).cast("timestamp")).otherwise(F.col(c)).alias(c)
         if c == "updated_at" else F.col(c))
        for c in facilities.columns])


def unmatched_summary(facilities: DataFrame) -> DataFrame:
    """Number of unmatched facilities and the five with the smallest ids."""
    un = facilities.where(F.col("match_status") == "unmatched")
    count = un.agg(F.count(F.lit(1)).cast("long").alias("unmatched_count"))
    five = (un.select("facility_id", "name", "prefecture", "city").orderBy("facility_id").limit(5)
            .agg(F.array_sort(F.collect_list(F.struct("facility_id", "name", "prefecture", "city")))
                 .alias("examples")))
    # both sides are single global-aggregate rows; the five are bounded
    return count.crossJoin(five)


def prefix_length(length: int, t: float) -> int:
    """Leading tokens, in any fixed order, of which a name of ``length`` shares one with each partner scoring ``t``."""
    return length - max(math.ceil(length * t / (2.0 - t) - _EPS), 1) + 1
