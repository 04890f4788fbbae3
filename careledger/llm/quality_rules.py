"""Quality rules: text statistics, and a decision list learned from labelled ones.

Sequential covering learns one rule at a time: a conjunction of thresholds is
grown until it covers hardly any good document, pruned on rows held back for
that, and the rows it covers are set aside before the next rule is learned.
Spark does all counting; the driver sees counts per threshold only.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.stages import stored

SPACE = r"[\x20\x09-\x0D]+"
#: Words whose repetition counts as one window.
WINDOW = 8
#: Thresholds tried for each statistic.
CUTS = 32
MAX_RULES, MAX_CONDITIONS = 8, 4
#: Share of bad documents that a finished rule must reach among those it covers.
PRECISION = 0.95


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per text: one row ``doc_id, n_words, ...`` for each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    blank texts count 0 throughout.  ``word_chars``: code points in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words inside any 8-word
    window that occurs more than once; ``n_capitals``, ``n_marks``: capital
    letters, exclamation and question marks; ``n_lines``: lines with a word.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        "doc_id", F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        *(F.regexp_count(text, F.lit(chars)).cast("long").alias(name) for name, chars in (
            ("n_symbols", r"[#*$%&|<>]"), ("n_capitals", r"\p{Lu}"), ("n_marks", r"[!?]"))))
    counted = parts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_capitals", "n_marks", F.size("lines").cast("long").alias("n_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW), lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))))
    windowed = counted.withColumn("windows", F.coalesce(windows, F.array().cast("array<long>"))).drop("hashes")
    # only texts with a repeated window need the places of all windows, in order of their content
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(
        F.array().cast("array<struct<h:long,i:int>>"))
    placed = windowed.withColumn("ordered", ordered).drop("windows")
    again = F.sort_array(F.transform(F.filter("ordered", lambda w, k: F.coalesce(
        w["h"] == F.get("ordered", k + 1)["h"], F.lit(False)) | F.coalesce(
        w["h"] == F.get("ordered", k - 1)["h"], F.lit(False))), lambda w: w["i"]))
    marked = placed.withColumn("again", again).drop("ordered")
    steps = F.transform("again", lambda i, k: F.least(F.coalesce(F.get("again", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
    return marked.withColumn("n_repeat_words", F.aggregate(steps, F.lit(0), lambda a, b: a + b).cast("long")).drop("again")


def with_features(statistics: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the ratios on which rules are learned, and name them."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    ratios = {
        "words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars, "capital_share": F.col("n_capitals") / chars,
        "mark_share": F.col("n_marks") / words, "repeated_word_share": F.col("n_repeat_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "words_per_line": F.col("n_words") / F.greatest("n_lines", F.lit(1))}
    return statistics.withColumns(ratios), list(ratios)


def covered(rule: list[Condition]) -> Column:
    """All conditions of a rule hold."""
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def _slot(feature: str, cuts: list[float]) -> Column:
    """How many of the thresholds a value exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: F.col(feature) > cut))


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information gained on the bad rows when a rule narrows to ``bad, good``."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _grow(rows: DataFrame, cuts: dict[str, list[float]], misleading: set[str]) -> list[Condition]:
    """Add the condition with the most gain until no good row is covered; do not begin with a misleading feature."""
    rule: list[Condition] = []
    features = list(cuts)
    while len(rule) < MAX_CONDITIONS:
        tallies = {f: [[0, 0] for _ in range(len(cuts[f]) + 1)] for f in features}
        for row in (rows.where(covered(rule)).select(F.posexplode("slots").alias("feature", "slot"), "bad")
                    .groupBy("feature", "slot", "bad").count().collect()):
            tallies[features[row.feature]][row.slot][row.bad] += row["count"]
        good, bad = map(sum, zip(*tallies[features[0]], strict=True))
        if not good or not bad:
            break
        options = []
        for feature, slots in tallies.items():
            if not rule and feature in misleading:
                continue
            under_good = under_bad = 0
            for cut, (g, b) in zip(cuts[feature], slots, strict=False):
                under_good, under_bad = under_good + g, under_bad + b
                options.append((_gain(under_bad, under_good, bad, good), Condition(feature, False, cut)))
                options.append((_gain(bad - under_bad, good - under_good, bad, good), Condition(feature, True, cut)))
        gain, best = max(options, default=(0.0, None))
        if gain <= 0:
            break
        rule.append(best)
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], float]:
    """Drop the last conditions that do not help on other rows; the rule left and its precision there."""
    tallies = rows.agg(*(F.count(F.when(covered(rule[:k]) & (F.col("bad") == bad), 1))
                         for k in range(1, len(rule) + 1) for bad in (1, 0))).first()
    scores = [((b - g) / (b + g) if b + g else -1.0, -k) for k, (b, g) in enumerate(zip(tallies[::2], tallies[1::2], strict=True), 1)]
    score, k = max(scores)
    return rule[:-k], (score + 1) / 2


def learn_rules(labelled: DataFrame, features: list[str]) -> list[list[Condition]]:
    """Learn rules for bad rows from ``labelled``: its ``features``, and ``bad`` (1 or 0).

    A third of the rows, by ``doc_id``, only serves to prune.  A rule that is
    right for less than ``PRECISION`` of the pruning rows that it covers is
    dropped, and no later rule begins with the same feature.  Without rows of
    both kinds there are no rules.
    """
    levels = [k / (CUTS + 1) for k in range(1, CUTS + 1)]
    found = labelled.groupBy("bad").agg(*(F.percentile_approx(f, levels).alias(f) for f in features)).collect()
    if len(found) < 2:
        return []
    cuts = {f: sorted({cut for row in found for cut in row[f]}) for f in features}
    rows = stored(labelled.select(
        *features, F.col("bad").cast("int").alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
        F.array(*(_slot(f, cuts[f]) for f in features)).alias("slots")), "quality-rules")
    rules: list[list[Condition]] = []
    misleading: set[str] = set()
    while len(rules) < MAX_RULES:
        rule = _grow(rows.where("not held"), cuts, misleading)
        if not rule:
            break
        rule, precision = _prune(rows.where("held"), rule)
        if precision < PRECISION:
            misleading.add(rule[0].feature)
            continue
        rules.append(rule)
        rows = rows.where(~covered(rule))
    return rules


def failed_rule(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that covers a row, from 1; null if none does."""
    listed = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        listed = F.when(covered(rule), number).otherwise(listed)
    return listed


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each text and the first learned rule that it fails.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad; others are left out).
    Adds ``failed_rule`` to the columns of ``text_statistics``; null means that
    the document is good.
    """
    statistics, features = with_features(stored(text_statistics(docs), "text-statistics"))
    known = labels.where("quality in (0, 1)").select("doc_id", (1 - F.col("quality")).alias("bad"))
    rules = learn_rules(statistics.join(known, "doc_id"), features)
    return statistics.withColumn("failed_rule", failed_rule(rules)).drop(*features)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Fixed limits and learned rules for the stored documents."""
    checked = apply_rules(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base.alias("base_failed"), (~base & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")
