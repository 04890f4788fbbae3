"""Allow or block web pages by their address: written rules first, a learned model for the rest.

The model is a gradient-boosted set of decision trees over what an address looks
like: its length and depth, digits, entropy and parameters, and how often labelled
pages under the same domain suffix and the same first folder are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.stages import stored

#: Labelled addresses used for growing trees at most, chosen by hash.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 20, 5
#: Labelled pages of average kind that count besides those of a suffix or folder.
PRIOR = 20
#: Probability from which a page is blocked.
BLOCK = 0.5

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Pages of ``host`` and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: A top-level domain that is welcome apart from two of its sections, and one judged by language.
RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of an address; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), CAPITALS, SMALL), F.regexp_extract(url, parts, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``name, verdict`` of the longest rule that fits; null if none does."""
    fitting = [F.when(((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
                      F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
               for rule in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<name:string,verdict:string>"))


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits; 0 for an empty one."""
    sorted_text = F.array_join(F.array_sort(F.split(text, "")), "")
    runs = F.transform(F.regexp_extract_all(sorted_text, F.lit(r"(?s)(.)\1*+"), F.lit(0)), F.length)
    total = F.aggregate(runs, F.lit(0.0), lambda done, n: done + n * F.log2(n))
    return F.when(F.length(text) > 0, F.log2(F.length(text)) - total / F.length(text)).otherwise(0.0)


def address_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What an address looks like, as numbers."""
    url = F.coalesce(url, F.lit(""))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    count = lambda text, chars: F.regexp_count(text, F.lit(chars)).cast("double")
    return {
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "host_parts": count(host, r"[^.]++"), "host_hyphens": count(host, "-"),
        "depth": count(path, "[^/]++"), "path_length": F.length(path).cast("double"),
        "digit_share": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(url), "parameters": count(query, "[^&]++"), "fragment": F.contains(url, F.lit("#")).cast("double")}


def _blocked_share(labelled: DataFrame, key: str, average: float) -> DataFrame:
    """Per value of ``key``: labelled pages, and the share of blocked ones, drawn to the average where there are few."""
    counted = labelled.groupBy(key).agg(F.count("*").alias("n"), F.sum("blocked").alias("bad"))
    return stored(counted.select(key, F.log2(F.col("n") + 1).alias(f"{key}_pages"),
                                 ((F.col("bad") + PRIOR * average) / (F.col("n") + PRIOR)).alias(f"{key}_blocked")), f"url-{key}")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge each page: ``page_id, host, path, rule, verdict, block_score``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored and every
    row gives one row, also rows that repeat an id.  The longest rule that fits
    decides; the pages decided by rules are the labels from which the model learns
    to judge the others.  Suffix and folder statistics count all of them, the
    trees grow on ``sample_rows`` at most.  Null and malformed addresses have an
    empty host and path and are left to the model.  If the rules decide no page,
    or all alike, the others are allowed, or get that one verdict.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    seen = split.select(
        "page_id", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"), F.regexp_extract("path", "^/([^/]*)/", 1).alias("folder"),
        *(value.alias(name) for name, value in address_features(F.col("url"), F.col("host"), F.col("path")).items()))
    seen = stored(seen, "url-features")
    labelled = seen.where("rule is not null").withColumn("blocked", (F.col("rule.verdict") == "block").cast("double"))
    labels, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if 0 < bad < labels:
        scored = _model_scores(seen, labelled, bad / labels, sample_rows)
    else:
        scored = seen.withColumn("block_score", F.lit(bad / max(labels, 1)))
    learned = F.when(F.col("block_score") >= BLOCK, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("rule.name").alias("rule"),
                         F.coalesce("rule.verdict", learned).alias("verdict"), "block_score")


def _model_scores(seen: DataFrame, labelled: DataFrame, average: float, sample_rows: int) -> DataFrame:
    """Add the model's probability that a page is to be blocked."""
    features = [name for name, kind in seen.dtypes if kind == "double"]
    shares = {key: _blocked_share(labelled, key, average) for key in ("suffix", "folder")}

    def described(rows: DataFrame) -> DataFrame:
        for key, share in shares.items():
            rows = rows.join(share, key, "left").fillna({f"{key}_pages": 0.0, f"{key}_blocked": average})
        names = [*features, *(f"{key}_{what}" for key in shares for what in ("pages", "blocked"))]
        return VectorAssembler(inputCols=names, outputCol="features").transform(rows)

    order = F.xxhash64("host", "path", "page_id")
    sample = stored(described(labelled.orderBy(order).limit(sample_rows)).select("features", "blocked"), "url-sample")
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(sample)
    return trees.transform(described(seen)).withColumn("block_score", vector_to_array("probability")[1])


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the addresses of the stored pages."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
