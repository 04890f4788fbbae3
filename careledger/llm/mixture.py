"""Mixing sources to target weights by systematic sampling.

Each document has an expected number of copies.  Laid end to end within a
source, these expectations form a line with a mark at every whole number, moved
by one random offset; a document is taken once for every mark on its stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.llm.stages import stored

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own size.
MOST_COPIES = 3
#: Slices of documents of about the same size, so that no source or size is summed up in one task.
SLICES = 64
#: Expected copies are counted in whole units of 1 / 2**20, so sums do not depend on their order.
UNIT_BITS = 20


def n_words(text: str | Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the total size among the sources by weight: ``source, source_size, target``.

    ``sizes`` has one row ``source, source_size`` per source.  No target exceeds
    ``most`` times the source's size; what is cut off goes to the others by
    weight.  Sources reach their limit in the order of size per weight, so the
    final share per weight follows from running sums in that order.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    later = Window.orderBy("fill", F.col("source").isNull(), "source").rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # share: the size per weight for this source and all that fill up later, if the earlier ones are full
    left = F.sum("source_size").over(everyone) - most * (
        F.sum("source_size").over(everyone) - F.sum("source_size").over(later))
    shares = (sizes.withColumn("weight", weight).withColumn("fill", most * F.col("source_size") / F.col("weight"))
              .withColumn("share", left / F.sum("weight").over(later))
              .withColumn("level", F.max(F.when(F.col("share") <= F.col("fill"), F.col("share"))).over(everyone)))
    return shares.select("source", "source_size", F.least(
        most * F.col("source_size").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def systematic_copies(rows: DataFrame, seed: int = 0) -> DataFrame:
    """How often each row is taken: its ``expected`` copies, rounded up or down.

    ``rows`` has ``doc_id, source, size, expected``.  The rows of a source are
    laid out by size, so that the taken ones have the sizes of all.  Running
    sums are taken within slices of each size band and then over the slices'
    totals, so a source with most of the rows is spread over many tasks.
    """
    place = ["source", "band", "slice"]
    units = (rows.withColumn("units", F.round(F.col("expected") * (1 << UNIT_BITS)).cast("long"))
             .withColumn("band", F.floor(8 * F.log2(F.col("size") + F.lit(1.0))))
             .withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES))))
    before = Window.partitionBy("source").orderBy("band", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << UNIT_BITS))
    starts = units.groupBy(*place).agg(F.sum("units").alias("total")).select(
        *(F.col(c).alias(f"at_{c}") for c in place), (F.coalesce(F.sum("total").over(before), F.lit(0)) + offset).alias("start"))
    within = Window.partitionBy(*place).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = units.withColumn("end", F.sum("units").over(within)).join(
        starts, [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in place]).withColumn("end", F.col("start") + F.col("end"))
    crossed = F.shiftright("end", UNIT_BITS) - F.shiftright(F.col("end") - F.col("units"), UNIT_BITS)
    return placed.select(*rows.columns, crossed.alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each document enters a mix whose sources have the given weights.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored.  Sizes
    are words without white space.  Returns ``doc_id, source, size,
    source_size, target, copies`` for every row.  Documents without a source
    form a source of their own, which comes last; a null or blank text has size
    0, and a source of such texts has target 0 and is not taken.
    """
    sized = stored(docs.select("doc_id", "source", n_words("text").alias("size")), "mixture-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "target_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    return systematic_copies(rows.withColumn("expected", expected), seed).drop("expected")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that each stored document contributes to the mix."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
