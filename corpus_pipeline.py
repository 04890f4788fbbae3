"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)``, with the documents that the stage
before kept, and returns those that it keeps.  ``run`` writes each stage's result
before the next one reads it.

``docs`` has the columns ``doc_id, text, source, n_chars``; all others pass through
untouched, whatever their names.  Documents without an id are judged by the quality
classifier and enter the mix; as other stages name documents by id, these keep them.
Rows that share an id share its fate.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.decontamination import contamination, is_contaminated
from careledger.llm.mixture import mix_sources
from careledger.llm.near_duplicates import near_duplicates
from careledger.llm.quality_model import GOOD, score_quality
from careledger.llm.repeated_lines import cut_repeated_lines
from careledger.llm.stages import stored


#: Columns that stages read; the others travel in one column, ``others``.
READ = ("doc_id", "text", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_others(stage: Stage) -> Stage:
    """Keep columns that the stage does not read away from its own ones."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*(c for c in docs.columns if c in READ), F.struct(*others).alias("others"))
        kept = stage(spark, packed, sf_dir)
        added = [c for c in kept.columns if c not in packed.columns]
        return kept.select(*(F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns if c not in added), *added)

    return run_stage


@passing_others
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ("n_chars",))
    return scored.where(F.col("score") >= GOOD).select(*docs.columns)


@passing_others
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs out of the texts; a document of nothing else goes."""
    cut = cut_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@passing_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs.where("doc_id is not null")).where("not kept").select("doc_id"), "doc_id", "left_anti")


@passing_others
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(is_contaminated()).select("doc_id"), "doc_id", "left_anti")


@passing_others
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights.

    ``copy`` counts repeats from 1, in place of any column of that name.  Rows
    that share id and source are taken equally often.
    """
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("id"), F.col("source").alias("origin")).agg(
        F.max("copies").alias("copies"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("origin"))
    return docs.join(taken, same).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
