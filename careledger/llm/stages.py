"""Intermediate tables and connected components shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it from there.

    Later steps neither compute it again nor depend on the executors that made it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (two integer columns): one row ``node, component`` per linked node.

    ``component`` is the smallest node that can be reached.  Alternating star
    steps move every edge towards the smallest neighbour; a node with very many
    neighbours costs one partial minimum and a join that Spark can split.
    """
    a, b = edges.columns[:2]
    edges = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .where("node != component").distinct())
    before = None
    while True:
        both = edges.union(edges.select("component", "node"))
        nearest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        large = (both.join(nearest, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        nearest = large.groupBy("node").agg(F.min("component").alias("least"))
        small = (large.join(nearest, "node").where("component != least").select("component", "least")
                 .union(nearest).distinct().toDF("node", "component"))
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
