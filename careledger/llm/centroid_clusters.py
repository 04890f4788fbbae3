"""Cluster embedding vectors around centroids, exactly and without comparing every pair.

Vectors are laid out along a Hilbert curve and cut into blocks of neighbours, each
with the smallest and largest value of every component.  The distance from that box
to a centroid bounds the distance of every vector inside, so most centroids are
ruled out for a whole block at once and only the rest are compared exactly.
All arithmetic is on integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.stages import stored

SIZE, CLUSTERS, ROUNDS = 64, 40, 5
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Larger components count as this, so that distances fit 64 bits.
LIMIT = 1 << 27
BLOCK_ROWS = 256
#: The curve runs through the directions in which the first centroids differ most.
CURVE_AXES, CURVE_BITS = 6, 5


def whole_vectors(vectors: DataFrame, size: int = SIZE) -> DataFrame:
    """Usable vectors as ``vec_id, point``: ``size`` finite components each, as integers."""
    usable = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    integer = lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LIMIT))), F.lit(float(LIMIT)))).cast("int")
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform("embedding", integer).alias("point"))


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = 2) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, one row each."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = points.select(order.alias("h"), "point").orderBy("h", "point").limit(clusters).collect()
    return np.array([row.point for row in rows], dtype=np.int64)


def hilbert_index(places: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells, one row of coordinates below ``2 ** bits`` each.

    Neighbours on the curve are neighbours in space.  From the highest bit down, the
    cube that a cell lies in turns or mirrors the axes for the smaller cubes inside.
    """
    x = places.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(axes):
            inside = (x[axis] >> bit) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            index = index << 1 | (x[axis] >> bit) & 1
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1).astype(np.int64)


def curve_blocks(points: DataFrame, centroids: np.ndarray, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of vectors that lie close together: ``ids, points, low, high``.

    Equal vectors share a place on the curve; the hash of their ids spreads them over tasks.
    """
    middle = centroids.mean(axis=0)
    axes = np.linalg.svd(centroids - middle, full_matrices=False)[2][:CURVE_AXES].T
    reach = np.abs((centroids - middle) @ axes).max(axis=0) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = ((_matrix(batch.column("point")) - middle) @ axes / reach + 1) / 2
            cells = np.clip(along * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_index(cells, CURVE_BITS))], [*batch.schema.names, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch.slice(at, block_rows)
                values = _matrix(part.column("point"))
                yield pa.RecordBatch.from_pylist([{
                    "ids": part.column("vec_id"), "points": values.astype(np.int32).reshape(-1),
                    "low": values.min(axis=0), "high": values.max(axis=0)}], schema=blocks)

    blocks = pa.schema([("ids", pa.list_(pa.int64())), ("points", pa.list_(pa.int32())), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))])
    placed = points.mapInArrow(place, "vec_id long, point array<int>, place long")
    spread = F.xxhash64("vec_id")
    return placed.repartitionByRange("place", spread).sortWithinPartitions("place", spread).mapInArrow(
        cut, "ids array<long>, points array<int>, low array<long>, high array<long>")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that may be nearest to some vector between ``low`` and ``high``.

    One is ruled out when even its shortest distance to the box exceeds the longest distance of another.
    """
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest ** 2).sum(axis=1) <= (farthest ** 2).sum(axis=1).min())


def assign(points: np.ndarray, centroids: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest of the ``possible`` centroids for each vector, the smallest number among equals, and the squared distance."""
    near = centroids[possible]
    if max(np.abs(points).max(), np.abs(near).max()) < 1 << 20:
        # sums stay below 2 ** 53, where floating point is exact and matrix products are fast
        p, c = points.astype(np.float64), near.astype(np.float64)
        distances = (p ** 2).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c ** 2).sum(axis=1)
    else:
        distances = np.stack([((points - c) ** 2).sum(axis=1) for c in near], axis=1)
    best = distances.argmin(axis=1)
    return possible[best], distances[np.arange(len(points)), best].astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of every block."""
    for batch in batches:
        for k in range(len(batch)):
            block = {name: batch.column(name)[k].values for name in batch.schema.names}
            points = block["points"].to_numpy().astype(np.int64).reshape(len(block["ids"]), -1)
            possible = candidates(block["low"].to_numpy(), block["high"].to_numpy(), centroids)
            yield block["ids"], points, *assign(points, centroids, possible)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down; those without vectors stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, points, clusters, _ in _assigned(batches, centroids):
            np.add.at(sums, clusters, points)
            counts += np.bincount(clusters, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)"))
    parts = blocks.select("ids", "points", "low", "high").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("component", "value")).groupBy("cluster", "component").agg(
        exact("value").alias("total"), exact("n").alias("n"))
    centroids = centroids.copy()
    for row in totals.collect():
        centroids[row.cluster, row.component] = int(row.total) // int(row.n)
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE,
                    seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Cluster all usable vectors: ``vec_id, cluster, distance`` per vector, and the centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, of another size, or have a null or non-finite component
    are left out.  Every other row gives one row, also repeated ids and null ids.
    With fewer vectors than ``clusters`` each begins as a centroid of its own;
    without any the result is empty.  ``distance`` is squared, between integers.
    """
    points = whole_vectors(vectors, size)
    centroids = first_centroids(points, clusters, seed)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    blocks = stored(curve_blocks(points, centroids), "vector-blocks")
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distances in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distances)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(describe, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the stored embeddings, with the spread of each cluster and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    found = stored(found, "vector-clusters")
    spread = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(k, spread.get(k, 0), digest) for k, digest in enumerate(digests)],
                                     "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(spread.values())).cast("long").alias("inertia"), "centroid_sha256")
