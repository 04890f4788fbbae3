"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Every hash function gives two signature values, the smallest and the largest
hash of a document's shingles, so half the hash evaluations fill a signature.
Documents that agree on all values of a band become candidates; links are then
confirmed with the exact Jaccard similarity of whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.stages import components, stored
from careledger.llm.text_arrays import lists, mix, shingle_sets, text_blocks, words_of

#: A band holds both extremes of so many hash functions.  At similarity 0.8, a
#: pair misses all bands with a probability of about 3 in 100,000.
BANDS, HASHES_PER_BAND = 56, 4
#: Shingles that one task compares at once (8 bytes each).
GROUP_SHINGLES = 4_000_000


def _sketches(shingle_words: int):
    """Per document: size of its set, a 128-bit fingerprint of the set, and its band keys."""
    factors = mix(np.arange(1, BANDS * HASHES_PER_BAND + 1)).astype(np.uint32) | np.uint32(1)
    shifts = mix(np.arange(1, BANDS * HASHES_PER_BAND + 1) + (1 << 32)).astype(np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            shingles, bounds = shingle_sets(words_of(block), shingle_words)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            keys = np.zeros((len(filled), BANDS), dtype=np.uint64)
            prints = np.zeros((2, len(sizes)), dtype=np.uint64)
            if len(filled):
                at = bounds[:-1][filled]
                prints[0, filled] = np.add.reduceat(mix(shingles), at)
                prints[1, filled] = np.add.reduceat(mix(~shingles), at)
                short = mix(shingles).astype(np.uint32)
                for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
                    hashed = short * factor + shift
                    low, high = np.minimum.reduceat(hashed, at), np.maximum.reduceat(hashed, at)
                    band = k // HASHES_PER_BAND
                    keys[:, band] = mix(keys[:, band] + (low.astype(np.uint64) << np.uint64(32) | high) + np.uint64(band))
            spans = np.zeros(len(sizes) + 1, dtype=np.int64)
            np.cumsum((sizes > 0) * BANDS, out=spans[1:])
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in prints),
                 lists(keys.reshape(-1), spans)], ["doc_id", "n_shingles", "print_a", "print_b", "bands"])

    return sketch


def _shingles(shingle_words: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), block.rows.column("cluster"), block.rows.column("part"),
                 lists(*shingle_sets(words_of(block), shingle_words))], ["doc_id", "cluster", "part", "shingles"])

    return shingle


def exact_components(ids: np.ndarray, shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Smallest id reachable over links of at least ``percent`` similarity, for each of some sets.

    Walks through the sets in the order of their ids and counts the overlap of
    each with all others from an inverted index, until all sets are connected.
    """
    n, sizes = len(ids), np.diff(bounds)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    _, token = np.unique(shingles, return_inverse=True)
    posting = owner[order]
    first = np.concatenate(([0], np.cumsum(np.bincount(token))))
    label = ids.copy()
    for i in np.argsort(ids, kind="stable"):
        if (label == label[i]).all():
            if (label == label[0]).all():
                break
            continue
        own = token[bounds[i]:bounds[i + 1]]
        lengths = first[own + 1] - first[own]
        reach = np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(posting[reach], minlength=n)
        linked = 100 * common >= percent * (sizes + sizes[i] - common)
        met = np.unique(label[linked])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    return label


def _exact_links(sets: DataFrame, percent: int) -> DataFrame:
    """Within each group of ``cluster, part``: every document with the smallest one that links reach."""

    def resolve(table: pa.Table) -> pa.Table:
        found = table.column("shingles").combine_chunks()
        found = found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
        bounds = found.offsets.to_numpy()
        label = exact_components(table.column("doc_id").to_numpy(), found.values.to_numpy()[bounds[0]:bounds[-1]],
                                 bounds - bounds[0], percent)
        return pa.table({"doc_id": table.column("doc_id"), "component": label, "cluster": table.column("cluster"),
                         "part": table.column("part")})

    return sets.groupBy("cluster", "part").applyInArrow(resolve, "doc_id long, component long, cluster long, part int")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (integer, unique) and ``text``; other columns are
    ignored.  Returns ``doc_id, n_shingles, component_id, kept`` for every row:
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document with that id.  Words are lower-cased (A-Z) runs without white
    space; a text of fewer words than a shingle is one shingle.  Null texts and
    texts without words have no shingles and stand alone.

    Documents with equal sets are joined first, so thousands of copies count as
    one.  Candidates form clusters; a cluster of more than ``group_shingles`` is
    spread over several tasks (see ``_wide_clusters``).
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"),
        "near-duplicate-sketches")
    sets = stored(sketches.where("n_shingles > 0").groupBy("print_a", "print_b", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "near-duplicate-sets")

    bands = sets.select("first_id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = bands.join(hubs, "band").where("first_id != hub").select("first_id", "hub")
    clusters = components(candidates)
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("first_id", "cluster")

    clusters = clusters.join(sets.select("first_id", "n_shingles"), "first_id")
    parts = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(group_shingles)).cast("int").alias("parts"))
    clusters = clusters.join(parts, "cluster").select(
        F.col("first_id").alias("doc_id"), "cluster", F.expr("pmod(xxhash64(first_id), parts)").cast("int").alias("part"))
    members = docs.join(clusters, "doc_id").mapInArrow(
        _shingles(shingle_words), "doc_id long, cluster long, part int, shingles array<long>")
    wide = not parts.where("parts > 1").isEmpty()
    if wide:
        members = stored(members, "near-duplicate-members")
    links = stored(_exact_links(members, percent), "near-duplicate-links")
    if wide:
        links = _wide_clusters(members, links, parts.where("parts > 1"), percent, group_shingles)

    found = sets.select("print_a", "print_b", "n_shingles", "first_id").join(
        links.select(F.col("doc_id").alias("first_id"), "component"), "first_id", "left").select(
        "print_a", "print_b", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    return sketches.drop("bands").join(found, ["print_a", "print_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def _wide_clusters(members: DataFrame, links: DataFrame, wide: DataFrame, percent: int,
                   group_shingles: int) -> DataFrame:
    """Complete the links of clusters that were spread over several parts.

    The parts' largest components are compared through one document each.  What
    then stays outside the cluster's largest component is cut into slices, and
    each slice is compared with each part, so every pair that could still add a
    link meets in one task of bounded size.
    """
    inside = links.join(wide.select("cluster"), "cluster", "left_semi")
    largest = inside.groupBy("cluster", "part", "component").count().groupBy("cluster", "part").agg(
        F.max_by("component", F.struct("count", "component")).alias("doc_id"))
    heads = members.join(largest.select("doc_id"), "doc_id", "left_semi").withColumn("part", F.lit(-1))
    edges = stored(inside.select("doc_id", "component").union(
        _exact_links(heads, percent).select("doc_id", "component")), "near-duplicate-edges")
    reached = components(edges)
    labelled = stored(inside.select("doc_id", "cluster").join(
        reached.withColumnsRenamed({"node": "doc_id", "component": "reached"}), "doc_id", "left").select(
        "doc_id", "cluster", F.coalesce("reached", "doc_id").alias("reached")), "near-duplicate-labels")
    main = labelled.groupBy("cluster", "reached").count().groupBy("cluster").agg(
        F.max_by("reached", F.struct("count", "reached")).alias("main"))
    strays = stored(members.join(labelled.join(main, "cluster").where("reached != main").select("doc_id"),
                                 "doc_id", "left_semi"), "near-duplicate-strays")
    slices = strays.groupBy("cluster").agg(
        F.ceil(F.sum(F.size("shingles")) / F.lit(group_shingles)).cast("int").alias("slices")).join(wide, "cluster")
    resident = members.join(slices, "cluster").withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)")))
    visiting = (strays.join(slices, "cluster").withColumn("slice", F.expr("pmod(xxhash64(doc_id, 1), slices)"))
                .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))))
    tiles = resident.unionByName(visiting).select(
        "doc_id", "cluster", F.expr("int(part * slices + slice)").alias("part"), "shingles")
    again = _exact_links(tiles.dropDuplicates(["doc_id", "cluster", "part"]), percent)
    final = components(edges.union(again.select("doc_id", "component")))
    return links.select("doc_id", "component").join(
        final.withColumnsRenamed({"node": "doc_id", "component": "reached"}), "doc_id", "left").select(
        "doc_id", F.coalesce("reached", "component").alias("component"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=2)
