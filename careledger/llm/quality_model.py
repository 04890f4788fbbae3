"""A factorisation machine that scores the quality of whole texts.

Inputs are a text's distinct words, hashed, and its structure statistics and
metadata, cut into ranges.  Besides a weight per input, the model has a short
vector per input, and each pair of inputs adds the product of its vectors.  The
sum over all pairs needs no pairs: it is half the squared sum minus the sum of
squares, so a score takes one pass over a text's inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.llm.text_arrays import Block, shingle_sets, text_blocks, words_of

#: Labelled rows used for training at most, chosen by the hash of their ids.
SAMPLE_ROWS = 20_000
WORD_SLOTS = 1 << 14
#: Structure statistics of a text, each cut into ranges that hold equally many training rows.
STATISTICS, RANGES = 8, 12
FACTORS = 8
EPOCHS, BATCH, RATE, DECAY = 12, 256, 0.05, 1e-4
#: Score from which a document counts as good.
GOOD = 0.3

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()"]] = True


class Inputs(NamedTuple):
    """Word slots of some texts in order, the bounds of each text, and one column per statistic."""

    slots: np.ndarray
    bounds: np.ndarray
    statistics: np.ndarray


class Model(NamedTuple):
    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _inputs(block: Block, metadata: tuple[str, ...]) -> Inputs:
    words = words_of(block)
    distinct, bounds = shingle_sets(words, 1)
    triples = np.diff(shingle_sets(words, 3)[1])
    count = np.diff(words.firsts)
    size, some = np.maximum(np.diff(block.bounds), 1), np.maximum(count, 1)

    def share(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(marked)))
        return np.diff(sums[block.bounds])

    known = [np.log2(1 + np.nan_to_num(block.rows.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False)).clip(0)) for c in metadata]
    statistics = np.stack([
        np.log2(1 + count), size / some, share((block.data >= 65) & (block.data <= 90)) / size,
        share(_SYMBOLS[block.data]) / size, share((block.data >= 48) & (block.data <= 57)) / size,
        share(block.data == 10) / some, np.diff(bounds) / some, triples / np.maximum(count - 2, 1), *known], axis=1)
    return Inputs((distinct % np.uint64(WORD_SLOTS)).astype(np.int64), bounds, statistics)


def _features(inputs: Inputs, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of all inputs, statistics after each text's words, and the texts' bounds."""
    n, m = inputs.statistics.shape
    ranges = np.stack([np.searchsorted(e, inputs.statistics[:, k]) for k, e in enumerate(edges)], axis=1)
    ranges += WORD_SLOTS + np.arange(m) * (RANGES + 1)
    counts = np.diff(inputs.bounds)
    slots = np.insert(inputs.slots, np.repeat(inputs.bounds[1:], m), ranges.reshape(-1))
    values = np.insert(np.repeat(1 / np.sqrt(np.maximum(counts, 1)), counts), np.repeat(inputs.bounds[1:], m), m ** -0.5)
    return slots, values, inputs.bounds + m * np.arange(n + 1)


def _scores(model: Model, slots: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a good text, and the sums of the input vectors."""
    at = bounds[:-1]
    scaled = model.factors[slots] * values[:, None]
    sums = np.add.reduceat(scaled, at)
    pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, at)).sum(axis=1) / 2
    linear = model.bias + np.add.reduceat(model.weights[slots] * values, at)
    return 1 / (1 + np.exp(-np.clip(linear + pairs, -30, 30))), sums


def fit(inputs: Inputs, good: np.ndarray) -> Model:
    """Train with adaptive gradient steps on small batches; the same rows give the same model."""
    rng = np.random.default_rng(1)
    edges = np.quantile(inputs.statistics, np.linspace(0, 1, RANGES + 2)[1:-1], axis=0).T
    slots, values, bounds = _features(inputs, edges)
    n_slots = WORD_SLOTS + len(edges) * (RANGES + 1)
    share = np.clip(good.mean(), 0.01, 0.99)
    weights = np.zeros((n_slots, FACTORS + 1))
    weights[:, 1:] = rng.normal(0, 0.05, (n_slots, FACTORS))
    model = Model(edges, float(np.log(share / (1 - share))), weights[:, 0], weights[:, 1:])
    steps = np.full_like(weights, 1e-6)
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(good)), max(len(good) // BATCH, 1)):
            lengths = bounds[rows + 1] - bounds[rows]
            own = np.concatenate(([0], np.cumsum(lengths)))
            at = np.repeat(bounds[rows] - own[:-1], lengths) + np.arange(own[-1])
            s, x = slots[at], values[at]
            score, sums = _scores(model, s, x, own)
            error = np.repeat((score - good[rows]) / len(rows), lengths) * x
            change = np.empty((len(s), FACTORS + 1))
            change[:, 0] = error
            change[:, 1:] = error[:, None] * (np.repeat(sums, lengths, axis=0) - model.factors[s] * x[:, None])
            gradient = DECAY * weights
            np.add.at(gradient, s, change)
            steps += gradient ** 2
            weights -= RATE * gradient / np.sqrt(steps)
    return model


def _training_rows(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...], sample_rows: int) -> tuple[Inputs, np.ndarray]:
    chosen = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            inputs = _inputs(block, metadata)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), block.rows.column("quality"),
                 pa.ListArray.from_arrays(pa.array(inputs.bounds, pa.int32()), pa.array(inputs.slots, pa.int32())),
                 pa.array(list(inputs.statistics))], ["doc_id", "quality", "slots", "statistics"])

    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int").alias("quality"))), "doc_id").mapInArrow(
        describe, "doc_id long, quality int, slots array<int>, statistics array<double>").toArrow().sort_by("doc_id")
    slots = rows.column("slots").combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(slots.value_lengths().to_numpy())))
    statistics = rows.column("statistics").combine_chunks().flatten().to_numpy().reshape(len(rows), STATISTICS + len(metadata))
    return Inputs(slots.flatten().to_numpy().astype(np.int64), bounds, statistics), rows.column("quality").to_numpy()


def score_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (),
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Probability that each text is good: all rows and columns of ``docs`` with a ``score`` (replacing any of that name).

    ``docs`` needs ``doc_id``, ``text`` and the numeric ``metadata`` columns;
    ``labels`` has ``doc_id, quality`` (1 good, 0 bad; others are left out), of
    which at most ``sample_rows`` are used for training.  Null texts are scored
    as empty ones, null metadata as 0.  Without labels of both kinds every
    document has the score of the kind there is, or 1.
    """
    docs = docs.drop("score")
    inputs, good = _training_rows(docs, labels, metadata, sample_rows)
    if len(np.unique(good)) < 2:
        return docs.withColumn("score", F.lit(float(good[0]) if len(good) else 1.0))
    model = fit(inputs, good)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found, _ = _scores(model, *_features(_inputs(block, metadata), model.edges))
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(found)], [*block.rows.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add("score", "double"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the stored documents; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "n_chars")
    scores = score_quality(docs, labels, ("n_chars",))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
