"""Document probabilities from a unigram model over subwords, summed over all segmentations.

The pieces come from an existing tokenizer; their probabilities are learned from
the training documents.  A forward recursion adds up, in log space, the
probabilities of every way to cut a word into pieces.  A word of the training
documents is a piece by itself, too.  No piece spans two words, so a text's
probability is the product over its words and its end.  Beside it stands a word
model with add-one smoothing, as a yardstick.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.stages import stored
from careledger.llm.text_arrays import lists, lower_ascii, prefix_hashes, range_hashes, text_blocks, words_of

#: Words with at least this share of all tokens are sent to every task; there
#: cannot be more than 2**19 of them.  Rarer words are joined, and as each has
#: so few tokens, no join key is large.
FREQUENT = 1 / (1 << 19)
#: Added to the count of every piece.
SMOOTHING = 0.1
#: Counts that a task gathers before it sums them by key.
PENDING = 2_000_000
BLOCK = 4 << 20
WORD, PIECE, TEXTS = range(3)


class Pieces(NamedTuple):
    """Sorted hashes and log probabilities of pieces."""

    keys: np.ndarray
    scores: np.ndarray


class Lattice(NamedTuple):
    """Pieces that begin a word, pieces inside words, the empty beginning, and the end of a text."""

    first: Pieces
    inner: Pieces
    empty: float
    end: float
    longest: int


def _hashes(strings: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(s) for s in strings], dtype=np.int64)
    starts = np.concatenate(([0], ends[:-1])) if strings else ends
    return range_hashes(prefix_hashes(np.frombuffer(b"".join(strings), dtype=np.uint8)), starts, ends)


def build_lattice(tokenizer: bytes, counts: dict[int, int], n_texts: int) -> Lattice:
    """Turn piece counts into probabilities; every byte is a piece, so any word can be cut."""
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
    pieces = {(False, bytes([b])): 0.0 for b in range(256)} | {(True, b""): 0.0}
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            key = (False, bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or piece.lower() != piece or "▁" in piece[1:]:
            continue
        else:
            key = (piece[0] == "▁", piece.lstrip("▁").encode())
        pieces[key] = pieces.get(key, 0.0) + counts.get(i, 0)
    total = sum(pieces.values()) + n_texts + SMOOTHING * (len(pieces) + 1)
    scores = {key: np.log((n + SMOOTHING) / total) for key, n in pieces.items()}

    def table(first: bool) -> Pieces:
        own = [(piece, score) for (begins, piece), score in scores.items() if begins == first and piece]
        keys = _hashes([piece for piece, _ in own])
        order = np.argsort(keys)
        return Pieces(keys[order], np.array([score for _, score in own])[order])

    return Lattice(table(True), table(False), scores[True, b""], np.log((n_texts + SMOOTHING) / total),
                   max(len(piece) for _, piece in pieces))


def _look_up(hashes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Log probabilities; minus infinity for what is no piece."""
    if not len(pieces.keys):
        return np.full(hashes.shape, -np.inf)
    place = np.minimum(np.searchsorted(pieces.keys, hashes), len(pieces.keys) - 1)
    return np.where(pieces.keys[place] == hashes, pieces.scores[place], -np.inf)


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lattice: Lattice) -> np.ndarray:
    """Log probability of each word over all its segmentations.

    All words advance together, one byte at a time, the longest first in the
    arrays, so that finished words fall off at the end.
    """
    sums = prefix_hashes(data)
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    found = np.empty(len(starts))
    width = lattice.longest + 1
    reached = np.full((len(starts), width), -np.inf)
    reached[:, 0] = lattice.empty
    for at in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
        n = int(np.searchsorted(-lengths, -at, side="right"))
        back = np.arange(1, min(at, lattice.longest) + 1)
        end = starts[:n, None] + at
        ways = _look_up(range_hashes(sums, end - back, end), lattice.inner) + reached[:n, (at - back) % width]
        if at <= lattice.longest:
            whole = _look_up(range_hashes(sums, starts[:n], starts[:n] + at), lattice.first)
            ways = np.concatenate((ways, whole[:, None]), axis=1)
        best = ways.max(axis=1)
        reached[:n, at % width] = best + np.log(np.exp(ways - best[:, None]).sum(axis=1))
        done = int(np.searchsorted(-lengths, -at, side="left"))
        found[order[done:n]] = reached[done:n, at % width]
    return found


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, weights=np.concatenate([n for _, n in parts]), minlength=len(keys)).astype(np.int64)


def _counter(tokenizer: bytes):
    """Counts of words, pieces and texts of each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
        pieces, texts, pending = np.zeros(model.vocab_size()), 0, []
        send = lambda kind, keys, n: pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["kind", "key", "n"])
        for block in text_blocks(batches, "text", BLOCK):
            words = words_of(block)
            keys, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            data = lower_ascii(block.data).tobytes()
            cut = model.encode([data[s:e].decode("utf-8", "replace") for s, e in zip(
                words.starts[at].tolist(), words.ends[at].tolist(), strict=True)], num_threads=1)
            used = np.fromiter((i for ids in cut for i in ids), np.int64)
            pieces += np.bincount(used, weights=np.repeat(n, [len(ids) for ids in cut]), minlength=len(pieces))
            texts += len(block.rows)
            pending.append((keys, n))
            if sum(len(k) for k, _ in pending) > PENDING:
                pending = [_summed(pending)]
                if len(pending[0][0]) > PENDING // 2:
                    yield send(WORD, *pending.pop())
        if pending:
            yield send(WORD, *_summed(pending))
        yield send(PIECE, np.arange(len(pieces)), pieces)
        yield send(TEXTS, np.zeros(1, np.int64), np.array([texts]))

    return count


def _scorer(lattice: Lattice, frequent: np.ndarray, counts: np.ndarray, whole: float, total: int):
    """Scores of frequent words and ends, summed per text, and the rare words with their lattice scores."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK):
            words = words_of(block)
            keys, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
            own = word_scores(lower_ascii(block.data), words.starts[at], words.ends[at], lattice) + np.log1p(-whole)
            near = np.searchsorted(frequent[:-1], keys)
            known = frequent[near] == keys
            n_seen = np.where(known, counts[near], 0)
            mixed = np.where(known, np.logaddexp(own, np.log(np.maximum(whole * n_seen / max(total, 1), 1e-300))), 0.0)
            n = len(block.rows)
            sums = lambda values, n=n, row=words.row: np.bincount(row, weights=values, minlength=n).astype(np.float64)
            rare = np.flatnonzero(~known[place])
            bounds = np.searchsorted(words.row[rare], np.arange(n + 1))
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id"), pa.array(np.diff(words.firsts) + 1), pa.array(sums(mixed[place])),
                pa.array(sums(known[place].astype(float)).astype(np.int64)), pa.array(sums(np.log10(n_seen + 1.0)[place])),
                lists(words.hashes[rare], bounds), lists(own[place[rare]].astype(np.float32), bounds)],
                ["doc_id", "n_tokens", "score", "n_known", "base", "rare", "ways"])

    return score


def score_texts(docs: DataFrame, training: Column, tokenizer: bytes) -> DataFrame:
    """Log10 probabilities of whole texts, learned from the rows where ``training`` holds.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored
    unless ``training`` uses them.  ``tokenizer`` is a serialized sentencepiece
    model, whose pieces are used.  Words are runs without white space, in lower
    case (A-Z); each text ends with one more token.  Returns ``doc_id, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens, base_score`` (word
    model) and ``score`` (all segmentations).  A null text is an empty one: only
    its end is scored.

    Whole words get the share of probability that fits how often training
    tokens repeat an earlier one; the smaller pieces share the rest.
    """
    found = stored(docs.where(training).select("text").mapInArrow(_counter(tokenizer), "kind int, key long, n long")
                   .groupBy("kind", "key").agg(F.sum("n").alias("n")), "token-counts")
    words = found.where(F.col("kind") == WORD).select("key", "n")
    pieces = {row.key: row.n for row in found.where(F.col("kind") == PIECE).collect()}
    n_texts = found.where(F.col("kind") == TEXTS).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = n_words + n_texts, distinct + (n_texts > 0)
    whole = total / (total + distinct) if total else 0.0

    frequent = words.where(F.col("n") >= F.lit(total * FREQUENT)).toArrow()
    keys = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    # one more entry, so that each search ends at a place; it equals no word
    keys, counts = np.append(keys[order], np.uint64(0)), np.append(frequent.column("n").to_numpy()[order], 0)
    lattice = build_lattice(tokenizer, pieces, n_texts)
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        _scorer(lattice, keys, counts, whole, total),
        "doc_id long, n_tokens long, score double, n_known long, base double, rare array<long>, ways array<float>"), "text-scores")

    seen = F.log(F.col("n") * (whole / max(total, 1)))
    ways = F.col("way.ways").cast("double")
    mixed = F.when(F.col("n").isNull(), ways).otherwise(F.greatest(seen, ways) + F.log1p(F.exp(-F.abs(seen - ways))))
    rare = (scored.select("doc_id", F.explode(F.arrays_zip("rare", "ways")).alias("way")).join(
        words, F.col("way.rare") == F.col("key"), "left").groupBy("doc_id").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"), F.sum(mixed).alias("rare_score")))
    both = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    end = float(np.logaddexp(lattice.end + np.log1p(-whole), np.log(whole * n_texts / total) if n_texts else -np.inf))
    base = both("base", "rare_base") + float(np.log10(n_texts + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scored.drop("rare", "ways").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (both("n_known", "rare_known") + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        ((both("score", "rare_score") + end) / float(np.log(10))).alias("score"))


def document_scores(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Probabilities of the stored documents; a seventh of them is held out from learning.

    ``tokenizer_file`` is a sentencepiece model, by default the one in TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out, Path(path).read_bytes())
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
