"""Align the tokens of two tokenizers and count which ones go together.

Both tokenizers cut the same bytes.  Wherever tokens of both end at the same byte,
the text falls apart into groups that hold the same bytes in either vocabulary, and
the two tokens that end there are linked.  Over the whole corpus the links show
which token of one vocabulary best stands for a token of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.stages import stored
from careledger.llm.text_arrays import lists, text_blocks

#: Token ends, of both tokenizers together, that are merged in one piece.
PIECE_ENDS = 1 << 16
#: Bytes of text that a task encodes at a time, and aligned texts whose links it looks up at a time.
BLOCK, TEXTS = 1 << 18, 256

#: Where a byte-level vocabulary cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder fails on white space of about a million characters; the plain one takes such texts.
LONG_SPACE = re.compile(r"\s{50000}")


class Tokens(NamedTuple):
    """Tokens of consecutive texts: ids, the byte after each one, and the bounds of each text."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def only(self, texts: np.ndarray) -> Tokens:
        """Tokens of the marked texts, as if these stood alone."""
        counts = np.diff(self.bounds)
        kept = np.repeat(texts, counts)
        return Tokens(self.ids[kept], np.cumsum(np.diff(self.ends, prepend=0)[kept]), np.append(0, np.cumsum(counts[texts])))


class Vocabulary:
    """An encoder and the bytes of its tokens, by id."""

    def __init__(self, encode, pieces: list[bytes]) -> None:
        self.encode = encode
        self.pieces = pa.array(pieces, pa.large_binary())

    def tokens(self, texts: list[str]) -> tuple[Tokens, bytes]:
        """Tokens of all texts and the bytes that they stand for."""
        found = self.encode(texts)
        bounds = np.concatenate(([0], np.cumsum([len(ids) for ids in found], dtype=np.int64)))
        ids = np.fromiter(chain.from_iterable(found), np.int32, bounds[-1])
        _, offsets, data = self.pieces.take(pa.array(ids)).buffers()
        return Tokens(ids, np.frombuffer(offsets, np.int64)[1:len(ids) + 1], bounds), data.to_pybytes() if data else b""


@cache
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary; texts get a space in front."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        named = json.load(file)["model"]["vocab"]
    # printable bytes stand for themselves in the file, the others for the characters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(map(byte_of.__getitem__, name)): rank for name, rank in named.items() if all(c in byte_of for c in name)}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cache
    def slow() -> Tokenizer:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(texts: list[str]) -> list[list[int]]:
        return [slow().encode(f" {text}", add_special_tokens=False).ids if len(text) > 50_000 and LONG_SPACE.search(text)
                else fast.encode_ordinary(f" {text}") for text in texts]

    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return Vocabulary(encode, pieces)


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A sentencepiece vocabulary, which puts a space in front of texts by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1),
                      [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])


def diagonals(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merging of two sorted lists into pieces of ``size`` values: the first place in ``a`` and ``b`` of each, and the ends.

    Piece k begins after k * size merged values, on a diagonal of the grid of places
    in both lists.  A binary search along each diagonal finds where the merge crosses it.
    """
    steps = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # values of ``a`` come first among equals
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, steps - low


def common_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places in two increasing lists of the values that both hold, found piece by piece."""
    from_a, from_b = diagonals(a, b, size)
    found = [(np.zeros(0, np.int64),) * 2]
    for a0, a1, b0, b1 in zip(from_a[:-1], from_a[1:], from_b[:-1], from_b[1:], strict=True):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:
            # the pair stands on both sides of the cut
            found.append((np.array([a0 - 1]), np.array([b0])))
        own_a, own_b = a[a0:a1], b[b0:b1]
        if len(own_a) and len(own_b):
            at = np.minimum(np.searchsorted(own_b, own_a), len(own_b) - 1)
            same = np.flatnonzero(own_b[at] == own_a)
            found.append((a0 + same, b0 + at[same]))
    places = [np.concatenate(side) for side in zip(*found, strict=True)]
    return places[0], places[1]


@cache
def _listed(size: int) -> pa.Array:
    """Every id followed by ``,``, ``|`` and ``;``."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], pa.large_string())


def _group_digests(a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
    """Digest of each text's groups, written as ``a1,a2|b1;a3|b2``."""
    marks_a, marks_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    marks_a[last_a], marks_b[last_b] = 1, 2
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    # before a token stand those of its own list and, of the other, those of earlier groups or of its own
    order[np.arange(len(a.ids)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))] = a.ids * 3 + marks_a
    order[np.arange(len(b.ids)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b.ids * 3 + marks_b
    _, offsets, data = _listed(int(max(a.ids.max(), b.ids.max())) + 1).take(pa.array(order)).buffers()
    ends = np.frombuffer(offsets, np.int64)[a.bounds + b.bounds]
    data = memoryview(data)
    return [sha256(data[low:high - 1]).hexdigest() for low, high in zip(ends[:-1], ends[1:], strict=True)]


def _alignments(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    first, second = byte_vocabulary(byte_file), piece_vocabulary(piece_file)
    for block in text_blocks(batches, "text", BLOCK):
        texts = [text or "" for text in block.rows.column("text").to_pylist()]
        (a, bytes_a), (b, bytes_b) = first.tokens(texts), second.tokens(texts)
        at_a, at_b = (np.append(0, t.ends)[t.bounds].tolist() for t in (a, b))
        whole = np.array([text != "" and bytes_a[at_a[k]:at_a[k + 1]] == bytes_b[at_b[k]:at_b[k + 1]] == f" {text}".encode()
                          for k, text in enumerate(texts)])
        a, b = a.only(whole), b.only(whole)
        n = np.zeros((3, len(texts)), np.int64)
        digests, linked = [""] * len(texts), (a.ids[:0], b.ids[:0])
        if whole.any():
            last_a, last_b = common_ends(a.ends, b.ends)
            n[:, whole] = np.diff(a.bounds), np.diff(b.bounds), np.diff(np.searchsorted(last_a, a.bounds))
            for k, digest in zip(np.flatnonzero(whole), _group_digests(a, b, last_a, last_b), strict=True):
                digests[k] = digest
            linked = a.ids[last_a], b.ids[last_b]
        bounds = np.append(0, np.cumsum(n[2]))
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), *map(pa.array, n), pa.array(digests), *(lists(ids, bounds, pa.int32()) for ids in linked)],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "linked_a", "linked_b"])


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and links of each text in two vocabularies.

    Gives ``doc_id, n_a, n_b, n_groups, groups_sha256, linked_a, linked_b``, the last
    two being the ids linked at the end of each group.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored, and every row gives one row, also repeated
    ones.  Texts that are null or empty, or that a tokenizer does not give back byte
    for byte, have no tokens.  Strings of special tokens are ordinary text.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _alignments(batches, byte_file, piece_file),
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, linked_a array<int>, linked_b array<int>")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, len(batch), TEXTS))


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Each link as one number, its second token first."""
    a, b = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("linked_a", "linked_b"))
    return b << 32 | a


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked: ``link, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(_keys(batch), return_counts=True)], ["link", "n"])

    return aligned.select("linked_a", "linked_b").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to ``aligned`` texts how many links are the best of their second token (``n_best``), and the sum of link counts.

    Of two linked tokens, one ends with the bytes of the other.  So there are no
    more pairs than the vocabularies have bytes, however large the corpus is, and
    the counts fit every task.
    """
    counts = count_links(aligned).toArrow().sort_by("link")
    links, n = (counts.column(name).to_numpy() for name in ("link", "n"))
    best = np.zeros(len(n), bool)
    if len(n):
        token = np.flatnonzero(np.diff(links >> 32, prepend=-1))
        best = n == np.repeat(np.maximum.reduceat(n, token), np.diff(np.append(token, len(n))))
    shared = aligned.sparkSession.sparkContext.broadcast((links, n, best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = shared.value
        for batch in _parts(batches):
            at = np.searchsorted(links, _keys(batch))
            bounds = np.append(0, np.cumsum(batch.column("n_groups").to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[bounds]) for values in (best, n)]
            kept = batch.select(["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, sums)], [*kept.schema.names, "n_best", "count_sum"])

    return aligned.mapInArrow(score, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long")


def document_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the stored documents in a byte-level and a sentencepiece vocabulary.

    ``tokenizer_dir``, by default TOKENIZER_DIR, holds both files on every machine.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    scored = score_links(stored(aligned, "token-alignments"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
