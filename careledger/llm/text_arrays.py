"""Text columns as numpy arrays: words, hashes and shingles of whole Arrow batches.

The functions here work on a *block*: the texts of some rows laid end to end as
UTF-8 bytes, with the bounds of each row.  Word boundaries and hashes of a
block take a handful of array operations instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes per block; a longer text forms a block of its own.
BLOCK_BYTES = 2 << 20
#: Rows per block; ``shingle_sets`` keeps the row number in ten bits.
BLOCK_ROWS = 1023
#: Strings from this many bytes on are hashed one by one.
LONG_STRING = 256

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Block(NamedTuple):
    """Some rows of a batch, their texts' bytes, and where each text starts (one more bound than rows)."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a block in order: first byte, end, row, hash; ``firsts`` holds each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = np.asarray(values, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64, kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        known = np.full(max(n, BLOCK_BYTES) + 1, base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES,
                max_rows: int = BLOCK_ROWS) -> Iterator[Block]:
    """Cut batches into blocks of whole texts; a null text has no bytes."""
    for batch in batches:
        texts = batch.column(column).fill_null("").cast(pa.large_string())
        n = len(texts)
        if not n:
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        low = 0
        while low < n:
            high = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
            high = min(max(high, low + 1), low + max_rows, n)
            yield Block(batch.slice(low, high - low), data[offsets[low]:offsets[high]],
                        offsets[low:high + 1] - offsets[low])
            low = high


def byte_class(separators: bytes, ascii_only: bool = False) -> np.ndarray:
    """A table that is true for bytes belonging to a word."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    if ascii_only:
        table[128:] = False
    return table


#: Words between white space.
SPACED = byte_class(b"\t\n\x0b\x0c\r ")
#: Words of letters, digits and everything beyond ASCII.
ALNUM = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only."""
    return _LOWER[data]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hashes`` gives the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges of any length.

    Sums modulo a power of two tell ever less apart as ranges grow: some texts of
    two letters agree from 1,024 bytes on.  Long ranges get a hash of their own.
    """
    hashes = range_hashes(prefix_hashes(data), starts, ends)
    for k in np.flatnonzero(ends - starts >= LONG_STRING):
        hashes[k] = int.from_bytes(blake2b(data[starts[k]:ends[k]], digest_size=8).digest(), "little")
    return hashes


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all ranges of ``size`` bytes, in order of their first bytes."""
    sums = prefix_hashes(data)
    n = max(len(data) - size + 1, 0)
    return mix((sums[size:] - sums[:n]) * _power(_INVERSE, n)[:n]) if n else sums[:0]


def stretches(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``first[0], first[0] + 1, ...``: all places of consecutive stretches."""
    ends = np.cumsum(lengths)
    return np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def words_of(block: Block, word_bytes: np.ndarray = SPACED) -> Words:
    """Words of all texts, lower-cased, with their hashes; none crosses two texts."""
    data = lower_ascii(block.data)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = block.bounds[:-1][block.bounds[:-1] < block.bounds[1:]]
    first[edges] = inside[edges]
    edges = block.bounds[1:][block.bounds[:-1] < block.bounds[1:]] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    firsts = np.searchsorted(starts, block.bounds)
    row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(firsts))
    return Words(starts, ends, row, string_hashes(data, starts, ends), firsts)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles per row, as 54-bit hashes in order, and each row's bounds.

    A row of fewer words, but not none, has its whole sequence as one shingle.
    """
    n, counts = len(words.hashes), np.diff(words.firsts)
    weights = _power(_BASE, size)
    sums = np.zeros(max(n - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        sums += words.hashes[k:k + len(sums)] * weights[k]
    whole = words.row[:len(sums)] == words.row[size - 1:] if len(sums) else np.zeros(0, bool)
    rows, values = [words.row[:len(sums)][whole]], [sums[whole]]
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        at = words.firsts[:-1][short]
        rows.append(short)
        values.append(sum((words.hashes[at + j] * weights[j] for j in range(k)), np.uint64(k)))
    keys = np.concatenate(rows).astype(np.uint64) << np.uint64(54) | mix(np.concatenate(values)) >> np.uint64(10)
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(54))
    return keys & np.uint64((1 << 54) - 1), bounds


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Consecutive values as an Arrow list column."""
    flat = pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, type=kind)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


_PACKED = pa.Codec("zstd", compression_level=3)


def pack(values: np.ndarray) -> bytes:
    """Compress an array; the first bytes of all values come first, then the second ones, and so on."""
    return _PACKED.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), asbytes=True)


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    """The ``size`` values given to ``pack``."""
    width = np.dtype(kind).itemsize
    data = np.frombuffer(_PACKED.decompress(packed, size * width), np.uint8)
    return np.ascontiguousarray(data.reshape(width, size).T).view(kind).reshape(-1)
