"""Columnar text helpers: run a function over a text column and split texts into hashed words.

Texts reach Python as Arrow buffers, and numpy works on the bytes of many
documents at once, so no Python object is made for a word.  UTF-8 keeps every
byte of a non-ASCII character at 0x80 or above; a set of ASCII separators can
therefore be tested byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Bytes of text that numpy handles at a time; a longer text is handled alone.
SLICE_BYTES = 2 << 20

#: Bytes that make a word, after lower-casing A-Z.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def annotate(docs: DataFrame, found: Callable[[pa.Array], dict[str, object]], schema: str,
             column: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, beside the struct ``found`` computed from its text.

    ``found`` gets the texts of some rows, nulls included, and returns an
    Arrow array, numpy array or list for each field of ``schema``.  As both
    sides are structs, no input column can clash with a result.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    fields = _parse_datatype_string(schema)
    out = StructType([StructField("row", packed.schema["row"].dataType), StructField("found", fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = to_arrow_type(fields)
        for batch in batches:
            for part in slices(batch, lambda b: b.column(0).field(column)):
                got = found(part.column(0).field(column))
                arrays = [x if isinstance(x := got[f.name], pa.Array) else pa.array(x, f.type) for f in kinds]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.StructArray.from_arrays(arrays, fields=list(kinds))], ["row", "found"])

    return packed.mapInArrow(run, out)


def slices(batch: pa.RecordBatch, texts: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``SLICE_BYTES`` of text, or one longer text."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts(batch)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset at which each begins (one more at the end)."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def join_runs(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``data`` that begin at ``start`` and have ``size`` items, one after another."""
    return data[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


@dataclass
class Words:
    """The words of some texts, in order."""

    data: np.ndarray  # lower-cased bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # the byte after it
    first: np.ndarray  # index of each text's first word, and the number of words
    hash: np.ndarray  # 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:], dtype=np.uint64)
    return mix((sums[end] - sums[start]) * powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[start])


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` in the lower-cased texts; a null text has none."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = at[:-1] < at[1:]
    opens[at[:-1][full]] = inside[at[:-1][full]]
    closes[at[1:][full] - 1] = inside[at[1:][full] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, at), hash_runs(data, start, end))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every run of ``size`` words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = np.zeros(n, np.uint64)
    for k, power in enumerate(powers(_BASE, size + 1)[1:]):
        code += words.hash[k:k + n] * power
    counts = np.maximum(words.counts - size + 1, 0)
    begins = join_runs(np.arange(len(words.hash)), words.first[:-1], counts)
    return begins, mix(code[begins] + np.uint64(size))
