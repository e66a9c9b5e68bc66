"""Texts of Arrow batches as flat UTF-8 arrays, cut into words and hashed with NumPy.

Operators that read every byte of a corpus run inside ``mapInArrow``.  They
take the texts of a batch in blocks of a megabyte, so a task's memory
depends on the sizes of batch and block and the longest single text, never on
the partition.  ``prepare_workers`` keeps the batches small, and ``frugal`` gives
a task's memory back to the machine.  A null text counts as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from basketlens.config import ship_code

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

# Byte 65-90 (A-Z) to lower case; every other byte, also of other letters, stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def prepare_workers(spark: SparkSession) -> None:
    """Send the package to the workers and have texts reach them in batches of a few megabytes."""
    ship_code(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def frugal(run: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """``run`` for ``mapInArrow``, with all free memory given back at a task's end: idle workers live on."""
    @wraps(run)
    def task(batches: Iterable) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # only in the GNU C library
        if trim:
            trim(0)

    return task


@dataclass
class TextBlock:
    """Rows of a record batch with their texts: text i is data[offsets[i]:offsets[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def flat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets of each text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut record batches into blocks of at most ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        data, offsets = flat_texts(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield TextBlock(batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                            offsets[start:stop + 1] - offsets[start])
            start = stop


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ...; kept for blocks of usual size, made anew for longer texts."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span values[start:end]; equal spans have equal hashes wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def byte_codes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The random 64-bit code of each byte, the input of ``span_hashes`` for texts."""
    return (_CODES[LOWER] if fold_case else _CODES)[data]


@dataclass
class Words:
    """Words of a block in order: byte spans, hashes, and each text's first word (``bounds``)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words(block: TextBlock, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` (256 booleans) in each text, hashed with A-Z in lower case."""
    inside = word_bytes[block.data]
    firsts, lasts = inside.copy(), inside.copy()
    firsts[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    filled = np.diff(block.offsets) > 0
    heads, tails = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    firsts[heads] = inside[heads]
    lasts[tails] = inside[tails]
    starts, ends = np.flatnonzero(firsts), np.flatnonzero(lasts) + 1
    return Words(starts, ends, span_hashes(byte_codes(block.data, True), starts, ends),
                 np.searchsorted(starts, block.offsets))


def owners(bounds: np.ndarray) -> np.ndarray:
    """Index of the text of each item, from the texts' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` consecutive items that stay within one text."""
    last = np.repeat(bounds[1:], np.diff(bounds)) - length
    at = np.arange(bounds[-1])
    return at[at <= last]
