"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

Both supported tokenizer kinds (byte-level BPE and word-end BPE) first split a
text into words and runs of signs and never merge across such a split.  Texts
are cut only at places that are certainly splits: before white space that
follows other text, before punctuation that follows a letter or digit, and
after a single line break.  The pieces are encoded by the tokenizer itself and
kept in a table, so a word that comes back costs a lookup.  The ids equal
those of encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from basketlens.llm.blocks import TextBlock, byte_codes, span_hashes

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[ord(c) for c in "!#$%&()*,./:;?"]] = True


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the texts can be cut without changing any token."""
    if not len(data):
        return np.zeros(0, np.int64)
    prev = np.zeros_like(data)
    prev[1:] = data[:-1]
    lead = np.zeros_like(data)
    lead[2:] = data[:-2]
    # Two-byte characters from U+00C0 on are no white space; those up to U+00FF are letters but for two signs.
    two_byte = (prev >= 0x80) & (lead >= 0xC3) & (lead <= 0xDF)
    letter = _ALNUM[prev] | ((lead == 0xC3) & two_byte & (prev != 0x97) & (prev != 0xB7))
    solid = two_byte | ((prev > 32) & (prev < 127))
    cut = (_SPACE[data] & solid) | (_PUNCTUATION[data] & letter)
    lone_break = np.zeros(len(data), bool)
    lone_break[1:] = (cut & (data == 10))[:-1]
    cut |= lone_break & (_ALNUM[data] | (data == 0xC3))
    filled = offsets[:-1][np.diff(offsets) > 0]
    cut[filled] = True
    # The bytes before a text's first two belong to another text and must not decide there.
    second = filled + 1
    second = second[(second < len(data)) & ~np.isin(second, filled)]
    cut[second] &= (_SPACE[data[second]] & (data[second - 1] > 32) & (data[second - 1] < 127)) | (
        _PUNCTUATION[data[second]] & _ALNUM[data[second - 1]])
    return np.flatnonzero(cut)


class TokenTable:
    """Encodes blocks of texts; keeps the ids of at most ``max_pieces`` distinct pieces."""

    def __init__(self, definition: str, spans: bool = False, max_pieces: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.fold_case = '"Lowercase"' in definition
        self.spans, self.max_pieces = spans, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids, self.span, self.used = np.zeros(1 << 16, np.uint32), np.zeros((1 << 16, 2), np.int32), 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        if len(self.keys) + len(keys) > self.max_pieces and len(self.keys):
            self._clear()
        encode = self.tokenizer.encode_batch if self.spans else self.tokenizer.encode_batch_fast
        found = encode(pieces, add_special_tokens=False)
        lists = [e.ids for e in found]
        length = np.fromiter(map(len, lists), np.int64, len(lists))
        end = self.used + int(length.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(end, np.uint32)])
            self.span = np.concatenate([self.span[:self.used], np.zeros((end, 2), np.int32)]) if self.spans else self.span
        self.ids[self.used:end] = np.fromiter((i for x in lists for i in x), np.uint32, end - self.used)
        if self.spans and end > self.used:
            self.span[self.used:end] = np.array([s for e in found for s in e.offsets], np.int32)
        first = self.used + np.cumsum(length) - length
        self.used = end
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.first = np.insert(self.first, at, first[order])
        self.length = np.insert(self.length, at, length[order])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Ids of all texts one after another, the texts' bounds in them, and character spans if kept."""
        starts = piece_starts(block.data, block.offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64), np.zeros((0, 2), np.int64)
        ends = np.append(starts[1:], len(block.data))
        codes, distinct = pd.factorize(span_hashes(byte_codes(block.data, self.fold_case), starts, ends))
        at = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero((at == len(self.keys)) | (self.keys[np.minimum(at, len(self.keys) - 1)] != distinct)
                             if len(self.keys) else np.ones(len(distinct), bool))
        if len(new):
            if len(self.keys) + len(new) > self.max_pieces:
                self._clear()
                new = np.arange(len(distinct))
            sample = np.zeros(len(distinct), np.int64)
            sample[codes[::-1]] = np.arange(len(codes))[::-1]
            raw, where = block.data.tobytes(), sample[new]
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace")
                                        for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            at = np.searchsorted(self.keys, distinct)
        length = self.length[at][codes]
        done = np.cumsum(length)
        take = np.repeat(self.first[at][codes] - (done - length), length) + np.arange(done[-1])
        bounds = np.concatenate([[0], done])[np.searchsorted(starts, block.offsets)]
        spans = None
        if self.spans:
            chars = np.cumsum((block.data & 0xC0) != 0x80) - 1
            spans = self.span[take] + np.repeat(chars[starts], length)[:, None]
        return self.ids[take], bounds, spans


def read_tokenizer(path: str | None, name: str) -> str:
    """The tokenizer definition ``name`` in folder ``path`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(path or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_tables: dict[tuple, TokenTable] = {}


def token_table(shared, spans: bool = False) -> TokenTable:
    """The worker's table for a broadcast tokenizer definition; later tasks of the worker go on with it."""
    key = (shared.value, spans)
    if key not in _tables:
        _tables.clear()
        _tables[key] = TokenTable(shared.value, spans)
    return _tables[key]


def share_tokenizer(spark: SparkSession, path: str | None, name: str):
    """Send a tokenizer definition (a file of one or two megabytes) from the driver to all workers."""
    return spark.sparkContext.broadcast(read_tokenizer(path, name))
