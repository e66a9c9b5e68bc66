"""How the tokens of two tokenizers line up, for each document and over the corpus.

Texts are cut where both tokenizers certainly begin a new token, such as before
a space that ends a word.  Each distinct piece is encoded by both once per worker
and its tokens are laid over each other; a document is then a list of pieces.

Most tokens of one vocabulary meet a token of the other with the same bytes.
For these a table from id to id is made beforehand, and a task counts them in
one vector as long as the vocabulary.  Only pairs from groups in which the
tokenizers disagree are shuffled, once per block of texts and pair.  Their
corpus-wide counts go back to the blocks they occur in, so no task needs the
table of all pairs.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import write_scratch
from basketlens.llm.blocks import TextBlock, byte_codes, flat_texts, frugal, prepare_workers, span_hashes, text_blocks
from basketlens.llm.tokens import piece_starts, read_tokenizer

BLOCK_BYTES = 2 << 20
MAX_PIECES = 400_000

_PAIRS = "array<struct<a: int, b: int, n: bigint>>"
_BLOCKS = (f"block bigint, docs binary, pieces binary, n_links binary, links binary, fast binary, pairs {_PAIRS}, "
           f"same {_PAIRS}")
_FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_bytes(token: str) -> bytes:
    """Bytes of a byte-level token, in which every byte is written as one printable character."""
    return bytes(_BYTE_OF[c] for c in token)


def _printable_bytes() -> dict[str, int]:
    """Printable Latin-1 characters stand for themselves, all other bytes for characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


_BYTE_OF = _printable_bytes()


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and for each id of A the id of B with the same bytes, or -1."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = self.a.get_added_tokens_decoder()
        self.a_bytes = [b""] * (max(self.a.get_vocab().values()) + 1)
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = b"" if i in special else byte_level_bytes(token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[1:-1], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i)
                        else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        # A written-out piece goes before a bare byte: the latter is used only where no piece fits.
        order = sorted(range(len(names)), key=lambda i: not self.b.is_byte(i))
        same = {self.b_bytes[i]: i for i in order if self.b_bytes[i]}
        self.same = np.array([same.get(x, -1) for x in self.a_bytes], np.int64)
        self.space = self.b.piece_to_id("▁")
        self.a_flat, self.b_flat = (flat_texts(pa.array(x, pa.binary())) for x in (self.a_bytes, self.b_bytes))
        self.a_size, self.b_size = np.diff(self.a_flat[1]), np.diff(self.b_flat[1])
        # Where tokens of B reach across a cut, the texts are not cut before that byte.
        inner = np.setdiff1d(piece_starts(*self.b_flat), self.b_flat[1])
        self.crossed = np.zeros(256, bool)
        self.crossed[self.b_flat[0][inner]] = True
        if len(self.b.encode("\n")) != 2 or any(b"\n" in x and len(x) > 1 for x in self.b_bytes):
            self.crossed[:] = True  # pieces could not be encoded after a line break
        top = max(len(self.a_size), len(self.b_size))
        self.written = pa.array([f"{i}{end}" for end in ",|;" for i in range(top)])

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for pieces of texts.

        B puts a space before what it gets: it stands for the one that a piece
        begins with, or is cut off again with a line break after it.
        """
        theirs = self.b.encode([p[1:] if p[0] == " " else "\n" + p for p in pieces], num_threads=1)
        return ([e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)],
                [[self.space] if p == " " else ids if p[0] == " " else ids[2:] for p, ids in zip(pieces, theirs)])


def overlaps(a_ends: np.ndarray, a_size: np.ndarray, b_ends: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens whose byte ranges overlap."""
    first = np.searchsorted(b_ends, a_ends - a_size, "right")
    n = np.searchsorted(b_ends - b_size, a_ends, "left") - first
    own = np.repeat(np.arange(len(n)), n)
    return own, np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n) + first[own]


def spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for n[0] places, then the same for the next, and so on."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    n = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64, int(n.sum())), n


def _sums(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sum of the first n[0] values, of the next n[1], and so on."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(n, dtype=np.int64)])])


def _gives_back(ids: np.ndarray, n: np.ndarray, vocabulary: tuple[np.ndarray, np.ndarray], raw: np.ndarray,
                length: np.ndarray) -> np.ndarray:
    """Whether the joined bytes of each piece's tokens are the piece."""
    data, offsets = vocabulary
    size = np.diff(offsets)[ids]
    fits = _sums(size, n) == length
    kept = np.repeat(fits, n)
    differs = data[spread(offsets[ids][kept], size[kept])] != raw[np.repeat(fits, length)]
    fits[fits] = _sums(differs, length[fits]) == 0
    return fits


@dataclass
class Aligned:
    """Pieces laid out by both tokenizers; ``links`` holds a << 32 | b, negative (~) where the table of equal bytes says it."""

    usable: np.ndarray
    figures: np.ndarray
    text: list[bytes]
    links: np.ndarray


def align(vocabularies: Vocabularies, pieces: list[bytes]) -> Aligned:
    """Groups and links of each piece; a piece that a tokenizer does not give back byte by byte is not usable."""
    v = vocabularies
    (a, n_a), (b, n_b) = map(_flat, v.encode([p.decode() for p in pieces]))
    raw, offsets = flat_texts(pa.array(pieces, pa.binary()))
    length = np.diff(offsets)
    usable = _gives_back(a, n_a, v.a_flat, raw, length) & _gives_back(b, n_b, v.b_flat, raw, length)
    a, b, n_a, n_b = a[np.repeat(usable, n_a)], b[np.repeat(usable, n_b)], n_a * usable, n_b * usable
    a_ends, b_ends = np.cumsum(v.a_size[a]), np.cumsum(v.b_size[b])
    group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
    in_a, in_b = (np.bincount(g, minlength=len(group_ends)) for g in (a_group, b_group))
    i, j = overlaps(a_ends, v.a_size[a], b_ends, v.b_size[b])
    links = a[i] << 32 | b[j]
    links = np.where(((in_a == 1) & (in_b == 1))[a_group[i]] & (v.same[a[i]] == b[j]), ~links, links)
    a_piece = np.repeat(np.arange(len(pieces)), n_a)
    after_a, after_b = np.cumsum(in_a), np.cumsum(in_b)
    n_groups = np.bincount(a_piece[after_a - 1], minlength=len(pieces))
    n_links = np.bincount(a_piece[i], minlength=len(pieces))
    # All ids as one text: A's of a group joined by ",", then "|", B's, and ";".
    written = np.zeros(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + (after_b - in_b)[a_group]] = a
    written[np.arange(len(b)) + after_a[b_group]] = b
    top = len(v.written) // 3
    written[after_a + after_b - in_b - 1] += top
    written[after_a + after_b - 1] += 2 * top
    data, at = flat_texts(v.written.take(pa.array(written)))
    data, ends = data.tobytes(), at[np.cumsum(n_a + n_b)].tolist()
    text = [data[s:max(e - 1, s)] for s, e in zip([0, *ends], ends)]
    return Aligned(usable, np.stack([n_a, n_b, n_groups, n_links], axis=1).astype(np.int32), text, links)


class PieceTable:
    """Alignments of the pieces seen so far by a worker, found again by the hash of their bytes."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.clear()

    def clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.known = Aligned(np.zeros(0, bool), np.zeros((0, 4), np.int32), [], np.zeros(0, np.int64))
        self.first = np.zeros(0, np.int64)

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def find(self, keys: np.ndarray, piece) -> np.ndarray:
        """Places of the distinct ``keys`` in ``known``; ``piece(i)`` gives the bytes of a new one."""
        new = self._missing(keys)
        if len(new) and len(new) + len(self.keys) > MAX_PIECES:
            self.clear()
            new = np.arange(len(keys))
        if len(new):
            more, known = align(self.vocabularies, [piece(i) for i in new.tolist()]), self.known
            order = np.argsort(keys[new])
            at = np.searchsorted(self.keys, keys[new][order])
            self.keys = np.insert(self.keys, at, keys[new][order])
            self.place = np.insert(self.place, at, len(known.text) + order)
            known.text += more.text
            self.known = Aligned(np.concatenate([known.usable, more.usable]), np.concatenate([known.figures, more.figures]),
                                 known.text, np.concatenate([known.links, more.links]))
            n_links = self.known.figures[:, 3].astype(np.int64)
            self.first = np.cumsum(n_links) - n_links
        return self.place[np.searchsorted(self.keys, keys)]


def with_spaces(block: TextBlock) -> TextBlock:
    """The block with a space before every text that is not empty."""
    filled = np.diff(block.offsets) > 0
    data = np.insert(block.data, block.offsets[:-1][filled], 32)
    return TextBlock(block.rows, data, block.offsets + np.concatenate([[0], np.cumsum(filled)]))


def _pairs(links: np.ndarray, n: np.ndarray) -> pa.Array:
    """One list of id pairs with their counts."""
    rows = pa.StructArray.from_arrays([(links >> 32).astype(np.int32), (links & 0xFFFFFFFF).astype(np.int32), n], ["a", "b", "n"])
    return pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), rows)


_tables: dict[str, PieceTable] = {}


def _aligner(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "table" not in _tables:
            _tables["table"] = PieceTable(Vocabularies(*shared.value))
        table = _tables["table"]
        same = np.zeros(len(table.vocabularies.a_bytes), np.int64)
        number = (TaskContext.get().partitionId() << 32) - 1
        for plain in text_blocks(batches, max_bytes=BLOCK_BYTES):
            number += 1
            block = with_spaces(plain)
            starts = piece_starts(block.data, block.offsets)
            starts = starts[~table.vocabularies.crossed[block.data[starts]] | np.isin(starts, block.offsets)]
            ends = np.append(starts[1:], len(block.data))[:len(starts)]
            codes, keys = pd.factorize(span_hashes(byte_codes(block.data), starts, ends))
            example = np.zeros(len(keys), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = block.data.tobytes()
            at = table.find(keys, lambda i: raw[starts[example[i]]:ends[example[i]]])
            known, bounds = table.known, np.searchsorted(starts, block.offsets)
            n = np.diff(bounds)
            doc = np.repeat(np.arange(len(block)), n)
            lost = np.bincount(doc[~known.usable[at][codes]], minlength=len(block)) > 0
            text = [known.text[i] for i in at.tolist()]
            docs = np.zeros((len(block), len(_FIGURES)), np.int64)
            figures = known.figures[at][codes]
            for c in range(len(_FIGURES)):
                docs[:, c] = _sums(figures[:, c], n)
            docs[lost] = 0
            digests = []
            for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                digest = hashlib.sha256()
                for s in range(a, b, 1 << 16):
                    part = b";".join([text[i] for i in codes[s:min(s + (1 << 16), b)].tolist()])
                    digest.update(b";" * (s > a) + part)
                digests.append(digest.hexdigest() if docs[k, 0] else "")
            kept = codes[~lost[doc]]
            times = np.bincount(kept, minlength=len(keys))
            n_links = known.figures[at, 3].astype(np.int64) * (times > 0)
            distinct, where = np.unique(known.links[spread(table.first[at], n_links)], return_inverse=True)
            count = np.bincount(where, np.repeat(times, n_links), len(distinct)).astype(np.int64)
            fast = distinct < 0
            np.add.at(same, ~distinct[fast] >> 32, count[fast])
            out = pa.table({"doc_id": plain.rows.column("doc_id"), **{f: docs[:, c] for c, f in enumerate(_FIGURES)},
                            "groups_sha256": digests, "pieces": np.where(lost, 0, n)})
            yield pa.record_batch({
                "block": [number], "docs": [_to_bytes(out)], "pieces": [packed(kept)], "n_links": [packed(n_links)],
                "links": [packed(where)], "fast": [(~distinct[fast]).tobytes()],
                "pairs": _pairs(distinct[~fast], count[~fast]), "same": _pairs(distinct[:0], count[:0])})
        ids = np.flatnonzero(same)
        nothing = pa.nulls(1, pa.binary())
        yield pa.record_batch({
            "block": pa.nulls(1, pa.int64()), **dict.fromkeys(("docs", "pieces", "n_links", "links", "fast"), nothing),
            "pairs": _pairs(ids[:0], ids[:0]),
            "same": _pairs(ids << 32 | table.vocabularies.same[ids], same[ids])})

    return run


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes each as the largest needs, after a byte that says how many."""
    width = np.min_scalar_type(int(numbers.max(initial=0))).itemsize
    return bytes([width]) + numbers.astype(f"u{width}").tobytes()


def unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    width = np.frombuffer(data, np.uint8, 1)[0]
    return np.frombuffer(data, f"u{width}", offset=1)


def _to_bytes(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _finisher(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                value = {c: batch.column(c)[row] for c in batch.schema.names}
                told, fast = value["told"].values, np.frombuffer(value["fast"].as_buffer(), np.int64)
                total, b = [same[fast >> 32]], [fast & 0xFFFFFFFF]
                if told is not None:    # in the order in which the block numbered its pairs
                    ids = [told.field(c).to_numpy().astype(np.int64) for c in ("a", "b")]
                    order = np.lexsort(ids[::-1])
                    total.append(told.field("n").to_numpy()[order])
                    b.append(ids[1][order])
                total, b = np.concatenate(total), np.concatenate(b)
                links, n_links, pieces = (unpacked(value[c].as_buffer()) for c in ("links", "n_links", "pieces"))
                top = total == best[b]
                docs = pa.ipc.open_stream(value["docs"].as_buffer()).read_all()
                n_pieces = docs["pieces"].to_numpy()

                def by_doc(x):
                    return _sums(_sums(x, n_links)[pieces], n_pieces).astype(np.int64)

                out = docs.drop_columns("pieces").append_column("n_best", pa.array(by_doc(top[links])))
                yield from out.append_column("count_sum", pa.array(by_doc(total[links]))).combine_chunks().to_batches()

    return run


def token_alignment(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", other: str = "piece_bpe_32k.model",
                    tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: how its tokens under a byte-level tokenizer (A) and a SentencePiece one (B) line up.

    ``docs`` needs doc_id and text; other columns are ignored.  Both tokenizers
    see the text with a space before it, and special tokens are plain text.  A
    group ends where tokens of both end; a link is a pair of tokens whose bytes
    overlap.  n_a, n_b, n_groups and n_links count a document's tokens, groups and
    links; count_sum adds up how often each link's pair of ids is linked in all
    documents, and n_best counts the links whose pair is the most frequent one of
    its B id.  groups_sha256 is the digest of all groups' ids.  A text that is null
    or empty, or that a tokenizer does not give back byte by byte, has no tokens:
    zeros and an empty digest.  Repeated rows count each, and an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, other), "rb") as f:
        shared = spark.sparkContext.broadcast((read_tokenizer(folder, tokenizer), f.read()))
    plain = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    blocks = write_scratch(plain.mapInArrow(frugal(_aligner(shared)), _BLOCKS), spark, "aligned-blocks")

    met = blocks.filter("block is not null").select("block", F.inline("pairs"))
    fast = blocks.filter("block is null").select(F.inline("same")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    counts = (met.select("a", "b", "n", F.lit(False).alias("exact"))
              .unionByName(fast.withColumn("exact", F.lit(True)))
              .groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("exact").alias("exact")))
    counts = write_scratch(counts, spark, "pair-counts")
    # Both have at most one row per id of a vocabulary.
    vectors = []
    for rows in (counts.filter("exact").select("a", "n"), counts.groupBy("b").agg(F.max("n").alias("n"))):
        ids, n = (c.to_numpy().astype(np.int64) for c in rows.toArrow().columns)
        vector = np.zeros(1 << 17 if not len(ids) else int(ids.max()) + 1, np.int64)
        vector[ids] = n
        vectors.append(vector)
    told = (met.select("block", "a", "b").join(counts.drop("exact"), ["a", "b"])
            .groupBy("block").agg(F.collect_list(F.struct("a", "b", "n")).alias("told")))
    kept = blocks.filter("block is not null").drop("pairs", "same").join(told, "block", "left")
    return kept.mapInArrow(_finisher(spark.sparkContext.broadcast(tuple(vectors))),
                           "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                           "groups_sha256 string, n_best bigint, count_sum bigint")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of two tokenizers over all documents."""
    return token_alignment(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
