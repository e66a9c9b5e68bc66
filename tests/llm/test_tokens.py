import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm.blocks import text_blocks
from basketlens.llm.packing import binary_pieces, pack_documents
from basketlens.llm.token_counts import section_token_counts
from basketlens.llm.token_store import EliasFano, read_token_store, write_token_store
from basketlens.llm.tokens import TokenTable, read_tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_spans_equal_those_of_whole_texts(name):
    table = TokenTable(read_tokenizer(None, name), spans=True)
    signs = [*"ab1,.' \n\t!é×÷ñ\xa0 世🙂́ΣA$<|> ", "  ", "'s", "\n\n", "<|endoftext|>", "ſ", "\x85", "\x1c"]
    rng = random.Random(1)
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    done = 0
    for block in text_blocks([pa.record_batch({"text": pa.array(texts)})], max_bytes=5000):
        ids, bounds, spans = table.encode(block)
        base = 0
        for i in range(len(block)):
            text = texts[done + i]
            whole = table.tokenizer.encode(text, add_special_tokens=False)
            assert ids[bounds[i]:bounds[i + 1]].tolist() == whole.ids
            if text.isascii():
                assert (spans[bounds[i]:bounds[i + 1]] - base).tolist() == [list(s) for s in whole.offsets]
            base += len(text)
        done += len(block)


def test_binary_pieces_cover_each_document():
    lengths = np.array([1, 7, 8, 20])
    doc, start, length = binary_pieces(lengths, 8)
    assert list(zip(doc.tolist(), start.tolist(), length.tolist())) == [
        (0, 0, 1), (1, 0, 4), (1, 4, 2), (1, 6, 1), (2, 0, 8), (3, 0, 8), (3, 8, 8), (3, 16, 4)]


def test_packed_ids_join_to_the_documents(odd_docs, no_docs):
    table = TokenTable(read_tokenizer(None, "byte_bpe_50k.json"))
    rows = pack_documents(odd_docs).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc in odd_docs.filter("doc_id <> 3").collect():
        ids = table.tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc.doc_id)
        assert b"".join(p for _, p in pieces) == np.array(ids, "<u4").tobytes()
    assert pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5, 5, 1000], list(range(0, 90_000, 7)), [10 ** 12]])
def test_elias_fano_selects_every_value(values):
    packed = EliasFano.encode(np.array(values, np.int64))
    assert packed.select(np.arange(len(values))).tolist() == values
    if len(values) > 1000:
        assert len(packed.low) + len(packed.high) + len(packed.ones) < len(values)  # a byte each, not eight


def test_token_store_round_trip(spark, odd_docs, no_docs, tmp_path):
    write_token_store(odd_docs, str(tmp_path / "store"))
    rows = read_token_store(spark, str(tmp_path / "store")).orderBy("start").collect()
    docs = sorted(odd_docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id, d.text or ""))
    tokenizer = TokenTable(read_tokenizer(None, "word_bpe_49k.json")).tokenizer
    start = 0
    for doc, row in zip(docs, rows, strict=True):
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (doc.doc_id, start, zlib.crc32(ids))
        start += len(ids) // 4
    write_token_store(no_docs, str(tmp_path / "empty"))
    assert read_token_store(spark, str(tmp_path / "empty")).count() == 0


def test_section_counts_add_up(odd_docs, no_docs):
    rows = section_token_counts(odd_docs).collect()
    breaks = [r for r in rows if r.doc_id == 7]
    assert [(r.section, r.start, r.end) for r in sorted(breaks, key=lambda r: r.section)] == [(0, 0, 8), (1, 8, 15)]
    totals = {}
    for r in rows:
        totals.setdefault((r.doc_id, r.doc_tokens), []).append(r.n_tokens)
    assert all(sum(n) == total * (2 if doc == 3 else 1) for (doc, total), n in totals.items())
    assert section_token_counts(no_docs).count() == 0
