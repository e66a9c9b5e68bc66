import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.alignment import Vocabularies, align, document_alignment, token_alignment


def character_bytes():
    """GPT-style byte table by its published rule: printable bytes first, then the others from U+0100 on."""
    table, extra = {}, 0
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255:
            table[chr(b)] = b
        else:
            table[chr(256 + extra)], extra = b, extra + 1
    return table


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    table = character_bytes()

    def tokens(text):
        ours = [(i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        theirs = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                  for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
        return ours, theirs

    return tokens


def spans(tokens):
    at, out = 0, []
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def brute_force(texts, tokens):
    """Whole texts, every pair of tokens compared."""
    docs, pairs = [], Counter()
    for doc_id, text in texts:
        ours, theirs = tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(r for _, r in t) != whole for t in (ours, theirs)):
            docs.append((doc_id, 0, 0, 0, [], ""))
            continue
        a, b = spans(ours), spans(theirs)
        links = [(i, j) for i, s, e in a for j, x, y in b if s < y and x < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(i) for i, s, e in a if lo < e <= hi) + "|" + ",".join(str(i) for i, s, e in b if lo < e <= hi)
                  for lo, hi in zip([0, *ends], ends)]
        pairs.update(links)
        docs.append((doc_id, len(a), len(b), len(ends), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    top = defaultdict(int)
    for (_, j), n in pairs.items():
        top[j] = max(top[j], n)
    return sorted((d, a, b, g, len(links), digest, sum(pairs[x] == top[x[1]] for x in links), sum(pairs[x] for x in links))
                  for d, a, b, g, links, digest in docs)


# Texts made up for this test: signs, line ends, blanks, other scripts and the tokenizers' own special strings.
TEXTS = ["a", " ", "  two  blanks ", "word. Next,(x) it's 3.5² m²! \n\nLine\n two\r\nthree\t\tfour", "naïve café — “quoted” ﬁn",
         "世界 hello　世界 x", "a▁b", "<s> </s> <0x41> <|endoftext|> <unk>", "\x00 \x01a", "aaaaaaa aaaa aa", "é    x   y",
         "🙂🙃 ok🙂", "x" * 300, ";\r .\r\n };\r\n", "Ünï. Über, ß; Øre: é!", "don't DON'T 'sword 1,000.00 a.b.c", "ā. Ω, Я! ж?", ""]


def test_equals_brute_force(spark, encoders):
    texts = [(i, t) for i, t in enumerate([*TEXTS, None, *TEXTS[:4], " ".join(TEXTS)])]
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, pairs string, block int").repartition(4)
    found = token_alignment(docs).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert sorted(map(tuple, found.collect())) == brute_force(texts, encoders)


def test_no_documents(spark, no_docs):
    assert token_alignment(no_docs).count() == 0


def test_prose_of_sample(spark, sf001, encoders, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter(F.length("text") < 1500)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_alignment(spark, str(tmp_path))
    rows = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()
    assert sorted(map(tuple, rows)) == brute_force([(r.doc_id, r.text) for r in docs.collect()], encoders)


def test_equal_bytes_are_known_beforehand():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json")) as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        both = Vocabularies(a.read(), b.read())
    known = np.flatnonzero(both.same >= 0)
    assert len(known) > 10_000 and all(both.a_bytes[i] == both.b_bytes[both.same[i]] for i in known)
    assert [chr(b) for b in np.flatnonzero(both.crossed)] == ["\r"]
    done = align(both, [b" the", b" ofblethti"])
    assert done.text[0] == b"262|272" and done.links[0] == ~(262 << 32 | 272)
