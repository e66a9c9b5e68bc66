import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm.decontaminate import benchmark_overlap
from basketlens.llm.fingerprint import edited_fingerprints
from basketlens.llm.repeats import COMMON_BYTES, remove_repeats
from basketlens.llm.similar import meetings, similar_documents
from basketlens.llm.suffixes import suffix_array

WORDS = [f"w{i}" for i in range(300)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def copies(spark):
    """Groups of edited copies of random texts."""
    rng, rows = random.Random(4), []
    for _ in range(8):
        base = [rng.choice(WORDS) for _ in range(rng.randint(3, 120))]
        for _ in range(25):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                text[rng.randrange(len(text))] = rng.choice(WORDS)
            rows.append((len(rows) * 3, " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5).cache()


def shingles(text, size):
    words = lower(text).split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


@pytest.fixture(scope="module")
def templates(spark):
    """Pages of two templates, each with some words of its own, so that many pairs are just above or below the threshold."""
    rng, rows = random.Random(5), []
    for size in (12, 60):
        base = [rng.choice(WORDS) for _ in range(size)]
        for i in range(120):
            own = [f"own{size}-{i}-{k}" for k in range(rng.randint(0, size // 6))]
            rows.append((len(rows), " ".join(base + own)))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5).cache()


def test_pages_of_a_template_form_no_pairs(spark):
    # Ten shingles each; the second in order is the first of nine that all share.
    placed = spark.range(300).selectExpr("7L token", "id _row", "1 place", "10L n", "id component", "0L p", "0L q", "0L main")
    assert meetings(placed, 85).count() == 0
    assert meetings(placed.withColumn("place", F.lit(0)), 85).filter("a < b").count() > 0


@pytest.mark.parametrize("name", ["copies", "templates"])
def test_components_equal_brute_force(request, name):
    copies = request.getfixturevalue(name)
    sets = {r.doc_id: shingles(r.text, 4) for r in copies.collect()}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(copies, 4, 85).collect()}
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}


def test_similar_documents_odd_rows(odd_docs, no_docs):
    rows = similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (9, 10)} == {9}
    assert sorted(r.is_first for r in rows if r.doc_id == 3) == [False, True]
    assert all(r.n_shingles == 0 and r.component_id == r.doc_id for r in rows if r.doc_id in (0, 1, 2))
    assert similar_documents(no_docs).count() == 0


def test_searching_passages_takes_little_memory():
    text = np.random.default_rng(1).integers(97, 101, 1 << 20).astype(np.uint8)
    tracemalloc.start()
    suffix_array(text, 100)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 30 * len(text)


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 120)).astype(np.uint8)
        assert suffix_array(text, 128).tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])


@pytest.mark.parametrize("common_bytes", [COMMON_BYTES, 2000, 0])
def test_repeats_equal_brute_force(spark, common_bytes):
    rng = random.Random(3)
    parts = ["ab", "a" * 30, "xyz ", "é", "1", "\0", "the quick brown fox "]
    base = ["".join(rng.choice(parts) for _ in range(rng.randint(5, 60))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(base)[rng.randint(0, 40):][:rng.randint(20, 400)] + rng.choice(["", "Q"])
                        for _ in range(rng.randint(0, 5)))) for i in range(200)]
    rows += [(1000, None), (1001, "a" * 5000), (1002, "a" * 300), (1003, "line of text, again and again. " * 7)]
    phrase = "a phrase of less than a hundred bytes that very many texts share, each in words of its own; "
    rows += [(2000 + i, f"{rng.random()} {phrase}{'and so on ' * (i % 3)}{rng.random()}" + "." * 20) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in remove_repeats(docs, common_bytes).collect()}
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        row = found[doc_id]
        assert bytes(row.kept) == bytes(c for c, g in zip(data, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), (b"\0" + gone).count(b"\0\1"))


def test_repeats_odd_rows(odd_docs, no_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert [r.n_removed for r in rows if r.doc_id == 10] == [800]
    assert remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("max_index_words", [10 ** 6, 60])
def test_contamination_equals_brute_force(spark, copies, max_index_words):
    docs = copies.collect()
    items = [(str(i), " ".join(docs[i * 7].text.split()[5:45]).upper()) for i in range(12)]
    items += [("short", "w1 w2"), ("none", None), (None, "w3 w4"), ("short", "w1 w2")]
    found = benchmark_overlap(copies, spark.createDataFrame(items, "item_id string, text string"), max_index_words=max_index_words)
    found = {r.doc_id: r for r in found.collect()}
    for doc in docs:
        words, names = doc.text.split(), set()
        hit = [False] * len(words)
        for name, text in items:
            item = lower(text).split()
            n = min(13, len(item))
            for window in {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else ():
                for p in range(len(words) - n + 1):
                    if tuple(words[p:p + n]) == window:
                        hit[p:p + n] = [True] * n
                        names |= {name} - {None}
        row = found[doc.doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), sum(hit), sorted(names))
        assert row.contaminated == (sum(hit) > 0 and 20 * sum(hit) >= len(words))


def test_contamination_odd_rows(spark, odd_docs, no_docs):
    empty = spark.createDataFrame([], "item_id string, text string")
    assert not any(r.contaminated for r in benchmark_overlap(odd_docs, empty).collect())
    assert benchmark_overlap(no_docs, empty).count() == 0


def test_fingerprints_estimate_similarity(copies):
    docs = sorted(copies.collect(), key=lambda r: -r.doc_id)
    found = {r.doc_id: r for r in edited_fingerprints(copies).collect()}
    errors = []
    for doc, following in zip(docs, docs[1:] + docs[:1]):
        row, half = found[doc.doc_id], len(doc.text) // 2
        edited = doc.text[:len(doc.text) - half] + following.text[:half]
        assert (row.n_chars, row.edited_sha256) == (len(doc.text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, row.near_edited), (following.text, row.near_next)):
            a, b = shingles(doc.text, 5), shingles(other, 5)
            errors.append(abs(near - len(a & b) / len(a | b)))
        assert (row.fingerprint == found[following.doc_id].fingerprint) == (row.near_next == 1)
    assert np.mean(errors) < 0.04


def test_fingerprints_odd_rows(odd_docs, no_docs):
    rows = edited_fingerprints(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert len({r.fingerprint for r in rows if r.doc_id in (9, 10)}) == 1
    assert edited_fingerprints(no_docs).count() == 0
