"""Numeric cores of the learned operators and the section counts against plain enumeration."""

import os
from itertools import combinations, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlens.llm import toxicity
from basketlens.llm.language import word_probabilities
from basketlens.llm.token_counts import section_token_counts


def test_word_probabilities_equal_sum_over_all_label_paths():
    rng = np.random.default_rng(0)
    sizes, labels = [1, 4, 0, 3, 5], 3
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    scores, transitions = rng.normal(size=(bounds[-1], labels)), rng.normal(size=(labels, labels))
    found = word_probabilities(scores, bounds, transitions)
    for a, b in zip(bounds, bounds[1:]):
        wanted = np.zeros((b - a, labels))
        for path in product(range(labels), repeat=b - a):
            weight = np.exp(sum(scores[a + i, x] for i, x in enumerate(path)) + sum(transitions[x, y] for x, y in zip(path, path[1:])))
            for i, x in enumerate(path):
                wanted[i, x] += weight
        if b > a:
            assert np.allclose(found[a:b], wanted / wanted.sum(axis=1, keepdims=True))


def kernel(a, b):
    """Sum over all pairs of equal letter triples of the decay to the power of both spans."""
    def triples(word):
        return [("".join(word[i] for i in at), at[2] - at[0] + 1) for at in combinations(range(len(word)), 3)]
    return sum(toxicity.DECAY ** (m + n) for x, m in triples(a) for y, n in triples(b) if x == y)


def test_string_kernel_equals_all_subsequences():
    words = ["block", "bxlock", "head", "banana", "aaaa", "lock"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    stretches = toxicity.letter_stretches(data, ends - [len(w) for w in words], ends)
    found = toxicity.triple_sums(stretches, toxicity.triple_table(stretches))
    wanted = [[kernel(a, b) / np.sqrt(kernel(a, a) * kernel(b, b)) for b in words] for a in words]
    assert np.allclose(found, wanted, atol=1e-5)


@pytest.mark.parametrize("text", ["one\n\ntwo  three\nfour", "\nnaïve\r\ncafé  \n", "x", "", None])
def test_section_counts_equal_single_encoding(spark, text):
    docs = spark.createDataFrame([(7, text)], "doc_id long, text string")
    rows = section_token_counts(docs).orderBy("section").collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    spans = encoder.encode(text or "", add_special_tokens=False).offsets
    at, wanted = 0, []
    for line in (text or "").splitlines(keepends=True) if "\r" not in (text or "") else [x + "\n" for x in text.split("\n")[:-1]]:
        inside = [(s, e) for s, e in spans if at <= s < at + len(line)]
        wanted.append((at, at + len(line), len(inside), sum(e > at + len(line) for _, e in inside)))
        at += len(line)
    assert [(r.start, r.end, r.n_tokens, r.n_crossing) for r in rows] == (wanted or [(0, 0, 0, 0)])
