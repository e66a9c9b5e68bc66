"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are alike if they share many subsequences of three letters; each
counts the less, the wider it is spread.  An insult with letters put in or
left out therefore stays close to the plain one.  The kernel is approximated
by its values at a fixed set of landmark words (Nyström's method), in which a
linear machine is trained.

Labels belong to whole texts, so training decides which words of a toxic text
are the toxic ones: those far more frequent in toxic texts than chance allows,
and from each text the word with the highest value.  The machine is fitted to
these against all words of clean texts, and the choice is made again.  A
text's score is that of its highest word, as a probability.

Because the machine is linear in the landmarks, it collapses into one table
of weights by letter triple, with which a word is scored without visiting any
landmark.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from basketlens.config import ship_code
from basketlens.llm.blocks import TextBlock, owners, text_blocks, words
from basketlens.llm.language import distinct_words, is_held_out
from basketlens.llm.samples import labelled_sample

DECAY = 0.6          # weight of one letter of spread
SLOPE = 5.0          # turns machine values, of which 0 is the boundary, into probabilities
LONGEST = 16         # longer words are read in overlapping stretches of this many letters

# Words are runs without white space; 1-26 stand for the letters a-z, 27-31 for others, 0 is no letter.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[*range(9, 14), 32]] = False
LETTER = np.zeros(256, np.int32)
LETTER[97:123] = np.arange(1, 27)
LETTER[65:91] = np.arange(1, 27)
LETTER[128:192] = 27 + np.arange(64) % 5   # the last byte of a non-ASCII letter


@dataclass
class Stretches:
    """Letters of words as rows of a matrix; a long word has several rows."""

    letters: np.ndarray
    size: np.ndarray
    word: np.ndarray


def letter_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Stretches:
    """The letters of each word, without the signs between them."""
    size = ends - starts
    first = np.cumsum(size) - size
    signs = LETTER[data[np.repeat(starts - first, size) + np.arange(size.sum())]]
    kept = np.flatnonzero(signs)
    begin = np.searchsorted(kept, first)
    count = np.append(begin[1:], len(kept)) - begin
    step = LONGEST // 2
    rows = 1 + np.maximum(0, -(-(count - LONGEST) // step))
    word = np.repeat(np.arange(len(starts)), rows)
    shift = (np.arange(len(word)) - np.repeat(np.cumsum(rows) - rows, rows)) * step
    at = (begin[word] + shift)[:, None] + np.arange(LONGEST)
    length = np.minimum(count[word] - shift, LONGEST)
    padded = np.append(signs[kept], np.zeros(LONGEST, np.int32))
    letters = padded[np.minimum(at, len(padded) - 1)] * (np.arange(LONGEST) < length[:, None])
    return Stretches(letters, length, word)


def triple_sums(s: Stretches, weights: np.ndarray) -> np.ndarray:
    """Kernel-weighted sum of ``weights`` (32768 rows) over each stretch's letter triples, scaled to unit length."""
    out = np.zeros((len(s.size), *weights.shape[1:]), np.float32)
    for n in range(3, LONGEST + 1):
        rows = np.flatnonzero(s.size == n)
        if not len(rows):
            continue
        triples = np.array(list(combinations(range(n), 3)))
        spread = (DECAY ** (triples[:, 2] - triples[:, 0] + 1)).astype(np.float32)
        chunk = max(1, 2_000_000 // (len(triples) * max(1, weights[0].size)))
        for a in range(0, len(rows), chunk):
            x = s.letters[rows[a:a + chunk]]
            code = (x[:, triples[:, 0]] << 10) | (x[:, triples[:, 1]] << 5) | x[:, triples[:, 2]]
            out[rows[a:a + chunk]] = np.einsum("rt...,t->r...", weights[code], spread)
        norm = np.sqrt(self_kernel(s.letters[rows, :n]))
        out[rows] /= norm.reshape(-1, *[1] * (out.ndim - 1))
    return out


def self_kernel(x: np.ndarray) -> np.ndarray:
    """Kernel of each word with itself, by dynamic programming over prefixes."""
    n = x.shape[1]
    same = [[x[:, i] == x[:, j] for j in range(n)] for i in range(n)]
    part = [[np.ones(len(x), np.float32)] * (n + 1) for _ in range(n + 1)]
    for _ in range(2):
        grown = [[np.zeros(len(x), np.float32)] * (n + 1) for _ in range(n + 1)]
        for i in range(n):
            row = np.zeros(len(x), np.float32)
            for j in range(n):
                row = DECAY * row + DECAY * DECAY * part[i][j] * same[i][j]
                grown[i + 1][j + 1] = DECAY * grown[i][j + 1] + row
        part = grown
    return sum(DECAY * DECAY * part[i][j] * same[i][j] for i in range(n) for j in range(n))


def triple_table(s: Stretches) -> np.ndarray:
    """Unit-length triple weights of each stretch: 32768 x stretches."""
    table = np.zeros((1 << 15, len(s.size)), np.float32)
    for r, (x, n) in enumerate(zip(s.letters, s.size)):
        for i, j, k in combinations(range(n), 3):
            table[(x[i] << 10) | (x[j] << 5) | x[k], r] += DECAY ** (k - i + 1)
    return table / np.maximum(np.linalg.norm(table, axis=0), 1e-9)


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 12) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last column of x is the constant."""
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        active = y * (x @ w) < 1
        new = np.linalg.solve(ridge + cost * x[active].T @ x[active], cost * x[active].T @ y[active])
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def word_values(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        s = letter_stretches(data, starts, ends)
        out = np.full(len(starts), -np.inf)
        np.maximum.at(out, s.word, triple_sums(s, self.weights) + self.bias)
        return out

    def scores(self, block: TextBlock) -> np.ndarray:
        """Probability of each text; one without words scores as a word without triples."""
        found = words(block, WORD_BYTES)
        value = np.full(len(block), self.bias)
        if len(found.hashes):
            codes, starts, ends = distinct_words(block, found)
            filled = found.counts() > 0
            value[filled] = np.maximum.reduceat(self.word_values(block.data, starts, ends)[codes], found.bounds[:-1][filled])
        return 1 / (1 + np.exp(-np.clip(SLOPE * value, -30, 30)))


def train(texts: list[str], toxic: list[bool], landmarks: int = 160, rounds: int = 4, seed: int = 5) -> ToxicityModel:
    """Learn from labelled texts; without both labels every text scores 0."""
    toxic = np.array(toxic, bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(1 << 15, np.float32), -10.0)
    block = next(text_blocks([pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes=1 << 40))
    found = words(block, WORD_BYTES)
    codes, starts, ends = distinct_words(block, found)
    pairs = np.unique(np.stack([owners(found.bounds), codes], axis=1), axis=0)
    bad = toxic[pairs[:, 0]]
    in_toxic, in_clean = (np.bincount(pairs[m, 1], minlength=len(starts)) for m in (bad, ~bad))
    excess = np.log((in_toxic + 0.5) / toxic.sum()) - np.log((in_clean + 0.5) / (~toxic).sum())

    # Chernoff's bound on how likely a word with no meaning would be found in toxic texts as often as this one.
    seen, share = in_toxic + in_clean, toxic.mean()
    rate = np.clip(in_toxic / seen, 1e-9, 1 - 1e-9)
    surprise = seen * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    marked = np.flatnonzero((rate > share) & (surprise > np.log(len(seen) / 0.01)))

    s = letter_stretches(block.data, starts, ends)
    usable = np.flatnonzero((s.size >= 3) & (np.bincount(s.word)[s.word] == 1))
    usable = usable[np.argsort(-excess[s.word[usable]], kind="stable")]
    marks = usable[:landmarks * 3 // 4]
    others = np.random.default_rng(seed).permutation(usable[len(marks):])[:landmarks - len(marks)]
    marks = np.concatenate([marks, others])
    table = triple_table(Stretches(s.letters[marks], s.size[marks], marks))
    values, vectors = np.linalg.eigh(table.T @ table)
    good = values > 1e-4
    whiten = vectors[:, good] / np.sqrt(values[good])
    points = triple_sums(s, (table @ whiten).astype(np.float32))
    points = np.hstack([points, np.ones((len(points), 1), np.float32)])

    row = np.searchsorted(s.word, np.arange(len(starts)))   # a long word is learned by its first stretch
    clean = row[np.setdiff1d(np.flatnonzero(in_clean), marked)]
    pairs = pairs[bad]
    begin = np.flatnonzero(np.append(True, np.diff(pairs[:, 0]) > 0))
    value = excess
    for _ in range(rounds):
        rank = np.lexsort((-value[pairs[:, 1]], pairs[:, 0]))
        chosen = row[np.concatenate([marked, pairs[rank[begin], 1]])]
        x = np.concatenate([points[chosen], points[clean]]).astype(np.float64)
        y = np.concatenate([np.ones(len(chosen)), -np.ones(len(clean))])
        w = fit_machine(x, y)
        value = (points @ w)[row]
    return ToxicityModel((table @ (whiten @ w[:-1])).astype(np.float32), float(w[-1]))


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int, usual_chars: int) -> list[tuple[str, bool]]:
    """Up to ``per_class`` labelled texts of each class in hash order, long texts last."""
    known = labels.filter("toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("bad"))
    lengths = docs.filter("text is not null").select("doc_id", (F.char_length("text") > usual_chars).alias("long"))
    chosen = labelled_sample(lengths.join(known, "doc_id"), "bad", per_class)
    rows = docs.filter("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "bad")
    return [(r["text"], r["bad"]) for r in rows.orderBy("doc_id", "text").collect()]


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   per_class: int = 600, usual_chars: int = 4000) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on).

    ``labelled`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1) give at
    most ``per_class`` texts of each class to learn from.  ``docs`` needs text
    and keeps all its columns.  Null texts count as empty and are scored too.
    """
    spark = docs.sparkSession
    ship_code(spark)
    sample = training_sample(labelled.select("doc_id", "text"), labels.select("doc_id", "toxic"), per_class, usual_chars)
    shared = spark.sparkContext.broadcast(train([t for t, _ in sample], [b for _, b in sample]))
    docs = docs.drop("score")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(shared.value.scores(block))],
                                             names=[*block.rows.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())])).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from training."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    held = F.coalesce(is_held_out(F.col("doc_id"), 3, 1), F.lit(False))
    found = score_toxicity(docs, docs.filter(~held), spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
    return found.select("doc_id", held.alias("held_out"), "score", "predicted")
