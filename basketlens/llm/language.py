"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a language: its affixes, character n-grams and the
word itself vote for one, and learned transitions make neighbouring words
agree unless the evidence is strong.  The forward-backward algorithm gives
each word's language probabilities, so a text that switches language is seen
as what it is; the text's language is the one with the largest share.

The model is trained on a bounded sample of labelled texts.  Their words are
dealt into sequences that switch language every few words, from which the
transitions are learned.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.blocks import LOWER, TextBlock, Words, frugal, prepare_workers, text_blocks, words
from basketlens.llm.samples import labelled_sample

FEATURES = 1 << 17
SEQUENCE = 64                 # words of a training sequence

# ASCII letters and all bytes of non-ASCII characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageModel:
    labels: list[str]
    votes: np.ndarray         # FEATURES x languages
    transitions: np.ndarray   # log weight of going from one language to another


def distinct_words(block: TextBlock, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each word among the distinct ones, and where these lie in the block."""
    codes, _ = pd.factorize(found.hashes)
    first = np.zeros(codes.max(initial=-1) + 1, np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, found.starts[first], found.ends[first]


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words one after another, and each word's first.

    A word is read between two edge marks; its runs of two, three and four
    signs are n-grams and, where they hold a mark, prefixes and suffixes.  The
    hash of all its signs stands for the word in the lexicon.
    """
    size = ends - starts + 2
    bounds = np.concatenate([[0], np.cumsum(size)])
    inner = np.repeat(starts - bounds[:-1] - 1, size) + np.arange(bounds[-1])
    signs = LOWER[data[np.clip(inner, 0, len(data) - 1)]].astype(np.uint64)
    signs[bounds[:-1]], signs[bounds[1:] - 1] = 1, 2
    out = np.empty((len(signs), 4), np.int32)
    run, last = signs.copy(), np.repeat(bounds[1:], size)
    for k in range(1, 4):
        at = np.arange(len(signs)) + k
        run = run * np.uint64(1_000_003) + signs[np.minimum(at, len(signs) - 1)] * (at < last)
        out[:, k - 1] = (run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 17)
    whole = np.add.reduceat(signs * np.uint64(0x9E3779B97F4A7C15) ** (np.arange(len(signs)) - np.repeat(
        bounds[:-1], size)).astype(np.uint64), bounds[:-1])
    out[:, 3] = np.repeat((whole * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 17), size)
    return out, bounds[:-1]


def word_votes(votes: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean vote of each word's features for every language."""
    size = np.diff(np.append(first, len(features)))
    total = votes[features[:, 0]] + votes[features[:, 1]] + votes[features[:, 2]] + votes[features[:, 3]]
    return np.add.reduceat(total, first) / size[:, None]


def forward_backward(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every word; all texts move one word per step."""
    potential = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    order = np.argsort(-np.diff(bounds), kind="stable")
    length = np.diff(bounds)[order]
    first, last = bounds[:-1][order], bounds[1:][order] - 1
    active = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), "right")
    forward, backward = np.empty_like(potential), np.empty_like(potential)
    state = after = None
    for t, k in enumerate(active.tolist()):
        at, end = first[:k] + t, last[:k] - t
        state = potential[at] if state is None else (state[:k] @ move) * potential[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
        after = np.ones_like(state) if after is None else (after[:k] * potential[end + 1]) @ move.T
        after /= after.sum(axis=1, keepdims=True)
        backward[end] = after
    return forward, backward


def word_probabilities(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for every word, given its whole text."""
    forward, backward = forward_backward(scores, bounds, transitions)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 25, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit votes and transitions by gradient ascent on the log-likelihood of code-switched sequences."""
    names = sorted(set(labels))
    number = {name: i for i, name in enumerate(names)}
    votes, transitions = np.zeros((FEATURES, len(names))), np.zeros((len(names), len(names)))
    block = next(text_blocks([pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes=1 << 40), None)
    found = words(block, WORD_BYTES) if block else None
    if found is None or len(found.hashes) < SEQUENCE:
        return LanguageModel(names, votes, transitions)
    codes, starts, ends = distinct_words(block, found)
    features, first = word_features(block.data, starts, ends)
    size = np.diff(np.append(first, len(features)))
    label = np.repeat([number[x] for x in labels], found.counts())

    # Runs of eight words of one text, shuffled and laid end to end.
    runs = np.concatenate([np.arange(a, b - 7, 8) for a, b in zip(found.bounds[:-1], found.bounds[1:])] or [[]]).astype(int)
    runs = np.random.default_rng(seed).permutation(runs if len(runs) else np.arange(0, len(codes) - 7, 8))
    runs = np.resize(runs, max(1, min(len(runs), 25_000) * 8 // SEQUENCE) * SEQUENCE // 8)
    at = (runs[:, None] + np.arange(8)).ravel()
    bounds = np.arange(0, len(at) + 1, SEQUENCE)
    truth = np.zeros((len(at), len(names)))
    truth[np.arange(len(at)), label[at]] = 1
    inside = np.flatnonzero(np.arange(len(at)) % SEQUENCE)
    steps_taken = truth[inside - 1].T @ truth[inside]
    weight = np.bincount(codes[at], minlength=len(starts)) / size
    flat = features.ravel()
    squared, squared_moves = np.full_like(votes, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(steps):
        scores = word_votes(votes, features, first)[codes[at]]
        forward, backward = forward_backward(scores, bounds, transitions)
        both = forward * backward
        error = truth - both / both.sum(axis=1, keepdims=True)
        potential = np.exp(scores - scores.max(axis=1, keepdims=True)) * backward
        joint = forward[inside - 1][:, :, None] * np.exp(transitions) * potential[inside][:, None, :]
        gradient = (steps_taken - (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)) / len(at)
        squared_moves += gradient ** 2
        transitions += rate * gradient / np.sqrt(squared_moves)
        for c in range(len(names)):
            by_word = np.bincount(codes[at], error[:, c], len(starts)) / size
            gradient = np.bincount(flat, np.repeat(np.repeat(by_word, size), 4), FEATURES) / len(at)
            squared[:, c] += gradient ** 2
            votes[:, c] += rate * gradient / np.sqrt(squared[:, c])
    return LanguageModel(names, votes.astype(np.float32), transitions)


def predict(model: LanguageModel, block: TextBlock) -> tuple[list[str], np.ndarray]:
    """Language and its share of the words for each text.

    ``und`` and 0 without a letter; ``und`` and NaN if the model knows no language.
    """
    found = words(block, WORD_BYTES)
    names, score = ["und"] * len(block), np.zeros(len(block))
    if not len(found.hashes):
        return names, score
    letters = np.concatenate([[0], np.cumsum(WORD_BYTES[:128][block.data & 127] & (block.data < 128))])
    lettered = np.diff(letters[block.offsets]) > 0
    for i in np.flatnonzero((found.counts() > 0) & ~lettered).tolist():
        # Signs like a long dash are non-ASCII but no letters.
        text = block.data[block.offsets[i]:block.offsets[i + 1]]
        lettered[i] = any(map(str.isalpha, text.tobytes().decode("utf-8", "replace")))
    if not model.labels:
        score[lettered] = np.nan
        return names, score
    codes, starts, ends = distinct_words(block, found)
    scores = word_votes(model.votes, *word_features(block.data, starts, ends))[codes]
    each = word_probabilities(scores, found.bounds, model.transitions)
    shares = np.cumsum(np.vstack([np.zeros(len(model.labels)), each]), axis=0)
    shares = (shares[found.bounds[1:]] - shares[found.bounds[:-1]]) / np.maximum(found.counts(), 1)[:, None]
    for i in np.flatnonzero(lettered).tolist():
        best = int(shares[i].argmax())
        names[i], score[i] = model.labels[best], min(1.0, max(0.0, shares[i, best]))
    return names, score


def training_sample(docs: DataFrame, per_language: int, usual_chars: int) -> list[tuple[str, str]]:
    """Text and lang of up to ``per_language`` documents of each language, in hash order, long texts last."""
    known = docs.filter("lang is not null and text is not null")
    chosen = labelled_sample(known.select("doc_id", "lang", (F.char_length("text") > usual_chars).alias("long")),
                             "lang", per_language).select("doc_id").distinct()
    rows = known.join(F.broadcast(chosen), "doc_id", "left_semi")
    return [(r["text"], r["lang"]) for r in rows.select("doc_id", "text", "lang").orderBy("doc_id", "text").collect()]


def identify_language(docs: DataFrame, labelled: DataFrame, per_language: int = 150,
                      usual_chars: int = 8000) -> DataFrame:
    """``docs`` with lang_pred and score.

    ``labelled`` needs doc_id, text and lang; of each language at most
    ``per_language`` texts are learned from, those of up to ``usual_chars``
    characters first.  ``docs`` needs text and keeps all its columns.  A text
    that is null or has no letter gets ``und`` and score 0.  If nothing labelled
    is given, a text with letters gets ``und`` and no score (null).
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sample = training_sample(labelled.select("doc_id", "text", "lang"), per_language, usual_chars)
    shared = spark.sparkContext.broadcast(train([t for t, _ in sample], [x for _, x in sample]))
    schema = docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            names, score = predict(shared.value, block)
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(names, pa.string()),
                                              pa.array(score, from_pandas=True)],
                                             names=[*block.rows.schema.names, "lang_pred", "score"])

    return docs.drop("lang_pred", "score").mapInArrow(frugal(label), schema)


def is_held_out(doc_id: Column, parts: int, held: int) -> Column:
    """Whether a document belongs to the part that is kept from training."""
    return F.crc32(doc_id.cast("string")) % parts == held


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    held = F.coalesce(is_held_out(F.col("doc_id"), 4, 2), F.lit(False))
    found = identify_language(docs.select("doc_id", "text"), docs.filter(~held))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
