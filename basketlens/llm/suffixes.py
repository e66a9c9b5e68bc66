"""Suffix arrays by two-stage sorting, for finding strings that occur twice.

A suffix is sorted directly only if it is smaller than the suffix that starts
one byte later.  All others follow from these: the buckets of equal first
bytes are scanned in ascending order, and each suffix found places the one
that starts a byte before it at the next free place of its bucket.
"""

from __future__ import annotations

import numpy as np


def position_type(text: np.ndarray) -> type:
    """The narrowest integers for positions in ``text``, which halve the memory of all but huge texts."""
    return np.int32 if len(text) < (1 << 31) - 256 else np.int64


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """For every position the next eight bytes as one big-endian number, with zeros after the end."""
    padded = np.concatenate([text, np.zeros(128, np.uint8)])
    return np.ndarray(len(text) + 120, ">u8", padded.data, strides=(1,))


def sort_directly(at: np.ndarray, heads: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time, going on only where all before are equal."""
    key = heads[at].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    del order
    group = np.cumsum(np.append(True, key[1:] != key[:-1]), dtype=at.dtype)[:len(at)]
    last = len(heads) - 1
    for d in range(8, depth, 8):
        tied = np.zeros(len(at), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        rows = np.flatnonzero(tied)
        if not len(rows):
            break
        key = heads[np.minimum(at[rows] + d, last)].astype(np.uint64)
        order = np.lexsort((key, group[rows]))
        at[rows], key = at[rows[order]], key[order]
        new = np.zeros(len(at), bool)
        new[1:] = group[1:] != group[:-1]
        new[rows[1:]] |= (key[1:] != key[:-1]) & (np.diff(rows) == 1)
        group = np.cumsum(new, dtype=at.dtype)
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` (bytes), ordered at least by their first ``depth`` bytes."""
    n, kind = len(text), position_type(text)
    if not n:
        return np.zeros(0, kind)
    after = np.append(text[1:].astype(np.int16), -1)
    turns = np.flatnonzero(text != after)
    larger = np.repeat(text[turns] > after[turns], np.diff(turns, prepend=-1))   # than the next suffix
    del after, turns
    direct = sort_directly(np.flatnonzero(~larger).astype(kind), eight_bytes(text), depth)
    begins = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1], kind))
    out, placed = np.empty(n, kind), 0
    for byte in range(256):
        found = []
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, kind)
        waiting[byte] = []
        while len(level):   # runs of one byte place suffixes in the bucket being scanned
            found.append(level)
            before = level[level > 0] - 1
            level = before[larger[before] & (text[before] == byte)]
        found.append(direct[begins[byte]:begins[byte + 1]])
        bucket = np.concatenate(found)
        out[placed:placed + len(bucket)] = bucket
        placed += len(bucket)
        before = bucket[bucket > 0] - 1
        before = before[larger[before] & (text[before] > byte)]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            for part in np.split(before[order], np.flatnonzero(np.diff(first[order])) + 1):
                waiting[text[part[0]]].append(part)
    return out


def same_prefix(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``at`` shares its first ``length`` (eight or more) bytes with the one before it."""
    heads = eight_bytes(text)
    alike = np.arange(1, len(at), dtype=at.dtype)
    for d in [*range(0, length - 7, 8), length - 8]:
        alike = alike[heads[at[alike] + d] == heads[at[alike - 1] + d]]
    out = np.zeros(len(at), bool)
    out[alike] = True
    return out
