import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from basketlens.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, size int, list string"


def brute_force(rows, silent=()):
    """All beginnings by plain enumeration; conversations must not repeat a turn number."""
    talks = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in talks.items():
        said = tuple(t[2:] for t in sorted(turns))
        for d in range(len(said) + 1):
            members[said[:d]].append((conv, len(said) == d))
    nodes, by_depth = {}, sorted(members, key=len, reverse=True)
    below = defaultdict(list)
    for said in by_depth:
        kids = below[said]
        saved = (len(members[said]) - 1) * len(said[-1][1].encode()) if said else 0
        nodes[said] = (len(kids), sum(nodes[k][1] for k in kids) or 1, saved + sum(nodes[k][2] for k in kids))
        if said:
            below[said[:-1]].append(said)
    return sorted((min(members[s])[0], len(s), min(members[s[:-1]])[0] if s else -1, len(members[s]), *nodes[s],
                   hashlib.sha256(",".join(str(c) for c, end in sorted(members[s]) if end).encode()).hexdigest())
                  for s in members)


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.mark.parametrize("shard", [1, 2, 3, 7, 4096])
def test_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefixes, "SHARD", shard)
    rng, rows = random.Random(shard), []
    for conv in range(60):
        said = [rng.choice(["é", "no", "", None]) for _ in range(rng.choice([1, 2, 3, 3, 6]))]
        rows += [(conv * 5 % 61, t or None, rng.choice(["user", None]) if conv % 7 == 0 else "user", x) for t, x in enumerate(said)]
    rows += [(100 + i, t, "user", "the same") for i in range(25) for t in range(4)]
    rows += [(200, t, "user", "long") for t in range(300)] + [(None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(6)
    silent = spark.createDataFrame([(500,), (3,), (501,), (501,), (None,)], "conv_id long")
    assert found(prefixes.shared_beginnings(turns, silent)) == brute_force(rows, [500, 501])


def test_repeated_rows_are_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", 1, "x")] * 2 + [(2, 0, "user", "a", 1, "x")], SCHEMA)
    assert [(r.depth, r.n_convs) for r in prefixes.shared_beginnings(turns).orderBy("depth").collect()] == [(0, 2), (1, 2), (2, 1)]


def test_no_conversations(spark):
    assert prefixes.shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ids_join_over_pieces_and_batches(monkeypatch):
    monkeypatch.setattr(prefixes, "PIECE_IDS", 3)
    batches = [pa.record_batch({"list": pa.array(names), "conv_id": pa.array(ids)})
               for names, ids in [([b"a"] * 8, range(8)), ([b"a", b"b"], [8, 9]), ([], []), ([b"b"] * 4, range(10, 14))]]
    digests = [r for b in prefixes._digests(prefixes._joined_ids(batches)) for r in b.to_pylist()]
    assert digests == [{"list": name, "ends_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()}
                       for name, ids in [(b"a", range(9)), (b"b", range(9, 14))]]


def test_median_first_visits_all():
    order = list(prefixes.median_first(10))
    assert sorted(order) == list(range(10)) and order[0] == 5
