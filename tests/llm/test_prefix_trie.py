"""The conversation trie against plain sets of prefixes, on small conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabstack.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, turns int, `end` string"


def plain(conversations: dict[int, tuple]) -> list[tuple]:
    members, ways, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    ways.update(p[:-1] for p in members if p)
    for p, ids in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not ways[p]
            saved[p[:d]] += (len(ids) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((ids[0], len(p), members[p[:-1]][0] if p else -1, len(ids), ways[p], leaves[p], saved[p], hashlib.sha256(
        ",".join(str(c) for c in ids if len(conversations[c]) == len(p)).encode()).hexdigest()) for p, ids in members.items())


def collected(prefixes) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in prefixes.collect())


@pytest.mark.parametrize("seed, letters, longest", [(1, "ab", 9), (2, "aé", 40), (3, "abcdefgh", 4)])
def test_prefixes_equal_plain_sets(spark, monkeypatch, seed, letters, longest):
    draw = random.Random(seed)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    conversations = {i: tuple(("user", x * draw.randint(1, 2)) for x in draw.choices(letters, [9] + [1] * (len(letters) - 1), k=draw.randint(1, longest)))
                     for i in range(0, 240, 2)}
    conversations[500] = conversations[502] = tuple(("user", "a") for _ in range(300))  # one long, twice
    rows = [(c, i, role, text, "", 0, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    assert collected(prefix_trie.shared_prefixes(prefix_trie.turn_lists(spark.createDataFrame(rows, SCHEMA)))) == plain(conversations)


def test_odd_conversations_have_defined_results(spark):
    rows = [(1, 1, "user", None), (1, None, None, "first"), (2, None, "", "first"), (2, 5, "user", ""), (2, 5, "user", ""),
            (None, 1, "user", "nobody's"), (3, 0, "user", "x" * 100_000)]
    lists = prefix_trie.turn_lists(spark.createDataFrame([(*r, "", 0, "") for r in rows], SCHEMA))
    silent = lists.where("conv_id = 1").select(F.lit(4).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    first, empty = ("", "first"), ("user", "")
    assert collected(prefix_trie.shared_prefixes(lists.union(silent))) == plain(
        {1: (first, empty), 2: (first, empty, empty), 3: (("user", "x" * 100_000),), 4: ()})
    assert collected(prefix_trie.shared_prefixes(silent)) == plain({4: ()})
    assert prefix_trie.shared_prefixes(lists.where("false")).count() == 0


def test_fattest_number_of_a_range(spark):
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 41)]
    got = spark.createDataFrame(pairs, "a int, b int").select("a", "b", prefix_trie.fattest(F.col("a"), F.col("b")).alias("f")).collect()
    assert all(r.f == max(range(r.a + 1, r.b + 1), key=lambda n: n & -n) for r in got)
