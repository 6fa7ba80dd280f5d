"""The tree of shared beginnings against plain sets of beginnings, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from gridcast.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain(conversations: list[tuple]) -> list[tuple]:
    members, ends, longer = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted((c, [(r or "", t or "") for r, t in turns or []]) for c, turns, _ in conversations if c is not None):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                longer[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in longer[node]) or 1
        saved[node] = sum(saved[child] for child in longer[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    ids = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    parent = lambda node: members[node[:-1]][0] if node else -1
    return sorted((m[0], len(n), parent(n), len(m), len(longer[n]), leaves[n], saved[n], ids(n)) for n, m in members.items())


def tree(df, **settings) -> list[tuple]:
    rows = prefix_tree(df, **settings).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(tuple(-1 if value is None else value for value in row) for row in rows.collect())


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "bb", "", None]))
    rows = [(i, [turn() for _ in range(rng.randrange(6))], "x") for i in range(700)]
    rows += [(i, rows[7][1], "x") for i in range(1000, 1400)]
    rows += [(i, rows[9][1] + [("user", "again")] * rng.randrange(300), None) for i in range(1400, 1420)]
    return [*rows, (2000, None, "x"), (2001, [], "x"), (None, [("user", "a")], "x"), rows[3], rows[3]]


@pytest.mark.parametrize("block_turns", [500_000, 150])
def test_tree_matches_plain_sets(spark, block_turns):
    rows = made_up(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert tree(spark.createDataFrame(rows, TURNS).repartition(3), block_turns=block_turns) == plain(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_many_copies_of_one_conversation(spark):
    rows = [(i, [("user", "hello"), ("assistant", "hi")], None) for i in range(9000)] + [(-5, [("user", "hello")], None)]
    assert tree(spark.createDataFrame(rows, TURNS)) == plain(rows)


def test_role_and_text_are_kept_apart_and_no_conversation_gives_no_row(spark):
    rows = [(1, [("ab", "c")], None), (2, [("a", "bc")], None)]
    assert tree(spark.createDataFrame(rows, TURNS)) == plain(rows)
    assert tree(spark.createDataFrame([], TURNS)) == []
