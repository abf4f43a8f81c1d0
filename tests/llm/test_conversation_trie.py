"""The trie of shared beginnings against a plain Python version; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from corpusmill.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, k1 long, block long, words string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(m) - 1) * words
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, m in members.items()}


@pytest.fixture(scope="module")
def conversations() -> dict[int, list]:
    rng = random.Random(9)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no  more", "", "a\nb c", "é"]))
    out = {rng.randrange(10_000): [turn() for _ in range(rng.randint(0, 6))] for _ in range(400)}
    out |= {20_000 + i: [("system", "the same start"), ("user", "hello there")] for i in range(300)}
    return out | {-5: [("user", "x")] * 500, 30_000: [("user", "x")] * 450, 30_001: []}


def frames(spark, conversations):
    rows = [(c, None if i == 0 else i, role or None, text or None, 1, 2, "w")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 1, 2, "w")], SCHEMA)
    return turns, spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, turn string")


@pytest.mark.parametrize("size", [2048, 7])
def test_nodes_match_plain_version(spark, conversations, monkeypatch, size):
    monkeypatch.setattr(trie, "BLOCK_CONVERSATIONS", size)
    monkeypatch.setattr(trie, "BLOCK_TURNS", size * 40)
    found = trie.conversation_trie(*frames(spark, conversations)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(conversations)


def test_repeated_and_tied_turns(spark):
    """Rows of one turn number follow each other in an order that does not depend on the input's."""
    rows = [(1, 5, "user", "a"), (1, 5, "user", "b"), (1, 5, "user", "b"), (2, 5, "user", "b"), (2, 5, "user", "a"), (2, 5, "user", "b")]
    found = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
