"""The trie of conversation turns against a plain dictionary of prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cinelake.llm.conversation_trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
    return {
        (ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children[path]), leaves[path], saved[path], hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest())
        for path, ids in members.items()
    }


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.select(COLUMNS).collect()]


@pytest.mark.parametrize("container_rows", [1, 7, 65536])
def test_trie_equals_plain_prefixes(spark, container_rows):
    rng = random.Random(4)
    texts = ["", "yes", "no  way", "a b c", " long answer " * 40, "日本 語"]
    conversations = {i: [(rng.choice(["user", "", "bot"]), rng.choice(texts)) for _ in range(min(rng.randint(0, 9), rng.randint(0, 9)))] for i in range(-20, 700)}
    # One conversation that a third of all repeat, and one that is much longer than the others.
    conversations |= {i: [("user", "yes"), ("bot", "no  way"), ("user", "")] for i in range(1000, 1400)}
    conversations[5000] = [("user", "yes")] * 500
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)
    found = rows_of(conversation_trie(table, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), container_rows))
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_odd_turns(spark):
    kinds = "conv_id long, turn int, role string, text string"
    assert conversation_trie(spark.createDataFrame([], kinds)).count() == 0
    # A null turn number comes first, repeated rows are turns of their own, and rows without a conversation are left out.
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "c")]
    a, b = ("user", "a"), ("user", "b")
    assert set(rows_of(conversation_trie(spark.createDataFrame(rows, kinds)))) == plain_trie({1: [a, b], 2: [a, b, b]})
