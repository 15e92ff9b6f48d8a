"""The conversation trie against a plain walk over all openings of made-up conversations."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import duckdb
import pytest

from kosakata.llm import conversation_trie, jobs

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"  # a column named like an output
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    out = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        out.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]),
                    leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie_of(spark, conversations):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    sequences = conversation_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA))
    return sorted((tuple(r[c] for c in COLUMNS) for r in conversation_trie.prefix_trie(sequences).collect()), key=str)


@pytest.mark.parametrize("turns_per_shard", [20, 200_000])
def test_trie_equals_a_plain_walk(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_SHARD", turns_per_shard)
    monkeypatch.setattr(conversation_trie, "IDS_PER_CHUNK", 16)
    rng = random.Random(4)
    conversations = {
        c: [("user", "halo")] * (c % 4 > 0) + [(rng.choice(["user", "bot"]), rng.choice("aéz")) for _ in range(rng.randrange(1, 6))]
        for c in range(0, 900, 3)
    }
    for c in range(1, 600, 3):  # very common, and cut short
        conversations[c] = [("user", "halo"), ("bot", "apa khabar")]
    conversations[5000] = [("user", str(i)) for i in range(500)]
    assert trie_of(spark, conversations) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "a", ""), (1, 0, "", None, ""), (2, 0, "", "a", ""), (2, 1, None, "", ""), (None, 1, "user", "b", ""),
            (3, 0, "x" * 9, "", ""), (4, 0, "", "k" * 100_000, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = conversation_trie.prefix_trie(conversation_trie.turn_sequences(table)).collect()
    expected = plain_trie({1: [("", "a"), ("", "")], 2: [("", "a"), ("", "")], 3: [("x" * 9, "")], 4: [("", "k" * 100_000)]})
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found), key=str) == expected
    assert conversation_trie.prefix_trie(conversation_trie.turn_sequences(table.limit(0))).count() == 0


def test_stored_conversations_with_shared_openings(spark, sf001):
    turns = defaultdict(list)
    table = duckdb.sql(f"SELECT conv_id, role, text FROM '{sf001}/conversations.parquet' ORDER BY conv_id, turn")
    for conv, role, text in table.fetchall():
        turns[conv].append((role or "", text or ""))
    opened = {}
    for c in list(turns):
        taken = zlib.crc32(str(c).encode()) % 9
        opened[c] = turns.get(c - c % 5, [])[:taken] + turns[c][taken:]
    found = jobs.build_conversation_trie(spark, sf001).collect()
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found), key=str) == plain_trie(opened)
