"""Exact and near duplicates on small made-up texts, against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from kosakata.llm import exact_dedup, near_dedup

SCHEMA = "doc_id bigint, text string, kept string"  # a column named like an output


def test_cuckoo_filter_finds_all_and_forgets_deleted():
    rng = random.Random(1)
    filter_, hashes = exact_dedup.CuckooFilter(256), [rng.getrandbits(64) for _ in range(800)]
    assert all(filter_.add(h) for h in hashes)
    assert all(h in filter_ for h in hashes)
    for h in hashes[:400]:
        filter_.remove(h)
    assert all(h in filter_ for h in hashes[400:])
    assert sum(h in filter_ for h in hashes[:400]) < 5


def test_index_grows_verifies_and_deletes():
    index, digests = exact_dedup.DigestIndex(), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)]
    for i, d in enumerate(digests):
        index.insert(d, i, 1)
    index.insert(digests[7], 9000, 2)
    index.insert(digests[8], None, 1)
    index.delete(digests[9])
    index.delete(b"\0" * 32)
    live = {bytes(d): (i, n) for d, i, n in index}
    assert len(live) == index.size == 4999
    assert live[digests[7]] == (9000, 3) and live[digests[8]] == (8, 2) and digests[9] not in live


def test_exact_duplicates(spark):
    rows = [(1, "Kata Satu", "x"), (2, "kata satu", "y"), (3, "KATA SATU", None), (4, "É", None), (5, "é", None),
            (6, None, None), (7, "", None), (8, "a" * 200_000, None), (None, "kata satu", None), (None, "sendiri", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.text_sha256): r for r in exact_dedup.find_exact_duplicates(docs).collect()}
    assert len(found) == 10
    one = hashlib.sha256(b"kata satu").hexdigest()
    assert [found[i, one].kept for i in (1, 2, 3, None)] == [False, False, True, False]
    assert {found[i, one].group_size for i in (1, 2, 3, None)} == {4}
    assert all(found[i, hashlib.sha256(t.encode()).hexdigest()].kept for i, t in ((4, "É"), (5, "é"), (7, "")))
    assert found[6, hashlib.sha256(b"").hexdigest()].keep_id == 7
    assert found[None, hashlib.sha256(b"sendiri").hexdigest()].kept
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 3, 4, 5, 7, 8]
    assert exact_dedup.find_exact_duplicates(docs.limit(0)).count() == 0


def test_index_lives_on(spark):
    def digests(*rows):
        return exact_dedup.text_digests(spark.createDataFrame(rows, "doc_id bigint, text string"), keep=["doc_id"])

    first = exact_dedup.update_index(digests((1, "a"), (2, "b"), (3, "c")))
    second = exact_dedup.update_index(digests((4, "a"), (5, "b")), first, digests((0, "b")).select("digest"))
    assert sorted((r.keep_id, r.group_size) for r in second.collect()) == [(3, 1), (4, 2), (5, 1)]


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(3)
    for size in (1, 3, 50, 3000):
        items = rng.integers(0, 2**63, size, dtype=np.uint64)
        assert (near_dedup.sketch(items, 296) != near_dedup.EMPTY).all()
        other = np.concatenate([items[: size // 2], rng.integers(0, 2**63, size - size // 2, dtype=np.uint64)])
        likeness = (near_dedup.sketch(items, 296) == near_dedup.sketch(other, 296)).mean()
        assert abs(likeness - (size // 2) / (2 * size - size // 2)) < 0.12


@pytest.mark.parametrize("block_texts", [500, 8, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block_texts)
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n ", "Satu dua", "satu DUA", "satu", "x" * 50_000]
    for _ in range(6):
        base = [f"kata{rng.randrange(900)}" for _ in range(60)]
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(60)] = f"lain{rng.randrange(900)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i * 3, t, "") for i, t in enumerate(texts)], SCHEMA)

    def runs(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, name = {i * 3: runs(t) for i, t in enumerate(texts)}, {i * 3: i * 3 for i in range(len(texts))}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    found = near_dedup.find_near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), name[i], name[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_of_odd_tables(spark):
    text = " ".join(f"kata{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text, "a"), (2, text, "b"), (2, text, "b"), (3, text + " lagi", "c")], SCHEMA)
    found = near_dedup.find_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (2, 2, True), (2, 2, True), (3, 2, False)
    ]
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 2]
    assert near_dedup.find_near_duplicates(docs.limit(0)).count() == 0


def test_pages_of_one_template_are_not_all_compared(spark):
    rng = random.Random(8)
    template = [f"menu{i}" for i in range(60)]
    pages = [template + [f"kata{rng.randrange(10**6)}" for _ in range(50)] for _ in range(1000)]
    pages[700] = pages[20][:-1] + ["lain"]
    texts = spark.createDataFrame([(i, 0, " ".join(p)) for i, p in enumerate(pages)], "node bigint, component bigint, words string")
    closer = near_dedup._closer_groups(texts, words=5, percent=80)
    assert sorted((r.node, r.component) for r in closer.collect()) == [(20, 20), (700, 20)]


def test_chain_of_near_copies_across_blocks(spark, monkeypatch):
    # Each text differs a little from the one before, so the ends are joined only through all others.
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 5)
    words = [f"kata{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words[6 * i : 6 * i + 100])) for i in range(40)], "doc_id bigint, text string")
    assert {r.component_id for r in near_dedup.find_near_duplicates(docs).collect()} == {0}
