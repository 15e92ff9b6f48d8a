"""Tokens, benchmark passages, quality and language scores on small made-up texts."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kosakata.llm import bpe, decontaminate, quality, suffix_tree
from kosakata.llm.jobs import tokenizer_path

ODD = ["", " \t\n", "Hello world's  don't'll", "<|endoftext|>a<|startoftext|>", "ΑΣ ΣΑΣ İstanbul", "é ́x",
       "a\x1cb\x85c\xa0d e", "日本語テキスト 한국어 ١٢٣ ½", "😀👍🏽!!??..", "aaaaaaaaaaaaaaaaaaaaaaa", "x" * 5000 + "!" * 3000]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_tokens_equal_the_library(spark):
    rng = random.Random(2)
    alphabet = "abcthein'sDLMé ñß\n\t-_.,!019<|>ŁǅK̀"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, b"old") for i, t in enumerate([*texts, None])], "doc_id int, text string, token_ids binary")
    found = bpe.decode(bpe.encode(docs, tokenizer_path()), tokenizer_path()).orderBy("doc_id").collect()
    library = Tokenizer.from_file(tokenizer_path())
    for row in found:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected, row.text
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert len(found) == len(texts) + 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_last_stage_decodes_its_tokens(spark):
    library = Tokenizer.from_file(tokenizer_path())
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string")
    for row in corpus_pipeline.tokenise(spark, docs, "").collect():
        decoded = library.decode(library.encode(row.text, add_special_tokens=False).ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def _brute_force(text, items, window):
    words, hit, found = decontaminate.words_of((text or "").encode()), set(), set()
    for item, passage in items:
        own = decontaminate.words_of((passage or "").encode())
        size = min(window, len(own))
        for at in range(len(own) - size + 1) if own else ():
            for start in range(len(words) - size + 1):
                if words[start : start + size] == own[at : at + size]:
                    hit.update(range(start, start + size))
                    found |= {item} - {None}
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages_equal_brute_force(spark, block_bytes):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("abcde", k=n))) for i, n in enumerate((3, 4, 9, 12, 12, 1))]
    items = [*items[:-1], (5, "zebra"), (None, "a b c d e a b"), (7, None), (8, "?!"), (1, "Bumi, bulan")]
    texts = [None, "", "zebra", "Zebra-Bumi bulan", *(" ".join(rng.choices("abcdef", k=rng.randrange(60))) for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_benchmark_text(docs, benchmark, window=6, keep=["doc_id"], block_bytes=block_bytes)
    assert found.columns == ["doc_id", "n_words", "spans", "item_ids", "longest_match"]
    for row in found.collect():
        words, hit, named = _brute_force(texts[row.doc_id], items, 6)
        assert (row.n_words, row.item_ids) == (words, named)
        assert {p for s in row.spans for p in range(s.start, s.stop)} == hit
        assert (row.longest_match > 0) == bool(hit)
    assert decontaminate.drop_benchmark_text(docs, benchmark.limit(0)).count() == len(texts)


def test_quality_learns_and_scores_odd_texts(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices(["Rumah", "besar", "di", "kota", "itu."], k=30)) for _ in range(60)]
    bad = [" ".join(rng.choices(["BELI!!", "$$$", "KLIK", "sini|"], k=30)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "Rumah besar")], "doc_id bigint, text string")
    labels = spark.createDataFrame([*((i, int(i < 60)) for i, _ in rows), (None, 1), (5000, 0), (3, None)], "doc_id bigint, quality int")
    model = quality.train_quality(docs, labels, F.col("doc_id") % 3 != 0)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model, keep=["doc_id"]).collect()}
    assert all((scores[i] >= 0.3) == (i < 60) for i, _ in rows)
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 93
    one_class = quality.train_quality(docs, labels.where("quality = 1"), F.lit(True))
    assert one_class.score(np.zeros(0, np.int64)) > 0.9
    assert quality.train_quality(docs, labels.limit(0), F.lit(True)).score(np.array([1])) == 0.5


def test_word_counts_and_suffix_tree_scores(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 0.01)  # so that some words are joined
    rng = random.Random(8)
    syllables = ["ka", "ta", "ru", "mah", "be", "sar"]
    texts = [" ".join("".join(rng.choices(syllables, k=2)) for _ in range(40)) for _ in range(60)] + [None, "", "ZZ zz", "ka" * 30_000]
    docs = spark.createDataFrame([(i % 62, t) for i, t in enumerate(texts)], "doc_id int, text string")  # two ids repeat
    training = F.col("doc_id") % 5 != 0
    found = suffix_tree.score_texts(docs, training).collect()
    tokens = [((t or "").lower().split() + ["\n"]) for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 62 % 5 for w in ws)
    total, distinct = counts.total(), len(counts)

    def expected(i):
        ws = tokens[i]
        return i % 62, len(ws), sum(w in counts for w in ws), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), 6)

    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found)
    assert got == sorted(expected(i) for i in range(len(texts)))
    held = [r for r in found if r.doc_id % 5 == 0 and r.n_tokens == 41]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 1.2
    untrained = suffix_tree.score_texts(docs, F.lit(False)).where("n_tokens = 1").first()
    assert untrained.n_known == 0 and untrained.base_score == 0 and untrained.score == pytest.approx(math.log10(1 / 256), rel=1e-5)


def _plain_tree(texts, divergence):
    """The chance of a character after up to five others, learnt by plain counting."""
    counts = Counter(s[i - k : i + 1] for t in texts for s in [_framed(t)] for i in range(5, len(s)) for k in range(6))
    after = {}
    for gram, n in counts.items():
        after.setdefault(gram[:-1], {})[gram[-1]] = n

    @functools.cache
    def chance(context, c):
        own = after.get(context, {})
        total = sum(own.values())
        if not context:
            return (own.get(c, 0) + 128 * 256.0 ** -len(c.encode())) / (total + 128)
        base = chance(context[1:], c)
        gain = sum(n * math.log(n / total / chance(context[1:], x)) for x, n in own.items())
        return (own.get(c, 0) + len(own) * base) / (total + len(own)) if own and gain >= divergence else base

    return chance


def _framed(text):
    return "\n" * 5 + " ".join((text or "").lower().split()) + "\n"


@pytest.mark.parametrize(("share", "widest"), [(1e-7, 1447), (0.004, 1447), (0.004, 12)])
def test_suffix_tree_equals_plain_counting(spark, monkeypatch, share, widest):
    monkeypatch.setattr(suffix_tree, "COMMON_GRAMS", share)
    monkeypatch.setattr(suffix_tree, "WIDEST", widest)
    rng = random.Random(3)
    texts = ["".join(rng.choices(["ka", "ta ", "ru", "до", "м ", "日本"], k=rng.randrange(60))) for _ in range(80)] + [None, "😀 x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    chance = _plain_tree([t for i, t in enumerate(texts) if i % 4], suffix_tree.DIVERGENCE)
    for row in suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0).collect():
        s = _framed(texts[row.doc_id])
        assert row.score == pytest.approx(sum(math.log10(chance(s[i - 5 : i], s[i])) for i in range(5, len(s)))), s


def test_grams_are_summed_before_they_leave_a_task(monkeypatch):
    texts = ["Ka  ta", None, "ka ta", " \t", "ru"] * 20
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([i % 3 > 0 for i in range(100)])], names=["text", "training"])
    monkeypatch.setattr(suffix_tree, "GRAMS_AT_ONCE", 10)
    rows = [row for part in suffix_tree._count_grams(iter([batch, batch])) for row in part.to_pylist()]
    assert len({(r["old"], r["new"]) for r in rows}) == len(rows)
    framed = [(_framed(t), i % 3 > 0) for i, t in enumerate(texts)]
    assert sum(r["seen"] for r in rows) == 2 * sum(len(s) - 5 for s, _ in framed)
    assert sum(r["times"] for r in rows) == 2 * sum(len(s) - 5 for s, training in framed if training)


def test_contexts_stay_however_large_the_corpus_is(spark):
    rare = "дом вода"
    docs = spark.createDataFrame([(0, "a" * 10_000_000), *((i, rare) for i in range(1, 42))], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") < 41).collect()}
    assert scores[41] > -10  # by single characters alone it is below -40


def test_suffix_tree_probabilities_sum_to_one(spark):
    texts = ["abab abba", "baab"] * 30
    # Held-out texts that follow each context by every character that occurs.
    probes = [f"{context}{c}" for context in ("ab", "abab", "ba") for c in "ab"] + [f"{context} a" for context in ("ab", "abab", "ba")]
    docs = spark.createDataFrame(list(enumerate([*texts, *probes, "ab", "abab", "ba"])), "doc_id int, text string")
    rows = suffix_tree.suffix_tree(docs, F.col("doc_id") < len(texts)).collect()
    mask = (1 << suffix_tree.BITS) - 1
    chances = {}
    for r in rows:
        chances.setdefault((r.old, r.new >> suffix_tree.BITS), {})[r.new & mask] = r.chance
    full = [c for c in chances.values() if set(c) == set(map(ord, "ab \n"))]
    # What is missing from one is the chance of characters that never occur.
    assert len(full) >= 3 and all(0.98 < sum(c.values()) <= 1 for c in full)
