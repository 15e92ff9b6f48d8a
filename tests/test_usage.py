"""Usage of lexicon words, against plain Python on small made-up inputs."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime

import pytest

from kosakata.operators import usage


def test_latest_distinct_sentences(spark):
    articles = spark.createDataFrame(
        [(1, "a", datetime(2024, 1, 1)), (2, "b", datetime(2024, 1, 3)), (3, "c", datetime(2024, 1, 3))],
        "doc_id bigint, url string, published_at timestamp")
    sentences = spark.createDataFrame(
        [(1, 1, "Gol lama."), (1, 2, "Gol pertama!"), (2, 1, "Gol itu gol."), (2, 2, "gol-gol sahaja"), (3, 1, "Satu gol."),
         (3, 2, "Satu gol."), (3, 3, "Dua gol."), (1, 3, "Dua gol.")], "doc_id bigint, sentence_no int, sentence string")
    words = spark.createDataFrame([("gol",), ("pertama",), ("tiada",)], "word string")
    found = sorted((r.word, r["rank"], r.sentence, r.url, r.doc_id, r.sentence_no) for r in usage.usage_examples(sentences, articles, words).collect())
    assert found == [("gol", 1, "Satu gol.", "c", 3, 1), ("gol", 2, "Dua gol.", "c", 3, 3), ("gol", 3, "Gol itu gol.", "b", 2, 1),
                     ("pertama", 1, "Gol pertama!", "a", 1, 2)]


def test_label_and_tone(spark):
    matched = spark.createDataFrame([(1, 1, "gol gol bagus"), (1, 2, "gol"), (2, 1, "buruk bagus")], "doc_id bigint, sentence_no int, sentence string")
    polarity = spark.createDataFrame([(1, 1, 0.5), (1, 2, -0.3), (2, 1, -0.5)], "doc_id bigint, sentence_no int, compound_score double")
    lexicon = spark.createDataFrame([("gol", "Positive"), ("bagus", "Positive"), ("buruk", None), ("lain", "Neutral")], "word string, sentiment_label string")
    found = sorted((r.word, r.sentences, round(r.mean_compound, 6), r.context_label, r.agrees)
                   for r in usage.word_sentiment_consistency(matched, polarity, lexicon).collect())
    assert found == [("bagus", 2, 0.0, "Neutral", False), ("buruk", 1, -0.5, "Negative", False), ("gol", 2, 0.1, "Positive", True)]


def test_terms_equal_plain_counting(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choice(["bola", "sepak", "gol", "dan", "Liga", "liga super", "bola sepak"]) for _ in range(rng.randrange(7))) for _ in range(300)]
    sentences = spark.createDataFrame([(t,) for t in texts], "sentence string")
    words = ["bola", "sepak", "liga", "super", "gol"]
    pairs = Counter(p for t in texts for p in zip(t.lower().split(), t.lower().split()[1:]))
    n, first, second = sum(pairs.values()), Counter(), Counter()
    for (x, y), c in pairs.items():
        first[x] += c
        second[y] += c
    expected = {}
    for (x, y), c in pairs.items():
        a, b = first[x], second[y]
        cells = [(c, a * b / n), (a - c, a * (n - b) / n), (b - c, (n - a) * b / n), (n - a - b + c, (n - a) * (n - b) / n)]
        score = 2 * sum(o * math.log(o / e) for o, e in cells if o)
        if {x, y} <= set(words) and c >= 3 and c > a * b / n and score >= usage.SIGNIFICANT:
            expected[x, y] = (c, score)
    found = usage.multiword_terms(sentences, spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {(r.first_word, r.second_word): r.occurrences for r in found} == {k: c for k, (c, _) in expected.items()} and ("liga", "super") in expected
    assert all(r.score == pytest.approx(expected[r.first_word, r.second_word][1]) for r in found)
    assert usage.multiword_terms(sentences.limit(0), sentences.selectExpr("sentence as word")).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all(spark):
    rng = random.Random(13)
    words = sorted({"".join(rng.choices("abé😀", k=rng.randrange(1, 7))) for _ in range(60)} | {"kanak-kanak"})
    terms = sorted({"".join(rng.choices("abé😀 ", k=rng.randrange(1, 9))) for _ in range(200)} - set(words) | {"kanakkanak", "x" * 5000})
    counts = {w: rng.randrange(1, 4) for w in words[::2]} | {terms[3]: 9}
    expected = {}
    for t in terms:
        near = min((edits(t, w), -counts.get(w, 0), w) for w in words if abs(len(t) - len(w)) < 3) if len(t) < 15 else (9,)
        if near[0] <= 2 and t not in counts:
            expected[t] = (near[2], near[0])
    found = usage.search_suggestions(
        spark.createDataFrame([(t, 1) for t in terms], "normalized string, searches bigint"),
        spark.createDataFrame([(w,) for w in words], "word string"),
        spark.createDataFrame(list(counts.items()), "token string, count bigint"),
    ).collect()
    assert {r.normalized: (r.suggestion, r.distance) for r in found} == expected and expected["kanakkanak"] == ("kanak-kanak", 1)


def test_broader_terms_near_and_far(spark):
    senses = spark.createDataFrame(
        [("1", "gol", "zsm"), ("2", "mata", "zsm"), ("2", "mata", "zsm"), ("3", "goal", "eng"), ("4", "benda", "zsm"), ("5", "gol", "zsm")],
        "synset_id string, lemma string, lang string")
    links = spark.createDataFrame(
        [("1", "hypernym", "2"), ("2", "hypernym", "3"), ("2", "hypernym", "3"), ("3", "hypernym", "4"), ("4", "hypernym", "1"), ("5", "hypernym", "4"),
         ("2", "hyponym", "5")], "src_synset string, kind string, dst_synset string")
    words = spark.createDataFrame([("gol",), ("mata",), ("tiada",)], "word string")
    found = {(r.word, r.broader): r.distance for r in usage.broader_words(words, senses, links).collect()}
    assert found == {("gol", "mata"): 1, ("gol", "benda"): 1, ("gol", "gol"): 2, ("mata", "benda"): 2, ("mata", "gol"): 3, ("mata", "mata"): 4}
    assert usage.broader_words(words.limit(0), senses, links).count() == 0
