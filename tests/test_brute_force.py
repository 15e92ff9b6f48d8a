"""Queries without reference SQL, checked against plain-Python versions over sf0.01."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kosakata.jobs import lexicon, sentences
from kosakata.jobs.dataset import DataSet
from kosakata.operators import components, enrich, graph
from kosakata.operators import sentences as sentence_ops


def strip_non_alnum(t: str) -> str:
    i, j = 0, len(t)
    while i < j and not t[i].isalnum():
        i += 1
    while j > i and not t[j - 1].isalnum():
        j -= 1
    return t[i:j]


@pytest.fixture(scope="module")
def ds(spark, sf001):
    return DataSet(spark, sf001)


@pytest.fixture(scope="module")
def words(ds):
    return [(r.word, r.first_doc, r.first_pos) for r in ds.lexicon_words.collect()]


def test_match_sentences_equals_scanning_every_word(spark, ds, words):
    split = sentence_ops.split_sentences(ds.records).collect()
    ordered = sorted(words, key=lambda w: (w[1], w[2]))
    expected = {}
    for r in split:
        low = r.sentence.lower()
        for w, _, _ in ordered:
            if w.lower() in low:
                expected[(r.doc_id, r.sentence_no)] = w
                break
    got = {(r.doc_id, r.sentence_no): r.matched_word for r in sentence_ops.match_sentences(
        sentence_ops.split_sentences(ds.records), ds.lexicon_words).collect()}
    assert got == expected


def test_sentence_polarity_equals_direct_formula(spark, ds):
    valence = defaultdict(list)
    for r in ds.table("valence_lexicon").collect():
        valence[r.word.lower()].append(r.valence)
    mean = {k: sum(v) / len(v) for k, v in valence.items()}
    matched = {(r.doc_id, r.sentence_no): r.sentence for r in sentences.match_sentences(spark, ds.folder).collect()}
    got = {(r.doc_id, r.sentence_no): r for r in sentences.sentence_polarity(spark, ds.folder).collect()}
    assert set(got) == set(matched)
    for key, text in matched.items():
        toks = [t for t in (strip_non_alnum(t) for t in text.lower().split()) if t]
        vals = [mean[t] for t in toks if t in mean]
        s = sum(vals)
        r = got[key]
        if not toks:
            assert (r.positive_score, r.compound_score) == (0.0, 0.0)
            continue
        assert math.isclose(r.compound_score, s / math.sqrt(s * s + 15), abs_tol=1e-9)
        assert math.isclose(r.positive_score, sum(v > 0 for v in vals) / len(toks), abs_tol=1e-12)
        assert math.isclose(r.negative_score, sum(v < 0 for v in vals) / len(toks), abs_tol=1e-12)


def test_relations_equal_direct_lookup(spark, ds, words):
    senses = [r for r in ds.table("wordnet_senses").collect() if r.lang == "zsm"]
    by_lemma, by_synset = defaultdict(set), defaultdict(set)
    for r in senses:
        by_lemma[r.lemma].add(r.synset_id)
        by_synset[r.synset_id].add(r.lemma)
    kind = enrich.LINK_RELATION
    links = defaultdict(set)
    for r in ds.table("wordnet_links").collect():
        if r.kind in kind:
            links[r.src_synset].add((kind[r.kind], r.dst_synset))
    expected = set()
    for w, _, _ in words:
        for sense in by_lemma.get(w, ()):
            for rel, dst in links.get(sense, ()):
                for lemma in by_synset.get(dst, ()):
                    expected.add((w, rel, lemma))
    got = {tuple(r) for r in lexicon.semantic_relations(spark, ds.folder).collect()}
    assert got == expected
    top = {r.word: r for r in lexicon.top_relations_per_word(spark, ds.folder).collect()}
    assert set(top) == {w for w, _, _ in words}
    for w, row in top.items():
        for rel in enrich.RELATIONS:
            assert row[rel] == sorted(lemma for (x, r_, lemma) in expected if x == w and r_ == rel)[:3]


def test_word_senses_equal_direct_overlap(spark, ds):
    vocab = [r.word for r in ds.vocabulary.collect()]
    cands = defaultdict(dict)
    for r in ds.table("wordnet_senses").collect():
        if r.lang == "zsm":
            cands[r.lemma][r.synset_id] = set(r.gloss.lower().split())
    expected = {}
    for w in vocab:
        c = cands.get(w)
        if not c:
            expected[w] = "Unknown"
            continue
        ctx = set(w.lower().split())
        expected[w] = max(c, key=lambda s: (len(ctx & c[s]), s))
    got = {r.word: r.word_sense for r in lexicon.word_senses(spark, ds.folder).collect()}
    assert got == expected


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_equal_union_find(spark, ds):
    pairs = graph.synonym_network(graph.relation_edges(ds.lexicon_relations), ds.lexicon_words).collect()
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs)).collect()}
    assert got == union_find((r.word_a, r.word_b) for r in pairs)


def test_a_hub_is_not_gathered_in_one_task(spark):
    rng = random.Random(8)
    pairs = [(5000, n) for n in range(10_000, 16_000)] + [(rng.randrange(5000), rng.randrange(5000)) for _ in range(2500)] + [(7, 12_000)]
    edges = spark.createDataFrame(pairs, "a bigint, b bigint")
    assert {r.node: r.component for r in components.connected_components(edges, "a", "b").collect()} == union_find(pairs)
    both = edges.selectExpr("a as x", "b as y").union(edges.selectExpr("b", "a")).where("x <> y").repartition(8).persist()
    joined = components._with_least(both, both.count())
    held = joined.where("x = 5000").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 6000 and len(held) == 8
