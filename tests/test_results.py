"""Results of lookups, reports, samples and page jobs on small hand-worked inputs."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from kosakata.operators import enrich, evaluate, extract, graph, reports, vocabulary
from kosakata.plans import corpus, dictionary
from kosakata.sources import archive, textio

PAGES = "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
WORDS = "word string, part_of_speech string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def news(title, content, section="sukan"):
    return f'<div class="section"><a href="/{section}">s</a></div><h1 class="title">{title}</h1><article><p>{content}</p></article>'


def day(n):
    return datetime(2024, 1, n)


def test_article_corpus_takes_the_latest_good_fetch(spark):
    pages = spark.createDataFrame([
        (1, "u", day(1), 200, news("lama", "a")), (2, "u", day(3), 200, news("baru", "b")), (3, "u", day(3), 200, news("terbaru", "c")),
        (4, "u", day(5), 404, news("tiada", "d")), (5, "u", day(6), 200, None), (6, "v", day(1), 200, news("sukan", "e")),
        (7, "v", day(2), 200, news("ekonomi", "f", "ekonomi")), (8, "w", day(1), 200, "<p>tiada artikel</p>"),
    ], PAGES)
    assert rows(corpus.build_article_corpus(pages)) == [("u", 3, day(3), "terbaru", "c")]


def test_pages_are_parsed_a_few_at_a_time():
    parsed = []

    def parse_page(html):
        parsed.append(html)
        return (len(html),)

    pages = pa.RecordBatch.from_pydict({"page_id": range(10_000), "html": ["<p>x</p>"] * 10_000})
    parts = extract.parse_in_parts(iter([pages]), parse_page, [("size", pa.int64())])
    assert next(parts).to_pydict() == {"page_id": list(range(len(parsed))), "size": [8] * len(parsed)}
    assert len(parsed) <= 100
    assert sum(p.num_rows for p in parts) == 10_000 - extract.PAGES_AT_ONCE


def test_candidate_and_new_urls(spark):
    ranges = spark.createDataFrame([(7, 8), (8, 9), (9, 7)], "first_no bigint, last_no bigint")
    candidates = corpus.candidate_urls(corpus.requested_numbers(ranges), "http://a/%d/x/%d")
    assert rows(candidates) == [(7, "http://a/7/x/7"), (8, "http://a/8/x/8"), (9, "http://a/9/x/9")]
    pages = spark.createDataFrame([(1, "http://a/7/x/7-judul", day(1), 200, "x"), (2, "http://a/8/x", day(1), 503, "x"),
                                   (3, "http://a/x/9", day(1), 200, "x"), (4, "http://a/9", day(1), 200, None)], PAGES)
    assert rows(corpus.new_urls(candidates, pages)) == [(8, "http://a/8/x/8"), (9, "http://a/9/x/9")]


def test_archive_and_topic_are_compared(spark):
    archived = spark.createDataFrame(
        [("a", day(1), "t", "isi"), ("b", day(1), "t", "isi"), ("c", day(1), "t", ""), ("d", day(1), "t", "isi"), ("e", day(1), "ti", "si"),
         ("h", day(1), "t", "isi")], "url string, fetched_at timestamp, title string, content string")
    told = spark.createDataFrame(
        [(1, day(2), "a", "t", "lama"), (3, day(3), "a", "t", "isi"), (2, day(3), "a", "t", "lain"), (3, day(3), "a", "t", "isi"),
         (4, day(2), "c", "t", "isi"), (5, day(2), "d", None, "isi"), (6, day(2), "e", "t", "isi"), (7, day(2), "f", None, "isi"),
         (8, day(2), "g", "t", ""), (9, day(2), "h", "t", "isi"), (10, day(3), "h", "t", "")],
        "doc_id bigint, published_at timestamp, url string, title string, content string")
    assert rows(corpus.reconcile_articles(archived, told)) == [
        ("a", "same", day(1), day(3)), ("b", "archive_only", day(1), None), ("c", "topic_only", None, day(2)),
        ("d", "different", day(1), day(2)), ("e", "different", day(1), day(2)), ("f", "topic_only", None, day(2)),
        ("h", "archive_only", day(1), None),
    ]


def test_crawl_progress_equals_counting_each_number(spark, monkeypatch):
    monkeypatch.setattr(corpus, "NUMBERS_AT_ONCE", 7)
    rng = random.Random(6)
    fetches = [(i, f"http://a/{rng.choice(['', '0'] + [''] * 9)}{rng.randrange(1, 200)}/x", day(1), rng.choice([200, 503, None]),
                rng.choice(["x", None])) for i in range(300)]
    fetches += [(900, "http://a/x/7", day(1), 200, "x"), (901, None, day(1), 200, "x"), (902, "http://a/" + "9" * 40, day(1), 200, "x")]
    good, tried = set(), set()
    for _, url, _, status, html in fetches:
        segment = url.split("/")[3] if url else ""
        if segment.isdigit() and len(segment) < 19 and str(int(segment)) == segment:
            tried.add(int(segment))
            if status == 200 and html is not None:
                good.add(int(segment))
    articles = {n for n in good if n % 3 == 0}
    ranges = [(i, day(2), a, a + rng.randrange(-3, 60)) for i, a in enumerate(rng.randrange(1, 200) for _ in range(80))]
    ranges += [(98, day(2), 1, 10**15), (99, day(2), 500, 500)]
    expected = []
    for i, at, first, last in ranges:
        inside = [{n for n in s if first <= n <= last} for s in (good, tried - good, articles)]
        size, (fetched, failed, gained) = max(last - first + 1, 0), map(len, inside)
        expected.append((i, at, size, fetched, failed, size - fetched - failed, gained))
    table = spark.createDataFrame(ranges, "range_id bigint, requested_at timestamp, first_no bigint, last_no bigint")
    urls = spark.createDataFrame([(f"http://a/{n}/{k}",) for n in articles for k in "yz"], "url string")
    pages = spark.createDataFrame(fetches, PAGES)
    assert rows(corpus.crawl_progress(table, pages, urls)) == sorted(expected)
    numbers = {r.article_id for r in corpus.requested_numbers(table.where("range_id < 98")).collect()}
    assert numbers == {n for i, _, a, b in ranges if i < 98 for n in range(a, b + 1)}



def test_dictionary_takes_the_latest_page_with_definitions(spark):
    def entry(text):
        return f'<div class="panel-body"><div id="1">{text}</div></div><table class="info"><tr><td><font>[kata nama]</font></td></tr></table>'

    pages = spark.createDataFrame([("gol", "a", day(1), entry("lama")), ("gol", "b", day(2), entry("baru")), ("gol", "c", day(3), None),
                                   ("bola", "d", day(1), "<p>tiada</p>")], "word string, url string, fetched_at timestamp, html string")
    found = dictionary.build_dictionary(pages).select("word", "definitions", "stemmed_word", "synonyms").collect()
    assert [tuple(r) for r in found] == [("gol", ["baru"], None, [])]


def test_archive_as_text_lines(spark, scratch):
    archive.write_article_archive(spark.createDataFrame([("u", None, "a\n\nb")], "url string, title string, content string"), scratch + "/a")
    lines = [r.value for r in textio.scan_text_lines(spark, scratch + "/a").collect()]
    assert lines == ["URL: u", "Title: ", "", "Content:", "a", "", "b", "-" * 80]


def test_vocabulary_batch_is_read_back(spark):
    stored = spark.createDataFrame([("a", 0, 1, 1), (None, 0, 1, 2), ("b", 1, 2, 0)], "word string, batch_id bigint, first_doc bigint, first_pos int")
    assert rows(vocabulary.scan_vocabulary(stored, 0)) == [("a", 0, 1, 1)]


def test_dictionary_join_and_translations(spark):
    words = spark.createDataFrame([("gol", 1, 2), ("ali", 1, 3)], "word string, first_doc bigint, first_pos int")
    entries = spark.createDataFrame([("gol", None, ["masuk"], "Kata Nama", [], ["skor"], [], []), ("bola", None, ["bulat"], None, [], [], [], [])],
                                    "word string, stemmed_word string, definitions array<string>, part_of_speech string, contexts array<string>, "
                                    "synonyms array<string>, antonyms array<string>, derived_words array<string>")
    assert [(r.word, r.first_pos, r.synonyms) for r in enrich.enrich_from_dictionary(words, entries).collect()] == [("gol", 2, ["skor"])]
    cached = spark.createDataFrame([("gol", "goal", day(1)), ("gol", "score", day(2)), ("gol", "aim", day(2)), ("ali", "x", day(1)), ("ali", None, day(2))],
                                   "word string, english string, translated_at timestamp")
    assert rows(enrich.translate_words(words, cached)) == [("ali", None), ("gol", "score")]


def test_word_profiles(spark):
    vertices = spark.createDataFrame([("gol", None, "Kata Nama", 0.5, "Positive"), ("ali", None, None, None, None)], graph.VERTEX_SCHEMA)
    edges = spark.createDataFrame([("gol", "HAS_SYNONYM", "Synonym", "skor"), ("gol", "HAS_SYNONYM", "Synonym", "mata"), ("gol", "HAS_HYPERNYM", "Hypernym", "x"),
                                   ("gol", "HAS_CONTEXT", "Context", "sukan")], graph.EDGE_SCHEMA)
    assert rows(graph.word_profile(vertices, edges)) == [
        ("ali", None, None, [], [], [], []), ("gol", "Kata Nama", "Positive", [], ["mata", "skor"], [], ["sukan"])]


def test_lexicon_reports(spark):
    words = spark.createDataFrame([("ya", "Kata Nama"), ("gol", "Kata Nama"), ("pukat", None), ("bola", "Kata Kerja")], WORDS)
    assert rows(reports.lexicon_size(words)) == [(4,)]
    assert rows(reports.pos_distribution(words)) == [("Kata Kerja", 1, 25.0), ("Kata Nama", 2, 50.0), ("None", 1, 25.0)]
    assert rows(reports.mean_word_length(words)) == [(3.5,)]
    assert rows(reports.word_length_histogram(words)) == [(2, 1), (3, 1), (4, 1), (5, 1)]
    assert rows(reports.words_of_length(words)) == [(2, "ya")]
    scored = spark.createDataFrame([("a", 0.5), ("b", -0.1), ("c", None), ("d", float("nan"))], "name string, sentiment_score double")
    assert abs(reports.mean_sentiment(scored).first()[0] - 0.2) < 1e-12


def test_pos_evaluation(spark):
    lexicon = spark.createDataFrame([("d", "Kata Nama"), ("a", "Kata Kerja"), ("b", None), ("c", "NaN"), ("e", "Kata Nama")], WORDS)
    sample = evaluate.pos_eval_sample(lexicon, 2)
    assert rows(sample) == [(1, "a", "Kata Kerja"), (2, "d", "Kata Nama")]
    english = spark.createDataFrame([("a", "run"), ("d", "goal")], "word string, english string")
    gold = evaluate.gold_pos_table(sample, english, spark.createDataFrame([("run", "VERB"), ("goal", "VERB")], "english string, tag string"))
    assert {(r.word, r.tag) for r in gold.collect()} == {("a", "VERB"), ("d", "VERB")}
    compared = evaluate.pos_vs_gold(sample, gold)
    verb = gold.first().gold_pos
    assert rows(compared) == [("a", "Kata Kerja", verb, verb == "Kata Kerja"), ("d", "Kata Nama", verb, False)]
    flags = spark.createDataFrame([(True,), (False,), (False,), (True,)], "pos_match boolean")
    assert rows(evaluate.pos_accuracy(flags)) == [(4, 2, 0.5)] and rows(evaluate.pos_accuracy(flags.limit(0))) == [(0, 0, None)]


def test_first_sentences_and_macro_scores(spark):
    sentences = spark.createDataFrame([(2, 1, "c"), (1, 2, "b"), (1, 1, "a")], "doc_id bigint, sentence_no int, sentence string")
    top = evaluate.first_n(sentences, [F.col("doc_id"), F.col("sentence_no")], 2)
    assert [(r.rank, r.sentence) for r in top.orderBy("rank").collect()] == [(1, "a"), (2, "b")]
    scores = spark.createDataFrame([(1.0, 0.5, 0.6), (0.0, 0.5, 0.0)], "precision double, recall double, f1 double")
    assert rows(evaluate.macro_scores(scores)) == [(2, 0.5, 0.5, 0.3)] and rows(evaluate.macro_scores(scores.limit(0))) == [(0, 0.0, 0.0, 0.0)]
