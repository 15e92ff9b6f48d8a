"""Odd inputs: empty batches, long word lists, half-valid messages, awkward pages and texts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kosakata.functions.html import parse
from kosakata.functions.text import utc_date, utc_text
from kosakata.functions.wordsets import WordList
from kosakata.operators import components, evaluate, inference
from kosakata.operators.extract import dictionary_page_fields
from kosakata.plans import corpus
from kosakata.plans.lexicon import LexiconSources
from kosakata.plans.refresh import LexiconState, Models
from kosakata.sources import archive, csvio, reports
from kosakata.sources.messages import decode_articles, parse_search_events

PAGE = '<div class="section"><a href="/sukan"></a></div><h1 class="title">T</h1><article><p>isi</p></article>'


def test_stop_list_of_any_size(spark):
    words = spark.range(50_001).select(F.concat(F.lit("w"), "id").alias("word")).unionByName(spark.createDataFrame([("dan",)], "word string"))
    pairs = spark.createDataFrame([("gol dan bola", "gol bola"), ("dan", None), (None, "w7 gol bola w8")], "c string, r string")
    long, short = WordList(words), WordList(words.where("word in ('dan', 'w7', 'w8')"))
    assert long.inline() is None
    for f in (lambda w: evaluate.ngram_overlap(pairs, "c", "r", w), lambda w: evaluate.content_tokens(pairs, "r", w)):
        assert sorted(map(str, f(long).collect())) == sorted(map(str, f(short).collect()))
    assert evaluate.ngram_overlap(pairs, "c", "r", long).where("f1 = 1").count() == 1


def test_components_of_a_long_path(spark):
    path = spark.range(600).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.connected_components(path, "a", "b").collect()} == {0}


def test_planning_pages_runs_no_job(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/news_pages.parquet")
    spark.sparkContext.setJobGroup("planning", "build the corpus plan")
    corpus.build_article_corpus(pages)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("value", ['{"url":5,"content":"x"}', '{"url":"u","content":5}', '{"url":"u","content":"x"} lagi', "{'url':'u','content':'x'}",
                                   '{"url":"u","content":"x"},{"a":1}', '{"url":"u","content":"x"},null', '["u"]', '"u"', "", None, '{"url":"u"'])
def test_messages_that_are_no_articles(spark, value):
    messages = spark.createDataFrame([(1, datetime(2024, 1, 1), value)], "msg_offset bigint, published_at timestamp, value string")
    assert decode_articles(messages).count() == 0


def test_search_values_that_are_not_json(spark):
    values = ['{"searched_word":"gol"}', '{"searched_word":"gol"} x', "{'searched_word':'gol'}", "[]"]
    messages = spark.createDataFrame([(i, datetime(2024, 1, 1), v) for i, v in enumerate(values)], "msg_offset bigint, received_at timestamp, value string")
    assert {r.msg_offset: r.searched_word for r in parse_search_events(messages).collect()} == {0: "gol", 1: None, 2: None, 3: None}


def test_refresh_starts_from_nothing(spark, scratch):
    dictionary = spark.createDataFrame([("gol", None, ["masuk"], None, [], [], [], [])],
                                       "word string, stemmed_word string, definitions array<string>, part_of_speech string, contexts array<string>, "
                                       "synonyms array<string>, antonyms array<string>, derived_words array<string>")
    senses = spark.createDataFrame([], "synset_id string, lemma string, lang string, gloss string")
    links = spark.createDataFrame([], "src_synset string, kind string, dst_synset string")
    state = LexiconState(spark, scratch, LexiconSources(dictionary, senses, links), Models(None, lambda w: ("4 stars", 0.5)), senses)
    batches = spark.createDataFrame([(1, ["ali"]), (2, []), (3, ["gol", "ali"])], "doc_id bigint, final_tokens array<string>")
    assert [state.apply_batch(batches.where(F.col("doc_id") == i), i) for i in (1, 2, 3)] == [1, 0, 1]
    assert [r.name for r in state.graph.word_vertices().collect()] == ["gol"] and state.lexicon().count() == 1


def test_append_to_an_empty_corpus(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a/1", datetime(2024, 5, 1), 200, PAGE)], "page_id bigint, url string, fetched_at timestamp, http_status int, html string")
    assert [(r.url, r.content, r.batch_id) for r in corpus.append_articles(spark, pages, datetime(2024, 1, 1), scratch).collect()] == [("http://a/1", "isi", 1)]
    assert corpus.append_articles(spark, pages.limit(0), datetime(2024, 1, 1), f"{scratch}/none").count() == 0


def test_summariser_is_set_up_and_asked_in_batches(spark):
    class Model:
        ready = False

        def setup(self):
            self.ready = True

        def __call__(self, text, min_length, max_length):
            raise ValueError("one by one")

        def predict_batch(self, texts, min_length, max_length):
            assert self.ready
            return [t[:max_length] for t in texts]

    texts = spark.createDataFrame([("abcdef",), ("xyz",)], "t string")
    assert {tuple(r) for r in inference.summarize_texts(texts, "t", Model(), 1, 3).collect()} == {("abcdef", "abc"), ("xyz", "xyz")}


def test_page_text_rules():
    assert list(parse("<p>satu<!-- x -->dua\r\ntiga\r</p>").root.strings()) == ["satu", "dua\ntiga\n"]
    page = ('<table><tr><th>Tesaurus</th></tr><tr><td><span> batu </span></td></tr></table>'
            '<div class="panel-body"><div id="1">a<!-- -->b</div></div><table class="info"><tr><td><font>[kata2 kerja]</font></td></tr></table>')
    fields = dictionary_page_fields(page)
    assert (fields["stemmed_word"], fields["raw_pos"], fields["definitions"]) == ("batu", "kerja", ["a b"])


def test_round_trips_keep_odd_texts(spark, scratch):
    articles = spark.createDataFrame([("u", "a\rb", "x\r\ny"), ("v", "", "")], "url string, title string, content string")
    archive.write_article_archive(articles, f"{scratch}/archive")
    assert {tuple(r) for r in archive.scan_article_archive(spark, f"{scratch}/archive").collect()} == {("u", "a\rb", "x\r\ny"), ("v", "", "")}
    gold = spark.createDataFrame([("a", ""), ("b", None), ("", 'x "y"\nz')], "sentence string, reference_summary string")
    csvio.write_gold_summaries(gold, f"{scratch}/gold")
    assert {tuple(r) for r in csvio.scan_gold_summaries(spark, f"{scratch}/gold").collect()} == {("a", ""), ("b", None), ("", 'x "y"\nz')}


def test_a_report_that_becomes_empty_loses_its_rows(spark, scratch):
    def store(rows, names):
        reports.write_reports(spark.createDataFrame(rows, "report string, item string, value double"), scratch, names)
        return {tuple(r) for r in reports.read_reports(spark, scratch).collect()}

    assert len(store([("a", "x", 1.0), ("b", "y", 2.0)], ["a", "b"])) == 2
    assert store([], ["a"]) == {("b", "y", 2.0)}


def test_utc_text_in_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(F.timestamp_seconds(F.lit(1710037800)).alias("t")).select(utc_text("t"), utc_date("t").cast("string")).first()
        assert tuple(row) == ("2024-03-10T02:30:00", "2024-03-10")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
