"""Monitoring figures on small hand-worked inputs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from kosakata.operators import monitoring
from kosakata.streaming import articles


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_current_version_and_article_sentiment(spark):
    records = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), "u", "lama", "x"), (3, datetime(2024, 1, 2), "u", None, "y"),
         (2, datetime(2024, 1, 2), "u", "seri", "z"), (4, datetime(2024, 1, 1), "v", "lain", "")],
        "doc_id bigint, published_at timestamp, url string, title string, content string")
    current = monitoring.current_versions(records, "published_at", "doc_id")
    assert {(r.url, r.doc_id, r.title) for r in current.collect()} == {("u", 3, None), ("v", 4, "lain")}
    polarity = spark.createDataFrame(
        [(3, "Positive", 0.5), (3, "Neutral", 0.0), (3, "Negative", -0.2), (1, "Negative", -0.9)],
        "doc_id bigint, sentiment_category string, compound_score double")
    found = monitoring.article_sentiment(current, polarity).collect()
    assert [(r.url, r.sentences, r.positive_sentences, r.negative_sentences, round(r.mean_compound, 3), r.sentiment) for r in found] == [
        ("u", 3, 1, 1, 0.1, "Positive")]


def test_unmet_searches(spark):
    searches = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), 7, "Gool!"), (2, datetime(2024, 1, 3), 7, "gool"), (3, datetime(2024, 1, 2), 8, " GOL "),
         (4, datetime(2024, 1, 2), 8, "!?"), (5, datetime(2024, 1, 2), 8, None), (6, datetime(2024, 1, 2), 9, "baru")],
        "search_id bigint, searched_at timestamp, session_id bigint, term string")
    lexicon, vocabulary = (spark.createDataFrame([(w,) for w in words], "word string") for words in (["gol"], ["gol", "baru"]))
    assert rows(monitoring.unmet_searches(searches, lexicon, vocabulary)) == [
        ("baru", 1, 1, datetime(2024, 1, 2), True), ("gool", 2, 1, datetime(2024, 1, 3), False)]


def test_coverage_by_month(spark):
    tokens = spark.createDataFrame(
        [(datetime(2024, 1, 31, 23), ["gol", "gol", "ali"]), (datetime(2024, 2, 1), ["ali"]), (datetime(2024, 3, 1), [])],
        "published_at timestamp, minus_tokens array<string>")
    lexicon = spark.createDataFrame([("gol",)], "word string")
    assert rows(monitoring.lexicon_coverage(tokens, lexicon)) == [(date(2024, 1, 1), 3, 2, 2 / 3, 1), (date(2024, 2, 1), 1, 0, 0.0, 1)]


def test_trending_searches(spark):
    events = [("2024-01-07T23:59:59", "a")] * 3 + [("2024-01-08T00:00:00", "a")] * 4 + [("2024-01-14T12:00:00", "b")] * 2
    events += [("2024-01-22T00:00:00", "b"), ("2024-02-30T00:00:00", "a"), ("2024-01-08 00:00:00", "a"), ("2024-01-08T00:00:00\n", "a"),
               ("2024-01-08T24:00:00", "a"), ("2024-01-08T00:00:00", None), (None, "a")]
    df = spark.createDataFrame(events, "event_timestamp string, searched_word string")
    assert rows(monitoring.trending_searches(df, 1)) == [
        (date(2024, 1, 1), 1, "a", 3, 0, 3), (date(2024, 1, 8), 1, "b", 2, 0, 2), (date(2024, 1, 22), 1, "b", 1, 0, 1)]
    assert (date(2024, 1, 8), 2, "a", 4, 3, 1) in rows(monitoring.trending_searches(df))


def test_audit(spark):
    lexicon = spark.createDataFrame(
        [("gol", ["satu Gol besar", "mata"], None, [" Jaring ", "gol", "jaring"], ["jaring"]),
         ("jaring", None, "Kata Nama", ["tiada maklumat", None, "pukat"], ["gol"])],
        "word string, definitions array<string>, part_of_speech string, synonyms array<string>, antonyms array<string>")
    assert rows(monitoring.lexicon_audit(lexicon)) == [
        ("gol", "circular_definition", "satu Gol besar"), ("gol", "no_part_of_speech", ""), ("gol", "one_way_synonym", "jaring"),
        ("gol", "self_relation", "gol"), ("gol", "synonym_and_antonym", "jaring")]


def test_word_sense_consistency(spark):
    sentences = spark.createDataFrame([("Gol, masuk jaring! gol",), ("rumput gol hijau",), ("gol",), ("golf",)], "sentence string")
    vocabulary = spark.createDataFrame([("gol",), ("ali",)], "word string")
    senses = spark.createDataFrame(
        [("1-n", "gol", "zsm", "Masuk jaring"), ("1-n", "gol", "zsm", "Masuk jaring"), ("2-n", "gol", "zsm", "padang hijau"),
         ("3-n", "gol", "eng", "gol"), ("4-n", "golf", "zsm", "golf")], "synset_id string, lemma string, lang string, gloss string")
    found = monitoring.word_sense_consistency(sentences, vocabulary, senses)
    assert rows(found) == [("gol", "2-n", 3, 2, 2, 2 / 3)]


def test_refresh_report(spark):
    articles = spark.createDataFrame(
        [(datetime(2024, 1, 5), "u", ["a", "b"]), (datetime(2024, 2, 5), "u", ["c"]), (datetime(2024, 3, 5), "v", ["b", "d"]),
         (datetime(2024, 3, 6), "w", [])], "published_at timestamp, url string, final_tokens array<string>")
    assert rows(monitoring.refresh_report(articles)) == [
        (0, date(2024, 1, 1), 1, 2, 2), (1, date(2024, 2, 1), 0, 0, 2), (2, date(2024, 3, 1), 2, 1, 3)]


def test_ingest_keeps_the_current_version(spark, scratch):
    def publish(*messages):
        data = [(p, o, datetime(2024, 1, day), value) for p, o, day, value in messages]
        spark.createDataFrame(data, "partition int, offset bigint, timestamp timestamp, value binary").coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    def ingest():
        stream = spark.readStream.schema("partition int, offset bigint, timestamp timestamp, value binary").parquet(f"{scratch}/topic")
        return {(r.url, r.title, r.content, r.published_at.day, r.partition, r.offset) for r in articles.ingest_articles(stream, scratch).collect()}

    # Both partitions have an offset 0.
    publish((0, 0, 2, b'{"url":"u","title":"a","content":"x"}'), (1, 0, 2, b'{"url":"v","content":""}'), (1, 1, 9, b"bukan json"), (0, 1, 1, None))
    assert ingest() == {("u", "a", "x", 2, 0, 0), ("v", None, "", 2, 1, 0)}
    publish((1, 2, 1, b'{"url":"u","title":"lewat","content":"y"}'), (1, 3, 3, b'{"url":"v","title":"b","content":"z"}'))
    assert ingest() == {("u", "a", "x", 2, 0, 0), ("v", "b", "z", 3, 1, 3)}
