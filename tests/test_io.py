"""Round trips of the archive, CSV exports and text outputs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kosakata.sources import archive, csvio, textio
from kosakata.streaming.articles import article_messages

from compare import assert_same_rows

ARTICLES = [
    # Made-up articles with quotes, blank paragraphs, non-ASCII text and a content line starting with 'URL:'.
    ("https://e.example/1/a", "Gol \"indah\" café", "Satu.\n\nDua, tiga.\nURL: tidak"),
    ("https://e.example/2/b", "No title found", ""),
    ("https://e.example/3/c", "Tajuk", "Baris\nakhir\n"),
]


def articles_df(spark):
    return spark.createDataFrame(ARTICLES, "url string, title string, content string")


def test_archive_round_trip(spark, scratch):
    path = f"{scratch}/archive"
    archive.write_article_archive(articles_df(spark), path, "overwrite")
    got = [r.asDict() for r in archive.scan_article_archive(spark, path).collect()]
    assert_same_rows(got, [dict(zip(("url", "title", "content"), a)) for a in ARTICLES], ["url", "title", "content"])
    archive.write_article_archive(articles_df(spark).limit(1), path, "append")
    assert archive.scan_article_archive(spark, path).count() == 4
    urls = {r.url for r in archive.scan_crawled_urls(spark, path).collect()}
    assert urls == {a[0] for a in ARTICLES} | {"tidak"}


def test_archive_lines_end_only_at_newlines(spark, scratch):
    # A made-up article whose content holds a carriage return before a 'URL:' text.
    df = spark.createDataFrame([("https://e.example/9", "T", "a\rURL: https://x.example/2")],
                               "url string, title string, content string")
    archive.write_article_archive(df, f"{scratch}/a", "overwrite")
    assert {r.url for r in archive.scan_crawled_urls(spark, f"{scratch}/a").collect()} == {"https://e.example/9"}
    assert archive.scan_article_archive(spark, f"{scratch}/a").first().content == "a\rURL: https://x.example/2"


def test_crawled_urls_of_missing_archive_is_empty(spark, scratch):
    assert archive.scan_crawled_urls(spark, f"{scratch}/nothing-here").count() == 0


def test_gold_csv_round_trip_with_quoted_newlines(spark, scratch):
    # Made-up gold rows: a multi-line sentence, doubled quotes, a comma and a NULL summary.
    rows = [("Baris satu\nbaris dua.", "Ringkas \"ya\", tidak"), ("Kalimat biasa.", None), ("Émile menang!", "Émile")]
    df = spark.createDataFrame(rows, "sentence string, reference_summary string")
    csvio.write_gold_summaries(df, f"{scratch}/gold")
    got = [r.asDict() for r in csvio.scan_gold_summaries(spark, f"{scratch}/gold").collect()]
    assert_same_rows(got, [dict(zip(("sentence", "reference_summary"), r)) for r in rows], ["sentence", "reference_summary"])


def test_gold_csv_without_sentence_column_fails(spark, scratch):
    spark.createDataFrame([("a",)], "text string").write.option("header", "true").csv(f"{scratch}/bad")
    try:
        csvio.scan_gold_summaries(spark, f"{scratch}/bad")
    except ValueError:
        return
    raise AssertionError("expected a ValueError for a file without a sentence column")


def test_lexicon_csv_round_trip(spark, scratch):
    lexicon = spark.createDataFrame(
        [("gol", "gol", ["satu; dua", "tiga"], "-", ["a"], ["b", "c"], [], ["bergol"], [], [], [], [], 0.4, "Positive"),
         ("bola", None, ["x\ny"], "kata nama", [], [], [], [], ["h"], [], [], [], None, None)],
        "word string, stemmed_word string, definitions array<string>, part_of_speech string, contexts array<string>, "
        "synonyms array<string>, antonyms array<string>, derived_words array<string>, hypernyms array<string>, "
        "hyponyms array<string>, meronyms array<string>, holonyms array<string>, sentiment_score double, "
        "sentiment_label string")
    cells = {r.word: r for r in csvio.write_lexicon_csv(lexicon, f"{scratch}/lex").collect()}
    assert cells["gol"].definitions == "satu, dua, tiga" and cells["gol"].part_of_speech is None
    header = spark.read.text(f"{scratch}/lex").first().value
    assert header.startswith("Word,Stemmed Word,Definitions,Part of Speech") and header.endswith("Sentimental_Label")
    back = {r.word: r for r in csvio.scan_lexicon_csv(spark, f"{scratch}/lex").collect()}
    assert back["gol"].synonyms == ["b", "c"] and back["gol"].antonyms == [] and back["gol"].sentiment_score == 0.4
    assert back["bola"].definitions == "x\ny" and back["bola"].sentiment_score is None
    assert back["bola"].part_of_speech == "kata nama" and back["bola"].hypernyms == ["h"]


def test_token_export_single_sorted_file(spark, scratch):
    words = spark.createDataFrame([("b",), ("a",), ("ç",), ("c",)], "word string").repartition(3)
    textio.export_tokens(words, f"{scratch}/tokens", single_sorted_file=True)
    assert [r.value for r in spark.read.text(f"{scratch}/tokens").collect()] == ["a", "b", "c", "ç"]
    textio.export_tokens(words.limit(1), f"{scratch}/tokens")
    assert spark.read.text(f"{scratch}/tokens").count() == 1


def test_published_messages_have_exactly_three_keys(spark):
    df = articles_df(spark).unionByName(spark.createDataFrame([("https://e.example/4", None, "x")], "url string, title string, content string"))
    msgs = {r.url: json.loads(r.value) for r in article_messages(df).select("url", "value").collect()}
    assert set(msgs) == {"https://e.example/1/a", "https://e.example/3/c", "https://e.example/4"}
    assert all(set(v) == {"url", "title", "content"} for v in msgs.values())
    assert msgs["https://e.example/4"]["title"] is None
    assert article_messages(df).where(F.col("key").isNotNull()).count() == 0


def test_sentence_results_round_trip(spark, scratch):
    # Made-up sentence results, one with a quoted newline.
    rows = [("Baik\nsekali.", "baik", 0.5, 0.5, 0.0, 0.6, "Positive"), ("Tiada, apa.", "apa", 0.0, 1.0, 0.0, 0.0, "Neutral")]
    df = spark.createDataFrame(rows, csvio.SENTENCE_RESULTS_SCHEMA)
    csvio.write_sentence_results(df, f"{scratch}/results")
    back = csvio.scan_sentence_results(spark, f"{scratch}/results").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
