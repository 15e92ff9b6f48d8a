"""Hand-worked cases for cleaning, records, tokens, word lists and corpus figures."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kosakata.functions import text as tx
from kosakata.functions.wordsets import WordList
from kosakata.operators import quality, tokens, vocabulary
from kosakata.sources.messages import article_records


def clean(spark, s):
    return spark.createDataFrame([(s,)], "v string").select(tx.clean_line("v").alias("c")).first().c


def test_clean_line_cases(spark):
    assert clean(spark, "Title: Kanak-Kanak menang 2-1, minit ke-63!") == "kanak-kanak menang minit ke"
    assert clean(spark, "tamat.Esok café a--b") == "tamatesok caf ab"
    assert clean(spark, "lihat http://example.org/a") == "lihat httpexampleorga"
    assert clean(spark, "URL: https://example.org/a") == ""
    assert clean(spark, "Content:") == ""
    assert clean(spark, "-" * 80) == ""
    assert clean(spark, "baca www.berita.example/1 sekarang") == "baca sekarang"
    assert clean(spark, "subtitle titles title-x") == "subtitle titles x"


def messages(spark, rows):
    """Article topic rows ``(offset, published_at, value)`` from (url, title, content) triples."""
    data = [(i, f"2024-01-0{1 + i % 9} 00:00:00", None if v is None else json.dumps(v) if isinstance(v, dict) else v)
            for i, v in enumerate(rows)]
    return spark.createDataFrame(data, "msg_offset bigint, published_at string, value string").withColumn(
        "published_at", F.to_timestamp("published_at"))


def lists(spark, stop, english):
    return WordList.of(spark, stop), WordList.of(spark, english)


def test_article_records_drop_bad_messages_and_copies(spark):
    df = messages(spark, [
        {"url": "u1", "title": None, "content": "a"},
        '{"url": "u2", "title": "t", "cont',  # truncated on purpose
        None,
        {"title": "t", "content": "x"},
        {"url": "u5", "title": "t", "content": "y", "source": "extra"},
    ])
    df = df.unionByName(df.where("msg_offset = 0"))
    got = sorted((r.doc_id, r.url, r.title) for r in article_records(df).collect())
    assert got == [(0, "u1", None), (4, "u5", "t")]


def test_assemble_records_blank_lines_end_records(spark):
    recs = spark.createDataFrame([(1, "u", "t", "a\n b \n\n \n\nc\n")], "doc_id bigint, url string, title string, content string")
    got = [(r.record_no, r.text) for r in tokens.assemble_records(recs).orderBy("record_no").collect()]
    assert got == [(1, "URL: u Title: t"), (2, "Content: a b"), (3, "c")]


def test_token_arrays_and_funnel_example(spark):
    recs = spark.createDataFrame([(7, "https://e.example/7", None, "bola dan goal bola dan gol")],
                                 "doc_id bigint, url string, title string, content string")
    stop, eng = lists(spark, ["dan"], ["goal", "dan"])
    r = tokens.token_records(recs, stop, eng).first()
    assert r.tokens == ["bola", "dan", "goal", "bola", "dan", "gol"]
    assert r.deduplicated_tokens == ["bola", "dan", "goal", "gol"]
    assert r.stop_tokens == ["dan"]
    assert r.minus_tokens == ["bola", "goal", "bola", "gol"]
    assert r.final_tokens == ["bola", "gol"]
    arrays = tokens.token_records(recs, stop, eng)
    f = quality.token_funnel(arrays, stop, eng).first()
    assert (f.original, f["distinct"], f.stop, f.english, f.final) == (6, 4, 1, 1, 2)
    dups = sorted((d.stage, d.token, d["count"]) for d in quality.duplicate_tokens(arrays).collect())
    assert dups == [("minus_tokens", "bola", 2), ("tokens", "bola", 2), ("tokens", "dan", 2)]


def test_join_fallback_equals_inline_lists(spark):
    recs = spark.createDataFrame([(1, "u", "T", "bola dan goal bola dan gol"), (2, "v", None, "gol dan x")],
                                 "doc_id bigint, url string, title string, content string")
    stop, eng = lists(spark, ["dan", "x"], ["goal", "dan"])
    inline = {r.doc_id: r.asDict() for r in tokens.token_arrays(recs, stop, eng, ("url",)).collect()}
    big_stop, big_eng = WordList(stop.words, limit=0), WordList(eng.words, limit=0)
    joined = {r.doc_id: r.asDict() for r in tokens.token_arrays(recs, big_stop, big_eng, ("url",)).collect()}
    assert inline == joined and joined[1]["url"] == "u"


def test_fill_missing_and_missing_count(spark):
    recs = spark.createDataFrame([(1, "https://e.example/1", "123", "!!"), (2, "https://e.example/2", None, "bola")],
                                 "doc_id bigint, url string, title string, content string")
    stop, eng = lists(spark, [], [])
    arrays = tokens.token_arrays(recs, stop, eng)
    assert tokens.missing_token_count(arrays).first().missing == 1
    got = {r.doc_id: r.tokens for r in tokens.fill_missing_tokens(arrays).collect()}
    assert got == {1: ["missing"], 2: ["bola"]}


def test_funnel_does_not_depend_on_partitioning(spark, sf001):
    from kosakata.jobs.dataset import DataSet

    ds = DataSet(spark, sf001)
    base = quality.token_funnel(ds.token_records, ds.stopwords, ds.english).first()
    spread = ds.arrays_of(ds.records.repartition(13, "url")).where("has_lines")
    again = quality.token_funnel(spread, ds.stopwords, ds.english).first()
    assert base == again
    assert base["distinct"] == base.stop + base.english + base.final


def test_vocabulary_append_is_idempotent(spark, scratch):
    stop, eng = lists(spark, [], [])
    first = spark.createDataFrame([(1, "https://e.example/1", None, "a")], "doc_id bigint, url string, title string, content string")
    batch = spark.createDataFrame([(5, "https://e.example/5", None, "a b b")], "doc_id bigint, url string, title string, content string")
    table = vocabulary.vocabulary_table(spark, f"{scratch}/vocabulary")
    table.write_batch(vocabulary.build_vocabulary(tokens.token_records(first, stop, eng)), 0)
    arrays = tokens.token_records(batch, stop, eng)
    assert vocabulary.append_vocabulary(table, arrays, 1) == (1, 2)
    assert vocabulary.append_vocabulary(table, arrays, 1) == (0, 2)
    rows = sorted((r.word, r.batch_id, r.first_doc, r.first_pos) for r in table.read().collect())
    assert rows == [("a", 0, 1, 0), ("b", 1, 5, 1)]
    pending = vocabulary.pending_words(table.read(), 0).collect()
    assert [(p.word, p.order_no) for p in pending] == [("b", 1)]


def test_row_numbers_follow_the_order_across_partitions(spark):
    from kosakata.functions.ordering import with_row_number

    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(9)
    got = [(r.k, r.n) for r in with_row_number(df, ["k"], "n").orderBy("n").collect()]
    assert got == [(i, i + 1) for i in range(1000)]


def test_normalize_search_term(spark):
    df = spark.createDataFrame([("Kanak-Kanak!",), ("  GOL? ",), ("ｇｏｌ",), ("café",), ("",)], "t string")
    got = [r.n for r in df.select(tx.normalize_search_term("t").alias("n")).collect()]
    assert got == ["kanakkanak", "gol", "ｇｏｌ", "café", ""]


def test_split_sentences(spark):
    df = spark.createDataFrame([("A b. C 2.5 d!  E.F g h?\nI",)], "c string")
    assert df.select(tx.split_sentences("c").alias("s")).first().s == ["A b.", "C 2.5 d!", "E.F g h?", "I"]


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(0.5,), (-0.2,), (0.0,), (-0.0,), (float("nan"),), (None,)], "s double")
    got = [r.l for r in df.select(tx.word_sentiment_label("s").alias("l")).collect()]
    assert got == ["Positive", "Negative", "Neutral", "Neutral", None, None]
    df = spark.createDataFrame([(0.05,), (0.049,), (-0.05,)], "s double")
    got = [r.l for r in df.select(tx.sentence_sentiment_label("s").alias("l")).collect()]
    assert got == ["Positive", "Neutral", "Negative"]
