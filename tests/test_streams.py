"""Streams equal their batch forms, also when stopped and resumed from the checkpoint."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from kosakata.sources.messages import article_records, decode_articles
from kosakata.sources.tables import read_table
from kosakata.streaming import articles, runner, searches
from kosakata.streaming.deliveries import add_to_ranges

from compare import assert_same_rows


def _split_topic(spark, df, folder, parts):
    """Write the topic as ``parts`` files ordered by offset, returning their folders."""
    bounds = df.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.where((F.col("msg_offset") >= lo + i * step) & (F.col("msg_offset") < lo + (i + 1) * step))
        path = f"{folder}/part-{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_word_counts_resume_equals_batch(spark, sf001, scratch):
    topic = read_table(spark, sf001, "search_messages")
    parts = _split_topic(spark, topic, f"{scratch}/parts", 3)
    live = f"{scratch}/topic"
    _copy_into(spark, parts[0], live)
    _copy_into(spark, parts[1], live)

    def run():
        parsed = searches.parsed_searches(runner.file_stream(spark, live, max_files_per_trigger=1))
        runner.run_available(searches.write_running_counts(
            parsed, lambda messages: searches.count_by(messages, keys), f"{scratch}/counts", f"{scratch}/checkpoint"
        ))

    keys = ["searched_word", "sentiment_label"]
    run()
    _copy_into(spark, parts[2], live)
    _copy_into(spark, parts[0], live)  # the whole first part is delivered again, very late
    run()
    got = searches.read_running_counts(spark, f"{scratch}/counts", keys).collect()
    expected = searches.search_counts(searches.parsed_searches(topic), ["searched_word", "sentiment_label"]).collect()
    cols = ["searched_word", "sentiment_label", "count"]
    assert_same_rows([r.asDict() for r in got], [r.asDict() for r in expected], cols)
    assert sum(r["count"] for r in got) == topic.select("msg_offset").distinct().count()


def test_each_trigger_stores_what_changed(spark, sf001, scratch):
    topic = read_table(spark, sf001, "search_messages")
    parts = _split_topic(spark, topic, f"{scratch}/parts", 3)
    live = f"{scratch}/topic"
    for part in parts:
        _copy_into(spark, part, live)
    parsed = searches.parsed_searches(runner.file_stream(spark, live, max_files_per_trigger=1))
    runner.run_available(searches.write_running_counts(
        parsed, lambda messages: searches.count_by(messages, ["sentiment_label"]), f"{scratch}/upd", f"{scratch}/ck-upd"
    ))
    got = searches.read_running_counts(spark, f"{scratch}/upd", ["sentiment_label"]).collect()
    expected = searches.search_counts(searches.parsed_searches(topic), ["sentiment_label"]).collect()
    assert_same_rows([r.asDict() for r in got], [r.asDict() for r in expected], ["sentiment_label", "count"])
    assert spark.read.parquet(f"{scratch}/upd").select("epoch").distinct().count() == 3


def test_ranges_remember_every_number():
    rng = np.random.default_rng(1)
    starts = ends = np.array([], np.int64)
    seen: set[int] = set()
    for _ in range(60):
        numbers = np.unique(rng.integers(0, 400, rng.integers(0, 30)))
        starts, ends, new = add_to_ranges(starts, ends, numbers)
        assert set(numbers[new].tolist()) == set(numbers.tolist()) - seen
        seen |= set(numbers.tolist())
        assert {n for a, b in zip(starts, ends) for n in range(a, b + 1)} == seen
        assert (starts[1:] > ends[:-1] + 1).all()
    starts, ends, _ = add_to_ranges(starts, ends, np.arange(500))
    assert (starts.tolist(), ends.tolist()) == ([0], [499])


def test_partitions_have_numbers_of_their_own(spark, scratch):
    rows = [(p, n, f"{p}-{n}", None) for p in (0, 1) for n in range(3000)] * 2 + [(1, None, "tanpa nombor", None)] * 2
    schema = "partition int, offset bigint, searched_word string, sentiment_label string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/topic")
    stream = runner.file_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
    runner.run_available(searches.write_running_counts(
        stream, lambda messages: searches.count_by(messages, ["searched_word"]), f"{scratch}/counts", f"{scratch}/checkpoint"
    ))
    counts = searches.read_running_counts(spark, f"{scratch}/counts", ["searched_word"]).collect()
    assert len(counts) == 6001 and {r["count"] for r in counts} == {1}


PROFILES = ("word string, part_of_speech string, sentiment_label string, derived_words array<string>, "
            "synonyms array<string>, antonyms array<string>, context array<string>")


def test_a_search_is_published_once(spark, scratch):
    profiles = spark.createDataFrame([("gol", "NOUN", None, [], ["bola"], [], [])], PROFILES)
    live = f"{scratch}/terms"

    def type_in(*searches_):
        at = F.to_timestamp(F.lit("2024-03-01 10:00:00"))
        rows = spark.createDataFrame(searches_, "search_id bigint, term string").withColumn("searched_at", at)
        rows.coalesce(1).write.mode("append").parquet(live)

    def publish():
        return searches.publish_search_events(runner.file_stream(spark, live), profiles, f"{scratch}/out").collect()

    type_in((3, "tiada"), (4, None))
    assert publish() == []
    type_in((1, "Gol!"), (1, "Gol!"), (2, "gol"))
    assert len(publish()) == 2
    type_in((2, "gol"), (5, "gol"))
    events = publish()
    assert sorted(r.search_id for r in events) == [1, 2, 5]
    assert {r.timestamp for r in events} == {"2024-03-01T10:00:00"}
    topic = spark.read.parquet(f"{scratch}/out/topic").collect()
    assert sorted(r.search_id for r in topic) == [1, 2, 5] and all(r.key is None for r in topic)
    assert json.loads(topic[0].value) == {
        "timestamp": "2024-03-01T10:00:00", "searched_word": "gol", "part_of_speech": "NOUN", "sentiment_label": None,
        "derived_words": [], "synonyms": ["bola"], "antonyms": [], "context": [],
    }


def test_json_messages_are_read_whole(spark):
    # Made-up messages: only the first three are one JSON object each.
    values = ['{"url": "a", "content": "c", "title": "x", "title": "y"}', ' {"url": "b", "content": "", "title": 5}',
              '{"url": "c", "content": "c", "more": {"k": 1, "k": 2}}', '{"url": "d", "content": "c"} x',
              '{"url": "e", "content": "c"},{"url": "f", "content": "c"}', '{"url": "g", "content": "c"}] [{"url": "h"}',
              '[{"url": "i", "content": "c"}]', '{"url": "j", "content": "c"', "{'url': 'k', 'content': 'c'}", "null", "", None]
    messages = spark.createDataFrame(list(enumerate(values)), "msg_offset bigint, value string")
    got = sorted((r.url, r.title) for r in decode_articles(messages).collect())
    assert got == [("a", "y"), ("b", None), ("c", None)]


def test_grouping_sets_equal_the_three_counts(spark, sf001):
    from kosakata.jobs import streams

    allc = streams.running_search_counts(spark, sf001)
    parsed = searches.parsed_searches(read_table(spark, sf001, "search_messages"))
    for grouping, keys in (("word", ["searched_word"]), ("label", ["sentiment_label"]),
                           ("word_label", ["searched_word", "sentiment_label"])):
        got = allc.where(F.col("grouping") == grouping).select(*keys, "count").collect()
        expected = searches.search_counts(parsed, keys).collect()
        assert_same_rows([r.asDict() for r in got], [r.asDict() for r in expected], keys + ["count"])


def test_article_stream_resume_equals_batch(spark, sf001, scratch):
    topic = read_table(spark, sf001, "article_messages")
    parts = _split_topic(spark, topic, f"{scratch}/parts", 2)
    live = f"{scratch}/topic"
    _copy_into(spark, parts[0], live)

    def run():
        stream = decode_articles(runner.file_stream(spark, live))
        runner.run_available(
            stream.writeStream.format("parquet").option("path", f"{scratch}/records")
            .option("checkpointLocation", f"{scratch}/checkpoint").outputMode("append")
        )

    run()
    _copy_into(spark, parts[1], live)
    run()
    run()
    got = articles.read_article_records(spark, f"{scratch}/records").collect()
    expected = article_records(topic).collect()
    cols = ["doc_id", "url", "title", "content"]
    assert_same_rows([r.asDict() for r in got], [r.asDict() for r in expected], cols)


def test_search_events_skip_misses(spark):
    terms = spark.createDataFrame([(1, "Gol!"), (2, "gol"), (3, "zzz"), (4, None)], "search_id bigint, term string").withColumn(
        "searched_at", F.to_timestamp(F.lit("2024-03-01 10:00:00")))
    profiles = spark.createDataFrame([("gol", "NOUN", "Positive", [], ["bola"], [], [])],
                                     "word string, part_of_speech string, sentiment_label string, derived_words array<string>, "
                                     "synonyms array<string>, antonyms array<string>, context array<string>")
    events = searches.search_events(terms, profiles)
    got = sorted((r.search_id, r.searched_word, r.timestamp) for r in events.collect())
    assert got == [(1, "gol", "2024-03-01T10:00:00"), (2, "gol", "2024-03-01T10:00:00")]
    counts = {r.searched_word: r["count"] for r in events.groupBy("searched_word").count().collect()}
    assert counts == {"gol": 2}
    value = searches.event_json(events).first().value
    assert '"antonyms":[]' in value and '"synonyms":["bola"]' in value


def test_unparseable_search_message_counts_under_null(spark):
    # A made-up non-JSON message next to a valid one.
    msgs = spark.createDataFrame(
        [(1, "not json"), (2, '{"timestamp": "2024-01-01T00:00:00", "searched_word": "gol", "sentiment_label": "Positive"}'),
         (2, '{"timestamp": "2024-01-01T00:00:00", "searched_word": "gol", "sentiment_label": "Positive"}')],
        "msg_offset bigint, value string").withColumn("received_at", F.current_timestamp())
    got = {r.searched_word: r["count"] for r in searches.search_counts(searches.parsed_searches(msgs), ["searched_word"]).collect()}
    assert got == {None: 1, "gol": 1}
