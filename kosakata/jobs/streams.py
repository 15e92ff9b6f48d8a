"""Queries over the topics, run as Structured Streaming jobs over the stored topic files.

Each stream runs with an available-now trigger and a checkpoint folder in a
new run folder, then its sink is read back as the final result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kosakata.jobs.dataset import DataSet
from kosakata.plans import corpus
from kosakata.sources.messages import parse_search_events
from kosakata.sources.tables import read_table
from kosakata.streaming import articles, runner, searches
from kosakata.workspace import run_folder


def _topic(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_articles(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "article_stream")
    stream = articles.decode_article_stream(runner.file_stream(spark, _topic(folder, "article_messages")))
    runner.run_available(
        stream.writeStream.format("parquet").option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/checkpoint").outputMode("append")
    )
    return articles.read_article_records(spark, f"{out}/records")


def publish_articles(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, "news_pages")
    out = run_folder(spark, "publish_articles")
    built = corpus.store_corpus(corpus.build_article_corpus(pages), out)
    articles.publish_articles(built, path=f"{out}/topic")
    return spark.read.parquet(f"{out}/topic").select("url", "value")


def stream_parse_searches(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "search_parse")
    stream = searches.parsed_searches(runner.file_stream(spark, _topic(folder, "search_messages")))
    runner.run_available(
        stream.writeStream.format("parquet").option("path", f"{out}/parsed")
        .option("checkpointLocation", f"{out}/checkpoint").outputMode("append")
    )
    return spark.read.parquet(f"{out}/parsed").dropDuplicates(["msg_offset"]).select(
        "msg_offset", "event_timestamp", "searched_word", "sentiment_label"
    )


def _running_counts(spark: SparkSession, folder: str, keys: list[str], count: Callable | None = None) -> DataFrame:
    out = run_folder(spark, "search_counts")
    parsed = searches.parsed_searches(runner.file_stream(spark, _topic(folder, "search_messages")))
    count = count or (lambda messages: searches.count_by(messages, keys))
    runner.run_available(searches.write_running_counts(parsed, count, f"{out}/counts", f"{out}/checkpoint"))
    return searches.read_running_counts(spark, f"{out}/counts", keys)


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _running_counts(spark, folder, ["searched_word"])


def stream_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _running_counts(spark, folder, ["sentiment_label"])


def stream_word_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _running_counts(spark, folder, ["searched_word", "sentiment_label"])


def running_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per word, per label and per word and label from one streaming query."""
    return _running_counts(spark, folder, ["grouping", "searched_word", "sentiment_label"], searches.count_all)


def approx_distinct_search_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day distinct-word estimates: one HyperLogLog sketch per day, merged per task."""
    parsed = searches.parsed_searches(read_table(spark, folder, "search_messages"))
    return searches.approx_distinct_words_per_day(parsed)


def stream_approx_distinct_search_words(spark: SparkSession, folder: str) -> DataFrame:
    """The same estimates kept as streaming sketch state over the topic (one sketch per day)."""
    out = run_folder(spark, "distinct_words")
    parsed = searches.parsed_searches(runner.file_stream(spark, _topic(folder, "search_messages")))
    runner.run_available(
        searches.approx_distinct_words_per_day(parsed).writeStream.outputMode("complete")
        .foreachBatch(runner.epoch_partitions(f"{out}/days")).option("checkpointLocation", f"{out}/checkpoint")
    )
    return runner.read_latest_epoch(spark, f"{out}/days").select("day", "distinct_words")


def normalize_search_term(spark: SparkSession, folder: str) -> DataFrame:
    return searches.normalize_search_terms(read_table(spark, folder, "search_terms"))


def localize_pos_tags(spark: SparkSession, folder: str) -> DataFrame:
    events = parse_search_events(DataSet(spark, folder).table("search_messages"))
    return searches.localize_pos_tags(events)
