"""The article topic: decoding it into article records, publishing to it, and
keeping the lexicon current from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.operators.monitoring import current_versions
from kosakata.sources.messages import broker_messages, decode_articles
from kosakata.streaming import runner


def article_messages(corpus: DataFrame) -> DataFrame:
    """``(url, key, value)``: one JSON message per article with content; the key is NULL."""
    return corpus.where(F.col("content") != "").select(
        "url",
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct("url", "title", "content"), {"ignoreNullFields": "false"}).alias("value"),
    )


def publish_articles(corpus: DataFrame, path: str | None = None, kafka: dict | None = None) -> DataFrame:
    """Send the article messages to Kafka (``kafka`` holds the writer options) or to JSON files at ``path``."""
    msgs = article_messages(corpus)
    if kafka is not None:
        msgs.select("key", F.encode("value", "UTF-8").alias("value")).write.format("kafka").options(**kafka).save()
    elif path is not None:
        msgs.select("key", "value", "url").write.mode("overwrite").parquet(path)
    return msgs.select("url", "value")


def decode_article_stream(messages: DataFrame) -> DataFrame:
    """Article records from a message stream; copies are removed when the records are read."""
    return decode_articles(messages)


def read_article_records(spark, path: str) -> DataFrame:
    """The final article records written by an article stream: one per offset."""
    return spark.read.parquet(path).dropDuplicates(["doc_id"])


def lexicon_refresh_batches(to_arrays: Callable[[DataFrame], DataFrame], state) -> Callable:
    """A ``foreachBatch`` function applying each micro-batch of article records to ``state``.

    ``to_arrays`` turns records into token arrays (with the word lists); the
    batch number is the epoch plus one, so a replayed epoch rewrites its own
    partitions and adds nothing.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        records = batch.dropDuplicates(["doc_id"])
        state.apply_batch(to_arrays(records), epoch_id + 1)

    return apply


VERSION_ORDER = ("published_at", "offset", "partition")


def ingest_articles(records: DataFrame, folder: str) -> DataFrame:
    """Take a stream of broker records and return the current version of each article.

    ``records`` has the broker's ``partition``, ``offset``, ``timestamp`` and binary
    ``value``. Each micro-batch stores its latest message per URL under its own
    partition; reading takes the latest of all, so late, repeated and replayed
    messages change nothing. The stream resumes from its checkpoint under ``folder``.
    """
    store = runner.epoch_partitions(f"{folder}/articles")
    articles = decode_articles(broker_messages(records, "published_at")).drop("doc_id")
    runner.run_available(
        articles.writeStream.foreachBatch(lambda batch, epoch: store(current_versions(batch, *VERSION_ORDER), epoch))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    stored = records.sparkSession.read.schema(articles.schema).parquet(f"{folder}/articles")
    return current_versions(stored, *VERSION_ORDER).select("url", "title", "content", *VERSION_ORDER[:1], "partition", "offset")
