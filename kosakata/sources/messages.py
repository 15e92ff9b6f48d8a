"""Decoding the message topics: articles and search events.

A topic is a DataFrame with an offset column, a broker time column and a
``value`` column holding UTF-8 JSON text. The same functions serve batch
reads of a stored topic and streaming reads (Kafka or files), since they only
use row-local expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_object(messages: DataFrame, fields: str) -> DataFrame:
    """Replace ``value`` by the ``fields`` of its JSON object; NULL when it is anything else.

    Of a repeated field the last one counts. The value is read as the first of two
    elements, so text after it, or a second value, is noticed.
    """
    pair = F.concat(F.lit("["), F.col("value"), F.lit(",{}]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = messages.withColumn("value", F.from_json(pair, f"array<struct<{fields}>>", strict))
    # A projection of its own: Catalyst keeps it apart, so the JSON is parsed once.
    return read.withColumn("value", F.when(F.size("value") == 2, F.col("value")[0]))


def _string_field(parsed: str, name: str) -> F.Column:
    """A field's text; NULL when it is missing, null or not a string."""
    field = F.col(parsed)[name]
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def decode_articles(messages: DataFrame) -> DataFrame:
    """Article records from ``(msg_offset, published_at, value)`` messages.

    A message gives a record only when its value is a JSON object with a
    ``url`` and a ``content`` that are strings; a ``title`` that is none is NULL.
    ``doc_id`` is the message offset; further columns of the messages are kept. Copies of a message are not removed here (see ``article_records``).
    """
    own = [c for c in messages.columns if c not in ("msg_offset", "value")]
    parsed = _with_object(messages, "url variant, title variant, content variant")
    fields = parsed.select(
        F.col("msg_offset").alias("doc_id"), *own, *(_string_field("value", f).alias(f) for f in ("url", "title", "content"))
    )
    return fields.where(F.col("url").isNotNull() & F.col("content").isNotNull())


def article_records(messages: DataFrame) -> DataFrame:
    """Decoded article records, one per message offset (redeliveries removed)."""
    return decode_articles(messages.dropDuplicates(["msg_offset"]))


def parse_search_events(messages: DataFrame) -> DataFrame:
    """One row per search message: offset, broker time and the event's text fields.

    Values that are NULL, not JSON, truncated or not an object give a row whose
    fields are all NULL; no row is filtered and no time rule applies. Further columns of
    the messages are kept.
    """
    texts = "timestamp string, searched_word string, sentiment_label string, part_of_speech string"
    own = [c for c in messages.columns if c != "value"]
    return _with_object(messages, texts).select(
        *own, F.col("value.timestamp").alias("event_timestamp"),
        "value.searched_word", "value.sentiment_label", "value.part_of_speech",
    )


def broker_messages(records: DataFrame, time: str = "received_at") -> DataFrame:
    """Topic messages from broker records ``(partition, offset, timestamp, value)`` with binary values.

    Offsets repeat in each partition, so ``msg_offset`` packs both: the offset in the
    upper bits, the partition in the lowest 16. ``time`` names the broker's time:
    ``published_at`` for articles, ``received_at`` for searches.
    """
    return records.select(
        (F.shiftleft(F.col("offset").cast("bigint"), 16) + F.col("partition")).alias("msg_offset"),
        F.col("timestamp").alias(time),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
    )


def kafka_topic(reader, servers: str, topic: str, time: str = "received_at", **options: str) -> DataFrame:
    """Read a Kafka topic as messages (see ``broker_messages``).

    ``reader`` is ``spark.read`` or ``spark.readStream``. Needs the Spark Kafka
    connector on the class path.
    """
    r = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        r = r.option(k, v)
    return broker_messages(r.load(), time)
