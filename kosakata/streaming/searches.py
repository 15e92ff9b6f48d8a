"""The search side: typed terms to search events, and running counts of events.

Running counts are kept as one small table of changes for each trigger, which readers
add up, so a reader always finds whole counts. Redelivered messages are recognised by the
ranges of message numbers seen (``streaming.deliveries``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.functions import text as tx
from kosakata.functions.posmaps import display_label, gold_label
from kosakata.sources.messages import parse_search_events
from kosakata.streaming import runner
from kosakata.streaming.deliveries import first_deliveries

PROFILE_FIELDS = ("part_of_speech", "sentiment_label", "derived_words", "synonyms", "antonyms", "context")
EVENT_SCHEMA = (
    "search_id bigint, timestamp string, searched_word string, part_of_speech string, sentiment_label string, "
    "derived_words array<string>, synonyms array<string>, antonyms array<string>, context array<string>"
)


def normalize_search_terms(terms: DataFrame, keep_hyphens: bool = False) -> DataFrame:
    """``(term, normalized)`` for each distinct non-NULL term."""
    return terms.where(F.col("term").isNotNull()).select("term").distinct().select(
        "term", tx.normalize_search_term("term", keep_hyphens).alias("normalized")
    )


def search_events(terms: DataFrame, profiles: DataFrame, keep_hyphens: bool = False) -> DataFrame:
    """One event per search whose normalised term is a profile word; misses emit nothing.

    ``terms`` has ``(search_id, searched_at, term)``; ``profiles`` is a static
    table from ``graph.word_profile``. Event time is the search time in UTC.
    """
    normal = terms.where(F.col("term").isNotNull()).select(
        "search_id", "searched_at", tx.normalize_search_term("term", keep_hyphens).alias("searched_word")
    )
    hits = normal.join(profiles.withColumnRenamed("word", "searched_word"), "searched_word", "inner")
    return hits.select(
        "search_id", tx.utc_text("searched_at").alias("timestamp"), "searched_word", *PROFILE_FIELDS
    )


def event_json(events: DataFrame) -> DataFrame:
    """``(search_id, value)``: the eight-field event as JSON, NULL fields written as null."""
    fields = ("timestamp", "searched_word") + PROFILE_FIELDS
    return events.select(
        "search_id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value")
    )


def publish_search_events(terms: DataFrame, profiles: DataFrame, folder: str, kafka: dict | None = None) -> DataFrame:
    """Answer a stream of typed terms and send one message for each search with a profile.

    ``terms`` has ``(search_id, searched_at, term)``. A search that is typed in again, in
    the same or a later batch, is answered once. Messages have no key; they go to the
    Kafka topic of the writer options ``kafka``, or to files at ``folder/topic``. Events
    are also stored and returned. The stream resumes from its checkpoint under
    ``folder``; after a crash the broker may get a batch's messages twice.

    The profile join runs inside ``foreachBatch``, where each micro-batch is a batch query
    with adaptive execution: a small profile table is broadcast and a hot search word is
    split by skew-join handling.
    """
    store_events, store_topic = (runner.epoch_partitions(f"{folder}/{name}") for name in ("events", "topic"))

    def send(batch: DataFrame, epoch: int) -> None:
        events = search_events(batch, profiles).persist()
        store_events(events, epoch)
        messages = event_json(events).withColumn("key", F.lit(None).cast("binary"))
        if kafka is None:
            store_topic(messages, epoch)
        else:
            messages.select("key", F.encode("value", "UTF-8").alias("value")).write.format("kafka").options(**kafka).save()
        events.unpersist()

    asked = first_deliveries(terms.select("search_id", "searched_at", "term"), "search_id")
    runner.run_available(asked.writeStream.foreachBatch(send).option("checkpointLocation", f"{folder}/checkpoint"))
    return runner.read_epochs(terms.sparkSession, f"{folder}/events", EVENT_SCHEMA)


def parsed_searches(messages: DataFrame) -> DataFrame:
    """``(msg_offset, received_at, event_timestamp, searched_word, sentiment_label)`` per message.

    Messages of a broker keep their ``partition`` and ``offset`` too.
    """
    place = [c for c in ("partition", "offset") if c in messages.columns]
    return parse_search_events(messages).select(
        "msg_offset", "received_at", "event_timestamp", "searched_word", "sentiment_label", *place
    )


def count_by(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Number of messages for each group of ``keys``; NULL is a group value."""
    return messages.groupBy(*keys).agg(F.count("*").alias("count"))


def search_counts(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Number of distinct messages of a stored topic for each group of ``keys``."""
    return count_by(parsed.dropDuplicates(["msg_offset"]), keys)


GROUPINGS = {0: "word_label", 1: "word", 2: "label"}
"""``grouping_id()`` of ``(searched_word, sentiment_label)`` to the name of the grouping."""


def count_all(messages: DataFrame) -> DataFrame:
    """The three counts (per word, per label, per word and label) from one GROUPING SETS aggregation.

    ``grouping`` names the set a row belongs to; the other key column is NULL in it.
    """
    counts = messages.groupingSets(
        [["searched_word"], ["sentiment_label"], ["searched_word", "sentiment_label"]],
        "searched_word", "sentiment_label",
    ).agg(F.count("*").alias("count"), F.grouping_id().alias("gid"))
    name = F.element_at(F.create_map(*[F.lit(x) for kv in GROUPINGS.items() for x in kv]), F.col("gid"))
    return counts.select(name.alias("grouping"), "searched_word", "sentiment_label", "count")


def write_running_counts(parsed: DataFrame, count: Callable[[DataFrame], DataFrame], path: str, checkpoint: str):
    """A stream that adds each trigger's new messages, counted by ``count``, to the table at ``path``.

    A message counts once, however late a copy of it arrives. Each trigger writes only the
    groups that changed; a trigger that is run again replaces what it wrote.
    """
    number, source = ("offset", "partition") if "partition" in parsed.columns else ("msg_offset", None)
    columns = [c for c in (number, source, "searched_word", "sentiment_label") if c]
    fresh = first_deliveries(parsed.select(columns), number, source)
    store = runner.epoch_partitions(path)
    return fresh.writeStream.foreachBatch(lambda batch, epoch: store(count(batch), epoch)).option(
        "checkpointLocation", checkpoint
    )


def read_running_counts(spark, path: str, keys: list[str]) -> DataFrame:
    """The current counts written by ``write_running_counts``; none before the first message."""
    schema = ", ".join(f"{k} string" for k in keys) + ", count bigint"
    rows = runner.read_epochs(spark, path, schema)
    return rows.groupBy(*keys).agg(F.sum("count").alias("count"))


def approx_distinct_words_per_day(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(day, distinct_words)``: HyperLogLog++ estimate of distinct searched words per UTC day.

    Copies of a message do not change a distinct count, so no de-duplication is
    needed. With ``rsd = 0.01`` (about 13 KB of sketch per day) nearly every day is
    within 5 % of the exact count; lower ``rsd`` trades sketch size for accuracy.
    """
    return parsed.groupBy(tx.utc_date("received_at").alias("day")).agg(
        F.approx_count_distinct("searched_word", rsd).cast("bigint").alias("distinct_words")
    )


def localize_pos_tags(parsed_events: DataFrame) -> DataFrame:
    """``(tag, display_label, gold_label)`` for each distinct POS tag of the events."""
    tags = parsed_events.where(F.col("part_of_speech").isNotNull()).select(F.col("part_of_speech").alias("tag")).distinct()
    return tags.select("tag", display_label(F.col("tag")).alias("display_label"), gold_label(F.col("tag")).alias("gold_label"))
