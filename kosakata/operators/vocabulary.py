"""The ordered vocabulary and its batch-wise growth.

The lexicon order of a word is ``(batch_id, first_doc, first_pos)``: the batch
that added it, then the first record and position where it occurs. It is
carried as columns and compared as a struct, so no global numbering is needed
until a caller asks for one (``with_order_numbers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosakata.functions.ordering import with_row_number
from kosakata.sources.store import BatchTable, materialize

VOCABULARY_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("first_doc", T.LongType()),
    T.StructField("first_pos", T.IntegerType()),
])


def build_vocabulary(arrays: DataFrame, batch_id: int = 0) -> DataFrame:
    """One row per distinct final token with its first ``(doc_id, position)``.

    ``min`` of a struct is combinable, so partial aggregation absorbs frequent words.
    """
    first = (
        arrays.select("doc_id", F.posexplode("final_tokens").alias("pos", "word"))
        .groupBy("word")
        .agg(F.min(F.struct(F.col("doc_id"), F.col("pos"))).alias("f"))
    )
    return first.select(
        "word",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("f.doc_id").cast("bigint").alias("first_doc"),
        F.col("f.pos").cast("int").alias("first_pos"),
    )


def new_tokens(batch_arrays: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Distinct final tokens of a batch that the vocabulary does not hold yet."""
    batch_words = batch_arrays.select(F.explode("final_tokens").alias("word")).distinct()
    return batch_words.join(vocabulary.select("word"), "word", "left_anti")


def unseen(candidates: DataFrame, known: DataFrame, key: str = "word") -> DataFrame:
    """Rows of ``candidates`` whose ``key`` does not occur in ``known``.

    A batch's candidates are few next to the stored table. They probe it with a
    semi-join, where Spark broadcasts them by their measured size and leaves the
    stored table in place; only the hits are joined back.
    """
    staged = materialize(candidates)
    hits = known.select(key).join(staged.select(key), key, "left_semi").distinct()
    return staged.join(hits, key, "left_anti")


def delta_vocabulary(batch_arrays: DataFrame, earlier: DataFrame, batch_id: int) -> DataFrame:
    """Words a batch adds: its vocabulary (positions within the batch) minus earlier words."""
    return unseen(build_vocabulary(batch_arrays, batch_id), earlier)


def vocabulary_table(spark: SparkSession, path: str) -> BatchTable:
    """The stored vocabulary: one partition per batch."""
    return BatchTable(spark, path, VOCABULARY_SCHEMA)


def append_vocabulary(table: BatchTable, batch_arrays: DataFrame, batch_id: int) -> tuple[int, int]:
    """Append the batch's unseen words as partition ``batch_id``; returns ``(added, total)``.

    Creates the table when absent. Words are checked against earlier batches
    only, so applying the same batch again rewrites identical rows: it adds 0.
    """
    before = table.read().count()
    table.write_batch(delta_vocabulary(batch_arrays, table.before(batch_id), batch_id), batch_id)
    after = table.read().count()
    return after - before, after


def scan_vocabulary(stored: DataFrame, batch_id: int) -> DataFrame:
    """Words of one stored batch, entries without a word skipped; the partition filter prunes folders."""
    return stored.where((F.col("batch_id") == batch_id) & F.col("word").isNotNull()).select(
        "word", "batch_id", "first_doc", "first_pos"
    )


def pending_words(vocabulary: DataFrame, last_enriched: int) -> DataFrame:
    """Words of batches after ``last_enriched``, numbered 1.. in lexicon order."""
    pending = vocabulary.where(F.col("batch_id") > last_enriched)
    return with_row_number(pending, ["batch_id", "first_doc", "first_pos"], "order_no")
