"""Keeping the lexicon current: the first build and each maintenance delta.

State lives in one folder:

* ``vocabulary/``   words, one partition per batch (``batch_id``)
* ``annotations/``  sentiment, POS and sense per word, one partition per batch
* ``lexicon/``      enriched rows, one partition per batch
* ``graph/``        word vertices and edges, one partition per load

A batch's rows are computed against earlier batches only and written with
partition overwrite, so re-running a batch (after a failure, or a replayed
stream trigger) rewrites identical files and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosakata.operators import enrich, inference, vocabulary
from kosakata.operators.graph import GraphStore
from kosakata.plans.lexicon import LEXICON_SCHEMA, LexiconSources, build_lexicon
from kosakata.sources.store import BatchTable

ANNOTATION_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("word_sense", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


@dataclass
class Models:
    """Caller models: ``annotator(word) -> (sentiment, [pos tags])``, ``rater(word) -> (label, confidence)``.

    Without an annotator words are scored but not annotated.
    """

    annotator: Callable | None
    rater: Callable


class LexiconState:
    """The stored vocabulary, annotations, lexicon and graph under one folder."""

    def __init__(self, spark: SparkSession, folder: str, src: LexiconSources, models: Models, senses: DataFrame):
        self.spark = spark
        self.folder = folder
        self.src = src
        self.models = models
        self.senses = senses
        self.vocabulary = vocabulary.vocabulary_table(spark, f"{folder}/vocabulary")
        self.annotations = BatchTable(spark, f"{folder}/annotations", ANNOTATION_SCHEMA)
        self.enriched = BatchTable(spark, f"{folder}/lexicon", f"{LEXICON_SCHEMA}, batch_id bigint")
        self.graph = GraphStore(spark, f"{folder}/graph")

    def annotate(self, words: DataFrame) -> DataFrame:
        return inference.annotate_words(
            words, self.models.annotator, self.senses, lambda w, s: enrich.word_senses(w, s, self.src.lang)
        )

    def merged_annotations(self) -> DataFrame:
        """The latest stored annotation of each word."""
        rows = self.annotations.read()
        best = rows.groupBy("word").agg(F.max_by(F.struct("sentiment", "pos", "word_sense"), "batch_id").alias("a"))
        return best.select("word", "a.sentiment", "a.pos", "a.word_sense")

    def apply_batch(self, batch_arrays: DataFrame, batch_id: int) -> int:
        """Add a batch of token arrays as ``batch_id``; returns the number of words it added.

        Only the batch's new words are annotated, enriched and merged into the graph.
        """
        before = self.vocabulary.before(batch_id)
        added = vocabulary.delta_vocabulary(batch_arrays, before, batch_id)
        self.vocabulary.write_batch(added, batch_id)
        new_words = self.vocabulary.read().where(F.col("batch_id") == batch_id)
        if self.models.annotator is not None:
            self.annotate_new(batch_id)
        lexicon = build_lexicon(new_words, self.src, self.models.rater)
        self.enriched.write_batch(lexicon, batch_id, stage=False)
        self.graph.merge(self.lexicon().where(F.col("batch_id") == batch_id), batch_id)
        return new_words.count()

    def annotate_new(self, batch_id: int) -> None:
        """Annotate the words batch ``batch_id`` added and store them as that batch.

        Work is proportional to the batch: earlier words were annotated when
        their own batch was applied.
        """
        words = self.vocabulary.read().where(F.col("batch_id") == batch_id).select("word")
        self.annotations.write_batch(self.annotate(words), batch_id)

    def annotate_missing(self, batch_id: int) -> DataFrame:
        """Annotate vocabulary words with no stored sentiment or POS; store them as ``batch_id``.

        Returns every vocabulary word with its annotation and ``annotated_now``. A batch
        that was merged takes no further annotations and is refused.
        """
        if self.annotations.is_merged(batch_id):
            raise ValueError(f"batch {batch_id} of the annotations was merged; annotate under a later batch")
        stored = self.annotations.before(batch_id)
        latest = stored.groupBy("word").agg(
            F.max_by(F.struct("sentiment", "pos", "word_sense"), "batch_id").alias("a")
        ).select("word", "a.sentiment", "a.pos", "a.word_sense")
        vocab = self.vocabulary.read().where(F.col("batch_id") <= batch_id).select("word")
        joined = vocab.join(latest, "word", "left")
        missing = joined.where(F.col("sentiment").isNull() | F.col("pos").isNull()).select("word")
        fresh = self.annotate(missing)
        self.annotations.write_batch(fresh, batch_id)
        now = self.annotations.read().where(F.col("batch_id") == batch_id).select(
            "word", "sentiment", "pos", "word_sense", F.lit(True).alias("annotated_now")
        )
        kept = joined.join(now.select("word"), "word", "left_anti").select(
            "word", "sentiment", "pos", "word_sense", F.lit(False).alias("annotated_now")
        )
        return kept.unionByName(now)

    def lexicon(self) -> DataFrame:
        return self.enriched.read()

    def compact(self, folder: str) -> LexiconState:
        """The same state under a new ``folder``, its batches merged into few files.

        Nothing under the present folder changes, so an interrupted run loses no row:
        use the returned state once this ends, and remove the old folder when no
        reader needs it.
        """
        new = LexiconState(self.spark, folder, self.src, self.models, self.senses)
        for name in ("vocabulary", "annotations", "enriched"):
            getattr(self, name).compact_into(getattr(new, name).path)
        for name, table in self.graph.tables.items():
            table.compact_into(new.graph.tables[name].path)
        return new


def refresh_delta(earlier_records: DataFrame, later_records: DataFrame) -> DataFrame:
    """Later article records whose url does not occur among the earlier ones."""
    return later_records.join(earlier_records.select("url").distinct(), "url", "left_anti")
