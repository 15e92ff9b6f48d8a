"""The inputs of a data set folder, with the derived frames most jobs share.

``DataSet`` is a thin handle: every property is a lazy DataFrame, so using
one builds a plan and reads nothing until an action runs.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.functions.wordsets import WordList
from kosakata.operators import tokens
from kosakata.operators.enrich import enrich_from_dictionary
from kosakata.operators.vocabulary import build_vocabulary
from kosakata.plans.dictionary import build_dictionary
from kosakata.plans.lexicon import LexiconSources, build_lexicon
from kosakata.sources.messages import article_records, decode_articles
from kosakata.sources.store import materialize
from kosakata.sources.tables import read_table

DEFAULT_CUTOFF = datetime(2024, 9, 1, tzinfo=timezone.utc)
"""Default cutoff between the first load and the maintenance delta."""


class DataSet:
    """Tables of one data set folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def records(self) -> DataFrame:
        """Article records: decoded article messages, one per offset."""
        return article_records(self.table("article_messages"))

    @cached_property
    def delivered(self) -> DataFrame:
        """Article records as delivered, copies of a message included.

        Enough, and free of a shuffle, where a repeated record changes nothing.
        """
        return decode_articles(self.table("article_messages"))

    @cached_property
    def stopwords(self) -> WordList:
        return WordList.from_table(self.table("word_lists"), "stopwords")

    @cached_property
    def english(self) -> WordList:
        return WordList.from_table(self.table("word_lists"), "english")

    def arrays_of(self, records: DataFrame, *keep: str) -> DataFrame:
        """Token arrays of any set of article records, with this data set's word lists and the columns ``keep``."""
        return tokens.token_arrays(records, self.stopwords, self.english, keep)

    @cached_property
    def arrays(self) -> DataFrame:
        """Token arrays of every article record (records without lines included)."""
        return self.arrays_of(self.records)

    @cached_property
    def token_records(self) -> DataFrame:
        return self.arrays.where("has_lines").drop("has_lines")

    def records_before(self, cutoff: datetime) -> DataFrame:
        return self.records.where(F.col("published_at") < F.lit(cutoff))

    def records_from(self, cutoff: datetime) -> DataFrame:
        return self.records.where(F.col("published_at") >= F.lit(cutoff))

    # -- lexicon inputs, materialised once per job because several branches reuse them --

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Vocabulary of all article records (batch 0), materialised."""
        return materialize(build_vocabulary(self.arrays_of(self.delivered)))

    @cached_property
    def dictionary(self) -> DataFrame:
        """One parsed dictionary entry per word, materialised."""
        return materialize(build_dictionary(self.table("dictionary_pages")))

    @cached_property
    def sources(self) -> LexiconSources:
        return LexiconSources(self.dictionary, self.table("wordnet_senses"), self.table("wordnet_links"))

    @cached_property
    def lexicon_words(self) -> DataFrame:
        """Vocabulary words with a dictionary entry (the lexicon words), materialised."""
        return materialize(enrich_from_dictionary(self.vocabulary, self.dictionary))

    @cached_property
    def lexicon_relations(self) -> DataFrame:
        """Lexicon rows without sentiment scores: what graph edges are made of."""
        return materialize(build_lexicon(self.vocabulary, self.sources, None))
