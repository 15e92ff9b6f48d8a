"""Building the enriched lexicon and loading it into the word graph."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.functions.text import word_sentiment_label
from kosakata.operators import enrich, inference
from kosakata.operators.graph import GraphStore
from kosakata.sources import csvio

SINGLE_VALUES = ("word", "stemmed_word", "part_of_speech", "sentiment_label")
LEXICON_COLUMNS = (
    "word", "stemmed_word", "definitions", "part_of_speech", "contexts", "synonyms", "antonyms", "derived_words",
    "hypernyms", "hyponyms", "meronyms", "holonyms", "sentiment_score", "sentiment_label",
)
LEXICON_SCHEMA = ", ".join(
    f"{c} {'double' if c == 'sentiment_score' else 'string' if c in SINGLE_VALUES else 'array<string>'}" for c in LEXICON_COLUMNS
)


@dataclass
class LexiconSources:
    """Reference inputs of the lexicon: dictionary entries and the wordnet."""

    dictionary: DataFrame
    senses: DataFrame
    links: DataFrame
    lang: str = "zsm"


def relation_columns(enriched: DataFrame, src: LexiconSources) -> DataFrame:
    """The four relation arrays (at most 3 lemmas each) of every enriched word."""
    rel = enrich.semantic_relations(enriched, src.senses, src.links, src.lang)
    return enrich.top_relations_per_word(enriched, rel)


def build_lexicon(vocabulary: DataFrame, src: LexiconSources, rater: Callable | None) -> DataFrame:
    """Vocabulary words with a dictionary entry, their relations and a sentiment score and label.

    ``rater(word) -> (star label, confidence)``; with no rater the score and
    label are NULL (the relation columns do not depend on it).
    """
    enriched = enrich.enrich_from_dictionary(vocabulary, src.dictionary)
    with_rel = enriched.join(relation_columns(enriched, src), "word")
    if rater is None:
        scored = with_rel.withColumn("sentiment_score", F.lit(None).cast("double"))
    else:
        scores = inference.word_sentiment_score(enriched, rater).select("word", "sentiment_score")
        scored = with_rel.join(scores, "word", "left")
    return scored.withColumn("sentiment_label", word_sentiment_label("sentiment_score")).select(*LEXICON_COLUMNS)


def store_lexicon(lexicon: DataFrame, folder: str) -> DataFrame:
    """Write the lexicon table and its 14-column CSV under ``folder``; return the table."""
    lexicon.write.mode("overwrite").parquet(f"{folder}/lexicon")
    stored = lexicon.sparkSession.read.parquet(f"{folder}/lexicon")
    csvio.write_lexicon_csv(stored, f"{folder}/lexicon_csv")
    return stored


def load_word_graph(lexicon: DataFrame, folder: str, load: int) -> GraphStore:
    """Merge a lexicon into the word graph under ``folder`` as load ``load``."""
    store = GraphStore(lexicon.sparkSession, folder)
    store.merge(lexicon, load)
    return store
