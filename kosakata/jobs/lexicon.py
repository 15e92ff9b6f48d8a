"""Queries over the lexicon: enrichment, relations, graph edges and reports.

These need no model: the relation columns and the word set do not depend on
sentiment scores. Queries over sentiment take a caller's model; see
``kosakata.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kosakata.functions.text import word_sentiment_label as label_of
from kosakata.jobs.dataset import DEFAULT_CUTOFF, DataSet
from kosakata.operators import components, enrich, graph, quality, reports, usage, vocabulary
from kosakata.plans.refresh import refresh_delta
from kosakata.sources import reports as report_store
from kosakata.sources.store import BatchTable
from kosakata.workspace import run_folder

REPORTS = ("lexicon_size", "pos_distribution", "word_length_histogram", "token_funnel", "mean_word_length")


def enrich_from_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return DataSet(spark, folder).lexicon_words


def semantic_relations(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return enrich.semantic_relations(ds.lexicon_words, ds.table("wordnet_senses"), ds.table("wordnet_links"))


def broader_words(spark: SparkSession, folder: str) -> DataFrame:
    """All terms above each lexicon word in the wordnet, near and far."""
    ds = DataSet(spark, folder)
    return usage.broader_words(ds.lexicon_words, ds.table("wordnet_senses"), ds.table("wordnet_links"))


def top_relations_per_word(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    rel = enrich.semantic_relations(ds.lexicon_words, ds.table("wordnet_senses"), ds.table("wordnet_links"))
    return enrich.top_relations_per_word(ds.lexicon_words, rel)


def word_senses(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return enrich.word_senses(ds.vocabulary, ds.table("wordnet_senses"))


def translate_words(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return enrich.translate_words(ds.lexicon_words, ds.table("translations"))


def word_sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    v = DataSet(spark, folder).table("valence_lexicon")
    return v.select("word", "valence", "source_list", label_of("valence").alias("label"))


def lexicon_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lexicon_size(DataSet(spark, folder).lexicon_words)


def pos_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pos_distribution(DataSet(spark, folder).lexicon_words)


def mean_word_length(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mean_word_length(DataSet(spark, folder).lexicon_words)


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.word_length_histogram(DataSet(spark, folder).lexicon_words)


def words_of_length(spark: SparkSession, folder: str) -> DataFrame:
    return reports.words_of_length(DataSet(spark, folder).lexicon_words, (2, 18))


def merge_relation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the lexicon merged into a new graph folder."""
    ds = DataSet(spark, folder)
    store = graph.GraphStore(spark, run_folder(spark, "graph"))
    store.merge(ds.lexicon_relations, 0)
    return store.edges()


def merge_related_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.related_vertices(graph.relation_edges(DataSet(spark, folder).lexicon_relations))


def _synonym_pairs(ds: DataSet) -> DataFrame:
    # Synonyms come from the dictionary alone, so the wordnet relations are not built.
    rows = ds.lexicon_words.select("word", "synonyms")
    return graph.synonym_network(graph.relation_edges(rows), rows.select("word"))


def synonym_network(spark: SparkSession, folder: str) -> DataFrame:
    return _synonym_pairs(DataSet(spark, folder))


def synonym_components(spark: SparkSession, folder: str) -> DataFrame:
    return components.connected_components(_synonym_pairs(DataSet(spark, folder)))


def lexicon_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All lexicon and corpus reports, stored as one report table and read back."""
    ds = DataSet(spark, folder)
    words = ds.lexicon_words
    rows = (
        report_store.totals_as_report(reports.lexicon_size(words).withColumnRenamed("size", "words"), "lexicon_size")
        .unionByName(report_store.as_report(reports.pos_distribution(words), "pos_distribution", "part_of_speech", "count"))
        .unionByName(report_store.as_report(reports.word_length_histogram(words), "word_length_histogram", "length", "count"))
        .unionByName(report_store.totals_as_report(quality.token_funnel(ds.token_records, ds.stopwords, ds.english), "token_funnel"))
        .unionByName(report_store.totals_as_report(reports.mean_word_length(words).withColumnRenamed("mean_length", "mean"), "mean_word_length"))
    )
    path = run_folder(spark, "reports") + "/reports"
    report_store.write_reports(rows, path, list(REPORTS))
    return report_store.read_reports(spark, path)


def refreshed_vocabulary(ds: DataSet, folder: str, cutoff=DEFAULT_CUTOFF) -> BatchTable:
    """The vocabulary table after the first load (before ``cutoff``) and one refresh."""
    table = vocabulary.vocabulary_table(ds.spark, f"{folder}/vocabulary")
    earlier = ds.records_before(cutoff)
    table.write_batch(vocabulary.build_vocabulary(ds.arrays_of(earlier)), 0)
    delta = refresh_delta(earlier, ds.records_from(cutoff))
    vocabulary.append_vocabulary(table, ds.arrays_of(delta), 1)
    return table


def pending_words(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    table = refreshed_vocabulary(DataSet(spark, folder), run_folder(spark, "refresh"), cutoff)
    return vocabulary.pending_words(table.read(), 0)

