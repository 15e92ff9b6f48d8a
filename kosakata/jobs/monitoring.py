"""Queries for those who keep the lexicon: what it misses, where it errs and how it grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kosakata.jobs.dataset import DataSet
from kosakata.operators import monitoring, quality, sentences, usage
from kosakata.sources.messages import parse_search_events
from kosakata.sources.store import materialize
from kosakata.workspace import run_folder


def _current_articles(ds: DataSet) -> DataFrame:
    """The latest published version of each article."""
    return materialize(monitoring.current_versions(ds.records, "published_at", "doc_id"))


def article_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of each article in its latest published version."""
    ds = DataSet(spark, folder)
    current = _current_articles(ds)
    matched = materialize(sentences.match_sentences(sentences.split_sentences(current), ds.lexicon_words))
    return monitoring.article_sentiment(current, sentences.sentence_polarity(matched, ds.table("valence_lexicon")))


def unmet_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches without an answer, per term: the work list for extending the lexicon."""
    ds = DataSet(spark, folder)
    searches = ds.table("search_terms").dropDuplicates(["search_id"])
    return monitoring.unmet_searches(searches, ds.lexicon_words, ds.vocabulary)


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's article text consists of lexicon words."""
    ds = DataSet(spark, folder)
    return monitoring.lexicon_coverage(ds.arrays_of(ds.records, "published_at"), ds.lexicon_words)


def trending_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of each week whose searches rose most."""
    messages = DataSet(spark, folder).table("search_messages").dropDuplicates(["msg_offset"])
    return monitoring.trending_searches(parse_search_events(messages))


def lexicon_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon entries that are incomplete or contradict each other."""
    return monitoring.lexicon_audit(DataSet(spark, folder).lexicon_words)


def word_sense_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """How often the sense stored for a word is the one that its sentences point to."""
    ds = DataSet(spark, folder)
    return monitoring.word_sense_consistency(sentences.split_sentences(ds.records), ds.vocabulary, ds.table("wordnet_senses"))


def lexicon_refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    """Articles taken and words added by each monthly refresh, stored with one partition per batch."""
    ds = DataSet(spark, folder)
    path = run_folder(spark, "refresh_report") + "/report"
    read = materialize(ds.arrays_of(ds.records, "url", "published_at").select("url", "published_at", "final_tokens"))
    report = monitoring.refresh_report(read)
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    stored = spark.read.schema(report.schema).parquet(path)
    return stored.select(report.columns)


def usage_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The three latest example sentences of each lexicon word, with their source."""
    ds = DataSet(spark, folder)
    current = _current_articles(ds)
    return usage.usage_examples(materialize(sentences.split_sentences(current)), current, ds.lexicon_words)


def multiword_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed two-word terms of the articles: candidates for lexicon entries of their own."""
    ds = DataSet(spark, folder)
    return usage.multiword_terms(sentences.split_sentences(_current_articles(ds)), ds.vocabulary)


def search_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon word that each misspelt, unanswered search probably meant."""
    ds = DataSet(spark, folder)
    frequency = materialize(quality.token_frequency(ds.token_records))
    return usage.search_suggestions(unmet_searches(spark, folder), ds.lexicon_words, frequency)
