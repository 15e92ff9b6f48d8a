"""Queries over corpus sentences and the evaluation inputs that need no model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.functions.text import ngrams as grams
from kosakata.jobs.dataset import DataSet
from kosakata.operators import evaluate, sentences
from kosakata.sources import csvio
from kosakata.sources.store import materialize
from kosakata.workspace import run_folder


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.split_sentences(DataSet(spark, folder).records)


def _matched(ds: DataSet) -> DataFrame:
    return sentences.match_sentences(sentences.split_sentences(ds.records), ds.lexicon_words)


def first_matched(ds: DataSet, n: int) -> DataFrame:
    """The first ``n`` matched sentences of the article topic, ranked."""
    return sentences.first_matched(ds.records, ds.table("article_messages").select("msg_offset"), ds.lexicon_words, n)


def match_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return _matched(DataSet(spark, folder))


def sentence_polarity(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return sentences.sentence_polarity(materialize(_matched(ds)), ds.table("valence_lexicon"))


def sentence_sentiment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Matched sentences with polarity, also written as the seven-column results CSV."""
    ds = DataSet(spark, folder)
    matched = materialize(_matched(ds))
    results = materialize(
        matched.join(sentences.sentence_polarity(matched, ds.table("valence_lexicon")), ["doc_id", "sentence_no"])
    )
    csvio.write_sentence_results(results, run_folder(spark, "sentence_results") + "/sentences_csv")
    return results.select(
        "doc_id", "sentence_no", "sentence", "matched_word", "positive_score", "neutral_score",
        "negative_score", "compound_score", "sentiment_category",
    )


def sentence_eval_sample(spark: SparkSession, folder: str, n: int = 40) -> DataFrame:
    return first_matched(DataSet(spark, folder), n).select("rank", "doc_id", "sentence_no", "sentence")


def pos_eval_sample(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return evaluate.pos_eval_sample(DataSet(spark, folder).lexicon_words, n)


def content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    gold = ds.table("gold_summaries").where(F.col("reference_summary").isNotNull())
    return evaluate.content_tokens(gold, "reference_summary", ds.stopwords).select(
        "sentence", "reference_summary", "tokens"
    )


def ngrams(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return content_tokens(spark, folder).select("sentence", "reference_summary", grams("tokens", n).alias("ngrams"))


def ngram_overlap(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return evaluate.ngram_overlap(ds.table("gold_summaries"), "sentence", "reference_summary", ds.stopwords).select(
        "sentence", "reference_summary", "precision", "recall", "f1"
    )


def summary_macro_scores(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.macro_scores(ngram_overlap(spark, folder))


def scan_gold_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Gold summaries written as CSV and read back."""
    path = run_folder(spark, "gold_csv") + "/gold"
    csvio.write_gold_summaries(DataSet(spark, folder).table("gold_summaries"), path)
    return csvio.scan_gold_summaries(spark, path)
