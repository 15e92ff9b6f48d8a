"""Queries over the article text: cleaning, tokens, corpus quality and vocabulary.

Each function takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``{table}.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.jobs.dataset import DEFAULT_CUTOFF, DataSet
from kosakata.operators import quality, tokens, vocabulary
from kosakata.plans.vocabulary import build_and_store_vocabulary
from kosakata.workspace import run_folder


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.clean_text(DataSet(spark, folder).records)


def assemble_records(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.assemble_records(DataSet(spark, folder).records)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    return DataSet(spark, folder).token_records.drop("combined_text")


def fill_missing_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.fill_missing_tokens(DataSet(spark, folder).arrays)


def missing_token_count(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.missing_token_count(DataSet(spark, folder).arrays)


def token_funnel(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return quality.token_funnel(ds.token_records, ds.stopwords, ds.english)


def token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.token_frequency(DataSet(spark, folder).token_records)


def content_token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.content_token_frequency(DataSet(spark, folder).token_records)


def top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return quality.top_tokens(ds.token_records, ds.stopwords, 10, 20)


def duplicate_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_tokens(DataSet(spark, folder).token_records)


def approx_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return quality.approx_distinct_tokens(ds.arrays_of(ds.delivered))


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of all article records, stored as a snapshot with its token export."""
    ds = DataSet(spark, folder)
    return build_and_store_vocabulary(ds, run_folder(spark, "build_vocabulary")).vocabulary


def export_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary exported one word per line, read back."""
    ds = DataSet(spark, folder)
    out = build_and_store_vocabulary(ds, run_folder(spark, "export_tokens"))
    return spark.read.text(out.export_path)


def scan_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored vocabulary snapshot read back: words of batch 0 that are present, in lexicon order."""
    ds = DataSet(spark, folder)
    stored = build_and_store_vocabulary(ds, run_folder(spark, "scan_vocabulary"))
    return vocabulary.scan_vocabulary(spark.read.parquet(stored.table_path), 0)


def new_tokens(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Words of the articles from ``cutoff`` on that no earlier article has."""
    ds = DataSet(spark, folder)
    early = F.col("published_at") < F.lit(cutoff)
    earlier = vocabulary.build_vocabulary(ds.arrays_of(ds.delivered.where(early)))
    return vocabulary.new_tokens(ds.arrays_of(ds.delivered.where(~early)), earlier)


def append_vocabulary(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Append the post-cutoff batch twice to a stored vocabulary; one row per run."""
    ds = DataSet(spark, folder)
    table = vocabulary.vocabulary_table(spark, run_folder(spark, "append_vocabulary") + "/vocabulary")
    table.write_batch(vocabulary.build_vocabulary(ds.arrays_of(ds.records_before(cutoff))), 0)
    batch = ds.arrays_of(ds.records_from(cutoff))
    runs = []
    for run in (1, 2):
        added, total = vocabulary.append_vocabulary(table, batch, 1)
        runs.append((run, added, total))
    return spark.createDataFrame(runs, "run int, added bigint, total bigint")

