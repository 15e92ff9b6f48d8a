"""Raw documents to tokenised training text.

``run`` applies the stages in order; the result of each is written as Parquet under
the checkpoint folder and read again as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.llm import bpe, decontaminate, exact_dedup, near_dedup, quality
from kosakata.llm.jobs import GOOD_SCORE, tokenizer_path
from kosakata.llm.texts import fold
from kosakata.sources.store import materialize
from kosakata.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"), fold("doc_id", 5) != 0)
    return quality.score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontaminate.drop_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Append the packed token ids of each text, their number and a digest of the text decoded from them."""
    tokens = bpe.decode(bpe.encode(docs, tokenizer_path()), tokenizer_path())
    return tokens.withColumns({
        "n_tokens": F.expr("cast(octet_length(token_ids) div 4 as bigint)"),
        "decoded_sha256": F.sha2(F.col("decoded").cast("binary"), 256),
    }).drop("decoded")


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontaminate", drop_benchmark_passages),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenised documents of the folder ``sf_dir`` that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
