"""Lexicon reports: size, POS and length distributions, sentiment figures.

Every report is one aggregation over the lexicon or the word vertices. Shares
divide by a total computed with a window over the already-aggregated groups,
which are few (one per label or length).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lexicon_size(words: DataFrame) -> DataFrame:
    return words.agg(F.count_distinct("word").cast("bigint").alias("size"))


def pos_distribution(lexicon: DataFrame) -> DataFrame:
    """Count and percentage (0-100) of words per POS; NULL shown as 'None'."""
    counts = lexicon.groupBy(F.coalesce("part_of_speech", F.lit("None")).alias("part_of_speech")).agg(
        F.count("*").alias("count")
    )
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("part_of_speech", "count", (100.0 * F.col("count") / total).alias("percentage"))


def mean_word_length(words: DataFrame) -> DataFrame:
    return words.select("word").distinct().agg(F.avg(F.length("word")).cast("double").alias("mean_length"))


def word_length_histogram(words: DataFrame) -> DataFrame:
    return (
        words.select("word").distinct()
        .groupBy(F.length("word").cast("int").alias("length"))
        .agg(F.count("*").alias("count"))
    )


def words_of_length(words: DataFrame, lengths=(2, 18)) -> DataFrame:
    return words.select(F.length("word").cast("int").alias("length"), "word").where(
        F.col("length").isin(list(lengths))
    )


def _scored(vertices: DataFrame) -> DataFrame:
    s = F.col("sentiment_score")
    return vertices.where(s.isNotNull() & ~F.isnan(s))


def sentiment_distribution(vertices: DataFrame) -> DataFrame:
    """Count and proportion (0-1) per lowercased label among scored words; NULL label is 'neutral'."""
    counts = _scored(vertices).groupBy(F.coalesce(F.lower("sentiment_label"), F.lit("neutral")).alias("label")).agg(
        F.count("*").alias("count")
    )
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("label", "count", (F.col("count") / total).cast("double").alias("proportion"))


def mean_sentiment(vertices: DataFrame) -> DataFrame:
    return _scored(vertices).agg(F.avg("sentiment_score").cast("double").alias("mean_score"))


def sentiment_entropy(distribution: DataFrame) -> DataFrame:
    """Base-2 Shannon entropy of the label shares; NULL with no scored words."""
    return distribution.agg(
        # Adding 0.0 turns the -0.0 of a single group into 0.0.
        F.when(F.count("*") > 0, -F.sum(F.col("proportion") * F.log2("proportion")) + F.lit(0.0))
        .cast("double").alias("entropy")
    )


def dominant_sentiment(distribution: DataFrame) -> DataFrame:
    """The label with the largest count, ties by label; no row when empty."""
    return distribution.orderBy(F.desc("count"), F.asc("label")).limit(1)
