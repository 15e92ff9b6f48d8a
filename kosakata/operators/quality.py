"""Corpus data-quality figures over token arrays.

Each figure is one aggregation with map-side partial aggregation, so a word
that makes up a large share of all tokens is combined inside each task before
the shuffle and does not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosakata.functions.wordsets import WordList, member
from kosakata.sources.store import materialize


def token_frequency(arrays: DataFrame, column: str = "tokens") -> DataFrame:
    """``(token, count)``: occurrences of each token over all records, repeats counted."""
    return arrays.select(F.explode(column).alias("token")).groupBy("token").agg(F.count("*").alias("count"))


def content_token_frequency(arrays: DataFrame) -> DataFrame:
    """Token occurrences after stop-word removal (the ``minus_tokens`` arrays)."""
    return token_frequency(arrays, "minus_tokens")


def token_funnel(arrays: DataFrame, stopwords: WordList, english: WordList) -> DataFrame:
    """One row of totals: original, distinct, stop, english, final.

    ``english = distinct - final - stop``, so a word on both lists counts as a
    stop word and ``distinct = stop + english + final`` always holds.
    """
    freq = token_frequency(arrays)
    stop_inline, eng_inline = stopwords.inline(), english.inline()
    if stop_inline is not None and eng_inline is not None:
        flagged = freq.select(
            "count",
            member(F.col("token"), stop_inline).alias("is_stop"),
            member(F.col("token"), eng_inline).alias("is_eng"),
        )
    else:
        flagged = (
            freq.join(stopwords.words.select(F.col("word").alias("token"), F.lit(True).alias("s")), "token", "left")
            .join(english.words.select(F.col("word").alias("token"), F.lit(True).alias("e")), "token", "left")
            .select("count", F.col("s").isNotNull().alias("is_stop"), F.col("e").isNotNull().alias("is_eng"))
        )
    totals = flagged.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("original"),
        F.count("*").cast("bigint").alias("distinct"),
        F.count_if("is_stop").cast("bigint").alias("stop"),
        F.count_if(~F.col("is_stop") & ~F.col("is_eng")).cast("bigint").alias("final"),
    )
    return totals.select(
        "original", "distinct", "stop", (F.col("distinct") - F.col("final") - F.col("stop")).alias("english"), "final"
    )


def duplicate_tokens(arrays: DataFrame) -> DataFrame:
    """``(doc_id, stage, token, count)`` for tokens seen at least twice in a record.

    Stage ``tokens`` reads the token arrays, stage ``minus_tokens`` the arrays
    without stop words.
    """
    staged = arrays.select(
        "doc_id",
        F.explode(
            F.array(
                F.struct(F.lit("tokens").alias("stage"), F.col("tokens").alias("a")),
                F.struct(F.lit("minus_tokens").alias("stage"), F.col("minus_tokens").alias("a")),
            )
        ).alias("s"),
    )
    exploded = staged.select("doc_id", F.col("s.stage").alias("stage"), F.explode("s.a").alias("token"))
    return exploded.groupBy("doc_id", "stage", "token").agg(F.count("*").alias("count")).where(F.col("count") > 1)


def top_k(freq: DataFrame, k: int, list_name: str) -> DataFrame:
    """The k most frequent tokens, ties by token, ranked 1..k: ``(list, rank, token, count)``.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps k rows),
    so only k rows per task reach the final merge.
    """
    top = freq.orderBy(F.desc("count"), F.asc("token")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("token"))
    return top.select(
        F.lit(list_name).alias("list"), F.row_number().over(w).cast("int").alias("rank"), "token", "count"
    )


def top_tokens(arrays: DataFrame, stopwords: WordList, k_all: int = 10, k_content: int = 20) -> DataFrame:
    """Top ``k_all`` of all tokens and top ``k_content`` without stop words.

    The text is read once: both lists come from one stored table of frequencies.
    """
    freq = materialize(token_frequency(arrays))
    content = freq.join(stopwords.words.withColumnRenamed("word", "token"), "token", "left_anti")
    return top_k(freq, k_all, "all").unionByName(top_k(content, k_content, "content"))


def approx_distinct_tokens(arrays: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens; 0 with no tokens.

    Each record's distinct tokens are enough for a distinct count, and the
    sketch merges per task, so only one small sketch per task is shuffled.
    """
    return arrays.select(F.explode("deduplicated_tokens").alias("t")).agg(
        F.approx_count_distinct("t", rsd).cast("bigint").alias("distinct_tokens")
    )
