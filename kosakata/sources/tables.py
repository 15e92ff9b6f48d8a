"""Reading the input tables of a data set folder.

A data set folder holds one Parquet dataset per table, named ``{table}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "news_pages",
    "crawl_ranges",
    "article_messages",
    "dictionary_pages",
    "search_terms",
    "search_messages",
    "wordnet_senses",
    "wordnet_links",
    "word_lists",
    "valence_lexicon",
    "translations",
    "gold_summaries",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a data set folder; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a narrow input by its keys, so Python stages use every core.

    A small table stored as one row group would otherwise be read by one task. The
    number of partitions comes from the session alone: asking the plan for its own
    would run it.
    """
    spark = df.sparkSession
    target = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(target, *keys)
