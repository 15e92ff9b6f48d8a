"""The article archive: a text file of ``URL:`` / ``Title:`` / ``Content:`` blocks.

Each block is ``URL: {url}\\nTitle: {title}\\n\\nContent:\\n{content}\\n`` followed
by a line of 80 hyphens. The archive is read back with the block separator as
Spark's record delimiter, so large archives split across tasks like any text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.functions import text as tx

BLOCK_SEPARATOR = "\n" + tx.ARCHIVE_RULE + "\n"


def article_blocks(articles: DataFrame) -> DataFrame:
    """``(url, block)``: each article as its archive block, rule line and newline included."""
    block = F.concat(tx.render_article("url", "title", "content"), F.lit(BLOCK_SEPARATOR))
    return articles.select("url", block.alias("block"))


def write_article_archive(articles: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the articles' blocks to ``path``; ``mode`` is ``overwrite`` or ``append``.

    The text writer ends every row with a newline, which is the block's last character.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    rows = article_blocks(articles).select(F.expr("substring(block, 1, length(block) - 1)").alias("value"))
    rows.write.mode(mode).text(path)


def scan_article_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive block: ``(url, title, content)``, text kept as written."""
    blocks = spark.read.option("lineSep", BLOCK_SEPARATOR).option("wholetext", "false").text(path)
    blocks = blocks.where(F.col("value") != "")
    parts = F.split("value", "\n", 3)
    return blocks.select(
        parts[0].substr(F.lit(len("URL: ") + 1), F.length(parts[0])).alias("url"),
        parts[1].substr(F.lit(len("Title: ") + 1), F.length(parts[1])).alias("title"),
        F.expr("substr(value, instr(value, 'Content:\\n') + 9)").alias("content"),
    )


def scan_crawled_urls(spark: SparkSession, path: str) -> DataFrame:
    """Distinct URLs named on archive lines that start with ``URL:``; empty when absent."""
    try:
        lines = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], "url string")
        raise
    at = F.instr("value", "URL: ")
    return (
        lines.where(F.col("value").startswith("URL:") & (at > 0))
        .select(tx.strip(F.expr("substr(value, instr(value, 'URL: ') + 5)")).alias("url"))
        .distinct()
    )
