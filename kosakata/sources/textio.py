"""Line-oriented text inputs and outputs: corpus lines and the token export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of a text file or folder, column ``value``.

    Lines end at ``line_sep`` only (Spark's default also splits at a bare carriage return).
    """
    return spark.read.option("lineSep", line_sep).text(path)


def export_tokens(words: DataFrame, path: str, single_sorted_file: bool = False) -> None:
    """Write one word per line to ``path``, replacing earlier output there.

    Files and line order are open by default (one file per task). With
    ``single_sorted_file`` the words are range-sorted and written as one file in
    ascending code-point order; that funnels the output through one writer.
    """
    lines = words.select(F.col("word").alias("value"))
    if single_sorted_file:
        lines = lines.orderBy("value").coalesce(1)
    lines.write.mode("overwrite").text(path)
