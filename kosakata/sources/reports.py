"""The report table: named figures as ``(report, item, value)`` rows.

Reports are partitioned by name and written with dynamic partition overwrite:
recomputing a report replaces all of its rows and leaves other reports alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_report(df: DataFrame, report: str, item: str, value: str) -> DataFrame:
    """Rows of ``df`` as report rows, item as text and value as double."""
    return df.select(
        F.lit(report).alias("report"),
        F.col(item).cast("string").alias("item"),
        F.col(value).cast("double").alias("value"),
    )


def totals_as_report(df: DataFrame, report: str) -> DataFrame:
    """A one-row frame of named totals, unpivoted to one report row per column."""
    cols = df.columns
    return df.select([F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "item", "value").select(
        F.lit(report).alias("report"), "item", "value"
    )


def write_reports(rows: DataFrame, path: str, names: list[str]) -> None:
    """Store report rows, replacing all earlier rows of the reports ``names`` and of no other.

    A row without an item marks each report as computed, so that one without figures
    loses its old ones too.
    """
    marks = rows.sparkSession.createDataFrame([(n, None, None) for n in names], "report string, item string, value double")
    (
        rows.select("report", "item", "value").unionByName(marks).select("item", "value", "report")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report")
        .parquet(path)
    )


def read_reports(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).where("item is not null").select("report", "item", "value")
