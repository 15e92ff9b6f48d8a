"""Stored tables on plain Parquet: snapshots and batch-partitioned tables.

A batch table keeps each batch in its own partition folder. Writing batch N
overwrites only partition N (dynamic partition overwrite), and the rows of
batch N are computed against batches before N only, so replaying a batch
rewrites the same files and changes nothing. One writer at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosakata.workspace import run_folder


def read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return None
        raise


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return the stored rows, cutting the lineage.

    ``path`` defaults to a new folder under the session's checkpoint folder. Unlike
    ``DataFrame.checkpoint()`` this computes the input once and stores it columnar.
    """
    if path is None:
        path = run_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the dataset at ``path`` with ``df`` and return the stored rows."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


class BatchTable:
    """A Parquet table whose batches are stored apart, each under its own partition.

    ``compact_into`` starts a new table that holds all batches so far as one merged
    piece, sized by the data; later batches are again stored beside it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, batch_col: str = "batch_id"):
        self.spark = spark
        self.path = path
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        self.batch_col = batch_col

    def _stored(self, path: str) -> DataFrame | None:
        df = read_or_none(self.spark, path)
        return None if df is None else df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def read(self) -> DataFrame:
        """All stored rows; an empty table when nothing was written yet."""
        batches, merged = self._stored(self.path), self._stored(f"{self.path}_merged")
        if batches is None or merged is None:
            found = batches if merged is None else merged
            return found if found is not None else self.spark.createDataFrame([], self.schema)
        return merged.unionByName(batches)

    def before(self, batch_id: int) -> DataFrame:
        """Rows of batches earlier than ``batch_id``; the partition filter prunes folders."""
        return self.read().where(F.col(self.batch_col) < batch_id)

    def is_merged(self, batch_id: int) -> bool:
        """Whether ``batch_id`` lies in the merged piece, which takes no further rows."""
        merged = self._stored(f"{self.path}_merged")
        return merged is not None and not merged.where(F.col(self.batch_col) >= batch_id).isEmpty()

    def write_batch(self, rows: DataFrame, batch_id: int, stage: bool = True) -> None:
        """Store ``rows`` as batch ``batch_id``, replacing only that partition.

        The rows are staged first so the write never reads the folder it replaces, and
        lineage stays short; ``stage=False`` is for rows that read nothing of it. A
        batch that was merged before is complete, so a replay of it is left out.
        """
        if self.is_merged(batch_id):
            return
        rows = rows.withColumn(self.batch_col, F.lit(batch_id).cast("bigint")).select(*[f.name for f in self.schema.fields])
        if stage:
            rows = materialize(rows)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.batch_col)
            .parquet(self.path)
        )

    def compact_into(self, path: str) -> BatchTable:
        """A new table at ``path`` with the same rows in few files; this one stays as it is."""
        self.read().hint("rebalance").write.parquet(f"{path}_merged")
        return BatchTable(self.spark, path, self.schema, self.batch_col)
