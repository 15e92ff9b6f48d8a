"""Running streaming queries to completion and writing their results.

Streams read files (or Kafka, see ``sources.messages.kafka_topic``) and keep
their progress in a checkpoint folder, so a stopped query resumes where it
stopped. ``run_available`` processes everything present now and returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kosakata.sources.store import read_or_none


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(jpath)


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files at ``path``, with the schema taken from them.

    ``path`` is a folder of files; a single file is streamed from its folder
    with a file-name filter, since a file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(writer) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has drained its input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def epoch_partitions(path: str):
    """A ``foreachBatch`` function that stores each batch as partition ``epoch=N``.

    A replayed epoch overwrites its own partition, so the sink is idempotent.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))

    return write


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``epoch_partitions`` stored at ``path``, of all batches; no rows when nothing was stored yet."""
    stored = read_or_none(spark, path)
    return spark.createDataFrame([], schema) if stored is None else spark.read.schema(schema).parquet(path)


def read_latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The last batch stored at ``path``, as for results that each trigger gives whole."""
    stored = spark.read.parquet(path)
    return stored.where(F.col("epoch") == stored.agg(F.max("epoch")).first()[0]).drop("epoch")
