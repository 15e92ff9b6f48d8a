"""Documents dealt to shards by jump consistent hashing.

A key jumps from shard to shard as in Lamping and Veach, "A Fast, Minimal Memory,
Consistent Hash Algorithm" (2014): its next stop follows from the key and the shard it
stands on, and the last stop below the number of shards is its own. No ring table is
kept, and a further shard only takes keys, the share that belongs to it. All of it is
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosakata.sources.store import materialize

#: Jumps tried for every key; the few keys that need more (a key makes about ln(shards)) go on.
USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key of any type; null is a key like others.

    Equal keys share a shard, and the text form of the key decides, so 7 as int and as
    bigint go together.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    name = F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit(""))

    def after(shard: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(name, shard), 33)
        return F.floor((shard + 1) * (F.lit(2.0**31) / (draw + 1)))

    def jump(at: Column, _: Column) -> Column:
        moved = F.struct(at["next"].alias("shard"), after(at["next"]).alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    first = F.lit(0).cast("bigint")
    start = F.struct(first.alias("shard"), after(first).alias("next"))
    place = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, jump)
    if shards > USUAL_JUMPS:
        rest = F.sequence(F.lit(1), F.lit(shards))
        place = F.transform(
            F.array(place), lambda at: F.when(at["next"] < shards, F.aggregate(rest, at, jump)).otherwise(at)
        )[0]
    return place["shard"].cast("int")


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, however many it has.

    Rows are numbered inside the stored pieces they were written in, and the sizes of
    earlier pieces are added, so no task sees a whole shard.
    """
    stored = materialize(
        placed.withColumns({"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    piece = Window.partitionBy("shard", "_piece")
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("shard", "_piece").agg(F.count("*").alias("_n")).select(
        "shard", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    numbered = stored.withColumn("_place", F.row_number().over(piece.orderBy("_row")) - 1)
    return numbered.join(starts, ["shard", "_piece"]).withColumn(
        "slot", (F.col("_start") + F.col("_place")).cast("bigint")
    ).drop("_piece", "_row", "_start", "_place")


def place_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard and the place in it of every document, now and with one shard more.

    Returns ``(id, size, text_crc32, shard, slot, grown_shard)``: ``size`` is the text's
    bytes in UTF-8 plus one, ``slot`` counts the rows of a shard from 0, and
    ``grown_shard`` is the shard among ``shards + 1``: the same one or the new one. A null
    text is empty. Rows that share an id share a shard, rows without an id too. An empty
    table gives no rows.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    placed = docs.select(
        id_col,
        (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(content).alias("text_crc32"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard"),
    )
    return _with_slots(placed).select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write the documents as Parquet at the new folder ``path``, one sub-folder ``shard=N`` for each shard.

    A column ``shard`` of the documents is replaced.
    """
    docs.withColumn("shard", jump_shard(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)
