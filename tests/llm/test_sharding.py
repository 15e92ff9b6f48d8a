"""Shards of documents: jumps against a plain loop, gapless places, growth."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from kosakata.llm import jobs, sharding


def test_jumps_equal_a_plain_loop(spark):
    shards = 150  # more than the jumps tried at first
    keys = spark.range(40).withColumn("name", F.concat(F.lit("="), F.col("id").cast("string")))
    draws = keys.select(
        "id", F.transform(F.sequence(F.lit(0), F.lit(shards)), lambda b: F.shiftrightunsigned(F.xxhash64("name", b.cast("bigint")), 33)).alias("draws")
    ).collect()
    found = dict(keys.select("id", sharding.jump_shard(F.col("id"), shards)).collect())
    for key, drawn in draws:
        shard, following = 0, 0
        while following < shards:
            shard = following
            following = int((shard + 1) * (2.0**31 / (drawn[shard] + 1)))
        assert found[key] == shard


def test_keys_that_jump_often_still_arrive(spark, monkeypatch):
    keys = spark.range(2000)
    whole = keys.select("id", sharding.jump_shard(F.col("id"), 60)).collect()
    monkeypatch.setattr(sharding, "USUAL_JUMPS", 2)
    assert keys.select("id", sharding.jump_shard(F.col("id"), 60)).collect() == whole


def test_places_have_no_gaps_and_only_the_new_shard_gains(spark, sf001):
    rows = jobs.shard_documents(spark, sf001).collect()
    assert len(rows) == 1000
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 80 < len(slots) < 170
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {8} and 70 < len(moved) < 150


def test_odd_rows(spark, scratch):
    text = "é" * 300_000
    rows = [(1, None, "x"), (1, None, "x"), (None, "", None), (None, "a", "y"), (2, text, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot string")
    found = sharding.place_documents(docs, 4).collect()
    assert len(found) == 5
    assert {(r.doc_id, r["size"], r.text_crc32) for r in found} == {
        (1, 1, 0), (None, 1, 0), (None, 2, zlib.crc32(b"a")), (2, 600_001, zlib.crc32(text.encode()))
    }
    assert len({r.shard for r in found if r.doc_id == 1}) == len({r.shard for r in found if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in found}) == 5
    as_int = docs.select(F.col("doc_id").cast("int"), "text")
    assert {(r.doc_id, r.shard) for r in sharding.place_documents(as_int, 4).collect()} == {(r.doc_id, r.shard) for r in found}
    assert sharding.place_documents(docs.limit(0), 4).count() == 0
    assert {r.shard for r in sharding.place_documents(docs, 1).collect()} == {0}
    with pytest.raises(ValueError):
        sharding.place_documents(docs, 0)
    sharding.write_shards(docs, f"{scratch}/shards", 4)
    stored = spark.read.parquet(f"{scratch}/shards")
    assert {(r.doc_id, r.shard) for r in stored.collect()} == {(r.doc_id, r.shard) for r in found}
