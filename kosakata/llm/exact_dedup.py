"""Exact duplicates by a cuckoo-filter index of text digests.

The index is spread over partitions by digest. Each holds a cuckoo filter (Fan et
al., "Cuckoo Filter: Practically Better Than Bloom", CoNEXT 2014) in front of the
stored digests: a miss proves a digest new, a hit is verified against the stored
ones of its bucket, and a filter that overflows is rebuilt larger from the stored
digests. Digests can be inserted and deleted, so an index lives on between runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.functions.shipping import ship_package
from kosakata.llm.texts import map_texts
from kosakata.sources.store import materialize

DIGESTS_PER_PARTITION = 200_000
INDEX_SCHEMA = "digest binary, keep_id bigint, group_size bigint"
_STORED, _RETIRED, _NEW = 0, 1, 2


class CuckooFilter:
    """Approximate set of 64-bit hashes with deletion: four 16-bit fingerprints per bucket."""

    SLOTS = 4
    MAX_MOVES = 500

    def __init__(self, buckets: int = 256):
        self.mask = buckets - 1  # the bucket count is a power of two
        self.slots = [[] for _ in range(buckets)]

    def _places(self, h: int) -> tuple[int, int, int]:
        mark = (h >> 48) or 1
        first = h & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def __contains__(self, h: int) -> bool:
        mark, a, b = self._places(h)
        return mark in self.slots[a] or mark in self.slots[b]

    def add(self, h: int) -> bool:
        """Insert a hash; False when no place was found and the filter must grow."""
        mark, a, b = self._places(h)
        for bucket in (a, b):
            if len(self.slots[bucket]) < self.SLOTS:
                self.slots[bucket].append(mark)
                return True
        bucket = b
        for move in range(self.MAX_MOVES):
            row = self.slots[bucket]
            mark, row[move % self.SLOTS] = row[move % self.SLOTS], mark
            bucket = self._other(bucket, mark)
            if len(self.slots[bucket]) < self.SLOTS:
                self.slots[bucket].append(mark)
                return True
        return False

    def remove(self, h: int) -> None:
        """Delete a hash that was inserted before."""
        mark, a, b = self._places(h)
        self.slots[a if mark in self.slots[a] else b].remove(mark)


class DigestIndex:
    """Live digests with the largest id and the number of rows of each."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.content: list[list[list]] = [[] for _ in range(256)]
        self.size = 0

    @staticmethod
    def _hash(digest: bytes) -> int:
        return int.from_bytes(digest[:8], "little")

    def _find(self, digest: bytes, h: int) -> list | None:
        if h not in self.filter:
            return None
        return next((e for e in self.content[h & self.filter.mask] if e[0] == digest), None)

    def insert(self, digest: bytes, doc_id: int | None, rows: int) -> None:
        h = self._hash(digest)
        entry = self._find(digest, h)
        if entry is not None:
            entry[2] += rows
            if doc_id is not None and (entry[1] is None or doc_id > entry[1]):
                entry[1] = doc_id
            return
        self.content[h & self.filter.mask].append([digest, doc_id, rows])
        self.size += 1
        if not self.filter.add(h):
            self._grow()

    def delete(self, digest: bytes) -> None:
        h = self._hash(digest)
        entry = self._find(digest, h)
        if entry is not None:
            self.content[h & self.filter.mask].remove(entry)
            self.filter.remove(h)
            self.size -= 1

    def _grow(self) -> None:
        entries = list(self)
        buckets = len(self.content)
        placed = False
        while not placed:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            placed = all(self.filter.add(self._hash(e[0])) for e in entries)
        self.content = [[] for _ in range(buckets)]
        for e in entries:
            self.content[self._hash(e[0]) & self.filter.mask].append(e)

    def __iter__(self) -> Iterator[list]:
        return (e for bucket in self.content for e in bucket)


def text_digests(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``digest``: SHA-256 of the text in UTF-8 with A-Z lower-cased (null: empty)."""

    def make():
        # bytes.lower() changes A-Z alone
        return lambda texts: [pa.array([hashlib.sha256(t.lower()).digest() for t in texts], pa.binary())]

    return map_texts(docs, "digest binary", make, text, keep)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # One row per digest and batch, so a text repeated in many rows is not sent row by row.
    for batch in batches:
        t = pa.Table.from_batches([batch]).group_by("digest").aggregate([("keep_id", "max"), ("group_size", "sum")])
        arrays = [t.column(c).combine_chunks() for c in ("digest", "keep_id_max", "group_size_sum")]
        yield pa.RecordBatch.from_arrays(arrays, names=["digest", "keep_id", "group_size"])


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = DigestIndex()
    for batch in batches:
        for digest, doc_id, rows, kind in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == _RETIRED:
                index.delete(digest)
            else:
                index.insert(digest, doc_id, rows)
    entries = list(index)
    for at in range(0, len(entries), 10_000):
        columns = list(zip(*entries[at : at + 10_000]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            names=["digest", "keep_id", "group_size"],
        )


def update_index(digests: DataFrame, index: DataFrame | None = None, retired: DataFrame | None = None,
                 id_col: str = "doc_id") -> DataFrame:
    """The index after deleting ``retired`` digests and inserting those of new documents.

    ``digests`` has the id and ``digest`` of each new document, ``retired`` a column
    ``digest``. Returns ``(digest, keep_id, group_size)``: the largest id and the
    number of rows of every live text.
    """
    ship_package()
    spark = digests.sparkSession
    new = digests.select("digest", F.col(id_col).cast("bigint").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    rows = new.mapInArrow(_combine, INDEX_SCHEMA).withColumn("kind", F.lit(_NEW))
    if index is not None:
        rows = rows.unionByName(index.select("digest", "keep_id", "group_size").withColumn("kind", F.lit(_STORED)))
    if retired is not None:
        gone = retired.select("digest", F.lit(None).cast("bigint").alias("keep_id"), F.lit(0).cast("bigint").alias("group_size"))
        rows = rows.unionByName(gone.withColumn("kind", F.lit(_RETIRED)))
    total = digests.count() + (index.count() if index is not None else 0)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // DIGESTS_PER_PARTITION))
    rows = rows.repartition(parts, "digest")
    if index is not None or retired is not None:
        rows = rows.sortWithinPartitions("kind")
    return rows.mapInArrow(_index_partition, INDEX_SCHEMA)


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          index: DataFrame | None = None) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id.

    Returns ``(id, keep_id, group_size, kept, text_sha256)`` for every row. Texts are
    equal when identical after lower-casing A-Z; a null text is an empty one. A row
    without an id stays only if no equal text has one; rows that share both id and
    text are all kept or all dropped. An empty table gives no rows.
    """
    digests = materialize(text_digests(docs, text, [id_col]))
    groups = update_index(digests, index, id_col=id_col)
    return digests.join(groups, "digest").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; rows without an id all stay."""
    dropped = find_exact_duplicates(docs, id_col, text).where(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
