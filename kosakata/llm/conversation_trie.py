"""A prefix trie over conversations: which openings are shared, by whom, and what that saves.

Conversations are sequences of turns. Equal sequences are counted first, so a
conversation repeated in any number of rows is one row. The distinct sequences are sorted
and dealt to range shards; each shard puts its sequences into a ternary search tree
(Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997) over
the shard's own numbering of turns, and sums members, leaves and savings up the tree. Only
the nodes on the way to a shard's first and last sequence can lie in other shards too.
These few are merged in the order of the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosakata.functions.shipping import ship_package
from kosakata.sources.store import materialize

#: A turn in a sequence: 16 bytes of the SHA-256 of role and text, then the text's bytes as a number of 4 bytes.
TURN_BYTES = 20
TURNS_PER_SHARD = 200_000
IDS_PER_CHUNK = 1024
NO_ENDS = hashlib.sha256(b"").hexdigest()

_GROUPS = "path binary, n_convs bigint, conv_id bigint, ends_sha256 string"
_PARTS = (
    "shard int, place int, parent int, shared boolean, turn binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
_MERGED = _PARTS + ", first boolean"


def turn_sequences(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, turns)``: each conversation's coded turns in order, a null turn number first.

    A null role or text is empty. Turns with the same number keep an arbitrary but fixed
    order. Rows without a conversation id belong to none and are left out.
    """
    said = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    spoke = F.coalesce(F.col(role).cast("binary"), F.lit(b""))
    size = F.lpad(F.hex(F.octet_length(said)), 8, "0")
    # The length of the role keeps role and text apart.
    digest = F.sha2(F.concat(F.octet_length(spoke).cast("string").cast("binary"), F.lit(b":"), spoke, said), 256)
    code = F.unhex(F.concat(F.substring(digest, 1, 32), size))
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv_id"), F.struct(F.col(turn).alias("turn"), code.alias("code")).alias("t")
    )
    ordered = F.sort_array(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["code"]).alias("turns"))


def share_openings(sequences: DataFrame, opener: Column, turns: Column, most: int) -> DataFrame:
    """Replace the first ``turns`` turns of each conversation by those of conversation ``opener``.

    A shorter opener gives all its turns, a missing one none. ``most`` is the largest
    number that ``turns`` takes.
    """
    heads = sequences.select(F.col("conv_id").alias("_opener"), F.slice("turns", 1, most).alias("_head"))
    own = sequences.withColumns({"_opener": opener, "_taken": turns.cast("int")})
    rest = F.slice("turns", F.col("_taken") + 1, F.greatest(F.size("turns"), F.lit(1)))
    head = F.when(F.col("_taken") > 0, F.slice("_head", F.lit(1), F.greatest("_taken", F.lit(1))))
    empty = F.array().cast("array<binary>")
    return own.join(heads, "_opener", "left").select(
        "conv_id", F.concat(F.coalesce(head, empty), rest).alias("turns")
    )


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence from its sorted chunks; the ids are hashed as they pass."""
    current, digest = None, None
    done: list[tuple] = []

    def close() -> None:
        done.append((current["path"], current["n_convs"], current["conv_id"], digest.hexdigest()))

    def flush() -> pa.RecordBatch:
        columns = list(zip(*done))
        done.clear()
        types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["path", "n_convs", "conv_id", "ends_sha256"])

    for batch in batches:
        for row in batch.to_pylist():
            if current is not None and row["key"] == current["key"]:
                digest.update(b"," + row["ids"].encode())
                current["n_convs"] += row["n_convs"]
                continue
            if current is not None:
                close()
            current, digest = row, hashlib.sha256(row["ids"].encode())
        if done:
            yield flush()
    if current is not None:
        close()
        yield flush()


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """``(path, n_convs, conv_id, ends_sha256)`` for each distinct sequence of turns.

    The ids of a sequence are gathered in chunks of at most IDS_PER_CHUNK, so a sequence
    that very many conversations share is spread over tasks before its few chunks meet.
    """
    path = F.unhex(F.array_join(F.transform("turns", F.hex), ""))
    rows = sequences.select("conv_id", path.alias("path")).select(
        "conv_id", "path", F.unhex(F.sha2("path", 256)).alias("key"),
        F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk"),
    )
    chunks = rows.groupBy("key", "chunk").agg(
        F.first("path").alias("path"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    return chunks.repartition("key").sortWithinPartitions("key", "chunk").mapInArrow(_join_ends, _GROUPS)


class TernaryTree:
    """A ternary search tree over sequences of whole numbers, kept in lists.

    Node 0 is the root; a node's parent in the trie always comes before it.
    """

    def __init__(self) -> None:
        self.key, self.parent, self.depth = [-1], [-1], [0]
        self.low, self.high, self.down = [0], [0], [0]

    def _new(self, key: int, parent: int) -> int:
        self.key.append(key)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.low, self.high, self.down):
            links.append(0)
        return len(self.key) - 1

    def insert(self, sequence: list[int]) -> int:
        """The node where ``sequence`` ends, made if it is new."""
        parent = 0
        for key in sequence:
            links, at = self.down, parent
            while links[at]:
                at = links[at]
                if key == self.key[at]:
                    break
                links = self.low if key < self.key[at] else self.high
            else:
                links[at] = self._new(key, parent)
                at = links[at]
            parent = at
        return parent

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def median_order(count: int) -> Iterator[int]:
    """The positions of a sorted list, each middle before its two halves."""
    spans = [(0, count)]
    while spans:
        start, stop = spans.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            spans += [(middle + 1, stop), (start, middle)]


def _ranked_turns(paths: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Dense numbers of all turns in their byte order, the turns themselves, and where each path ends."""
    ends = np.cumsum(pc.binary_length(paths).to_numpy(zero_copy_only=False) // TURN_BYTES)
    joined = b"".join(paths.to_pylist())
    turns = pa.FixedSizeBinaryArray.from_buffers(pa.binary(TURN_BYTES), len(joined) // TURN_BYTES, [None, pa.py_buffer(joined)])
    coded = turns.dictionary_encode()
    order = pc.sort_indices(coded.dictionary.cast(pa.binary())).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order)).to_pylist(), ends


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of one range of sorted sequences.

    Nodes that other shards may hold too are marked ``shared``; their sums leave out
    other shared nodes.
    """
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    turns, names, ends = _ranked_turns(pa.concat_arrays(table.column("path").chunks))
    counts, ids, digests = (table.column(c).to_pylist() for c in ("n_convs", "conv_id", "ends_sha256"))
    tree, end_of = TernaryTree(), [0] * len(counts)
    turns, starts = turns.tolist(), [0, *ends.tolist()]
    for i in median_order(len(counts)):
        end_of[i] = tree.insert(turns[starts[i] : starts[i + 1]])

    size = len(tree.key)
    members, smallest = [0] * size, [None] * size
    hashes = [NO_ENDS] * size
    for node, n, first, digest in zip(end_of, counts, ids, digests):
        members[node], smallest[node], hashes[node] = n, first, digest
    route = {node: place for place, node in enumerate(dict.fromkeys(tree.path(end_of[0]) + tree.path(end_of[-1])))}
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        up = tree.parent[node]
        if node not in route:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * int.from_bytes(names[tree.key[node]][16:], "big")
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        if node:
            members[up] += members[node]
            if smallest[up] is None or smallest[node] < smallest[up]:
                smallest[up] = smallest[node]

    shard = TaskContext.get().partitionId()
    for start in range(0, size, 10_000):
        part = range(start, min(start + 10_000, size))
        above = [tree.parent[n] for n in part]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard] * len(part), pa.int32()),
                pa.array([route.get(n) for n in part], pa.int32()),
                pa.array([route.get(p) for p in above], pa.int32()),
                pa.array([n in route for n in part]),
                pa.array([names[tree.key[n]] if n and n in route else None for n in part], pa.binary()),
                pa.array([smallest[n] for n in part], pa.int64()),
                pa.array([tree.depth[n] for n in part], pa.int64()),
                pa.array([smallest[p] if p >= 0 and p not in route else None for p in above], pa.int64()),
                *(pa.array([values[n] for n in part], pa.int64()) for values in (members, children, leaves, saved)),
                pa.array([hashes[n] for n in part], pa.string()),
            ],
            names=["shard", "place", "parent", "shared", "turn", "conv_id", "depth", "parent_conv_id",
                   "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"],
        )


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the shared nodes of all shards, given in shard order and parents first.

    Gives every shard's copy of a node its final values; ``first`` marks one of them.
    """
    copies: list[tuple[dict, dict]] = []
    open_nodes: list[dict] = []

    def close(depth: int) -> None:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * int.from_bytes((node["turn"] or b"")[16:], "big")
            if open_nodes:
                up = node["up"] = open_nodes[-1]
                up["n_children"] += 1
                up["n_leaves"] += node["n_leaves"]
                up["saved_tokens"] += node["saved_tokens"]

    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(open_nodes) > depth and open_nodes[depth]["turn"] == row["turn"]:
                node = open_nodes[depth]
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                if row["ends_sha256"] != NO_ENDS:
                    node["ends_sha256"] = row["ends_sha256"]
            else:
                close(depth)
                node = dict(row)
                open_nodes.append(node)
            copies.append((row, node))
    close(0)
    schema = [n.split()[0] for n in _MERGED.split(", ")]
    for start in range(0, len(copies), 10_000):
        rows = []
        for row, node in copies[start : start + 10_000]:
            own = {"shard": row["shard"], "place": row["place"], "parent": row["parent"],
                   "parent_conv_id": node["up"]["conv_id"] if "up" in node else None,
                   "first": (row["shard"], row["place"]) == (node["shard"], node["place"])}
            rows.append({name: own[name] if name in own else node[name] for name in schema})
        types = {"shard": pa.int32(), "place": pa.int32(), "parent": pa.int32(), "turn": pa.binary(),
                 "shared": pa.bool_(), "first": pa.bool_(), "ends_sha256": pa.string()}
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in rows], types.get(n, pa.int64())) for n in schema], names=schema
        )


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``sequences`` has ``(conv_id, turns)``, one row a conversation, as from
    ``turn_sequences``. Returns ``conv_id``, the smallest id of the conversations that open
    so (the members); ``depth``, the number of turns; ``parent_conv_id``, that of the
    opening one turn shorter; ``n_convs``, the members; ``n_children``, the openings one
    turn longer; ``n_leaves``, those below, or itself, that go no further;
    ``saved_tokens``, the bytes of last turns that need not be stored again, summed over
    it and all below; and ``ends_sha256`` of the ids that end here. No conversations, no
    rows. A conversation's turns, 20 bytes each, must fit a task.
    """
    ship_package()
    spark = sequences.sparkSession
    distinct = materialize(_distinct_sequences(sequences))
    turns = distinct.agg(F.sum(F.octet_length("path")) / TURN_BYTES).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, int(turns // TURNS_PER_SHARD) + 1)
    nodes = materialize(
        distinct.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(_shard_nodes, _PARTS)
    )
    # A few nodes for each shard, however many conversations it has.
    shared = nodes.where("shared").repartition(1).sortWithinPartitions("shard", "place")
    merged = materialize(shared.mapInArrow(_merge_shared, _MERGED))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("not shared")
    below = merged.select("shard", F.col("place").alias("parent"), F.col("conv_id").alias("_above"))
    hung = inner.where("parent is not null").join(below, ["shard", "parent"]).withColumn("parent_conv_id", F.col("_above"))
    return (
        merged.where("first").select(columns)
        .unionByName(inner.where("parent is null").select(columns))
        .unionByName(hung.select(columns))
    )
