"""Near duplicates by fast similarity sketching, banding and exact verification.

A text's set of word shingles is sketched as in Dahlgaard, Knudsen and Thorup, "Fast
Similarity Sketching" (FOCS 2017): the set is thrown into bins round after round, and
a last series of rounds visits the bins in turn, so every coordinate is filled and the
estimate of similarity keeps its concentration bounds. Texts that agree in a band of
coordinates become one candidate group. Inside a group full sets are compared in blocks
of bounded size, and only links that join further texts are passed on. A group of more
than one block is first split by its rare shingles, and then only texts that are not yet
joined are compared across blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.functions.shipping import ship_package
from kosakata.llm.texts import map_texts
from kosakata.operators.components import connected_components
from kosakata.sources.store import materialize

SHINGLE_WORDS = 5
PERCENT = 80
BAND_ROWS = 8
MISSED = 1e-5
BLOCK_TEXTS = 500
BLOCK_BYTES = 4 << 20
COUNTED_AT_ONCE = 1 << 13
EMPTY = np.iinfo(np.uint64).max
LOW_BITS = np.uint64((1 << 40) - 1)
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    split = text.lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    size = min(words, len(codes))
    runs = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mixed(runs * MIX[0] + codes[k : len(codes) - size + 1 + k])
    return np.unique(runs)


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates, each equal for two sets with the chance of their Jaccard similarity."""
    out = np.full(size, EMPTY)
    # So many rounds at a time that they usually fill all bins.
    step = max(1, math.ceil(size * (math.log(size) + 1) / len(items)))
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        value = _mixed(items[None, :] + (rounds + np.uint64(1)) * MIX[0])
        place = (value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        place = np.where(rounds < size, place, rounds - np.minimum(rounds, np.uint64(size)))
        # Sorted by bin, round and value: a bin keeps the smallest value of the round that first reached it.
        packed = np.sort((place << np.uint64(52) | rounds << np.uint64(40) | (value & LOW_BITS)).ravel())
        bins = (packed >> np.uint64(52)).astype(np.int64)
        lead = np.concatenate([[True], bins[1:] != bins[:-1]])
        out[bins[lead]] = np.minimum(out[bins[lead]], packed[lead])
        if (out != EMPTY).all():
            break
    return out


def band_count(percent: int) -> int:
    """Bands needed to miss a pair at the threshold with a chance of at most MISSED."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _signatures(docs: DataFrame, id_col: str, text: str, words: int, percent: int) -> DataFrame:
    bands = band_count(percent)

    def make():
        def sign(texts: list[bytes]) -> list[pa.Array]:
            counts, sets, keys = [], [], []
            for t in texts:
                items = shingles(t, words)
                counts.append(len(items))
                sets.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
                if len(items):
                    rows = sketch(items, bands * BAND_ROWS).reshape(bands, BAND_ROWS)
                    key = np.arange(bands, dtype=np.uint64)
                    for column in rows.T:
                        key = _mixed(key * MIX[0] + column)
                    keys.append(key.view(np.int64))
                else:
                    keys.append(None)
            return [pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]

        return sign

    return map_texts(docs, "n_shingles bigint, set_hash binary, bands array<bigint>", make, text, [id_col])


def _candidate_groups(texts: DataFrame) -> DataFrame:
    """``(node, component)``: texts joined by shared bands; texts that share none are left out."""
    banded = texts.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last")
    edges = banded.join(hubs.select("band", "hub"), "band").where("rep > hub").select("hub", "rep").distinct()
    return connected_components(edges, "hub", "rep")


def _link_block(percent: int, words: int):
    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table.column("rep").to_pylist()
        sets = [shingles(t or b"", words) for t in table.column("words").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for low in range(0, int(column.max(initial=-1)) + 1, COUNTED_AT_ONCE):
            a, b = np.searchsorted(column, [low, low + COUNTED_AT_ONCE])
            present = np.zeros((len(sets), COUNTED_AT_ONCE), np.float32)
            present[owner[a:b], column[a:b] - low] = 1
            common += present @ present.T
        union = sizes[:, None] + sizes[None, :] - common
        linked = 100 * common >= percent * union
        # Walk each linked group once: one edge for every text that it adds.
        edges, seen = [], np.zeros(len(sets), bool)
        for root in range(len(sets)):
            front = [] if seen[root] else [root]
            seen[root] = True
            while front:
                at = front.pop()
                new = np.flatnonzero(linked[at] & ~seen)
                seen[new] = True
                front += new.tolist()
                edges += [(ids[at], ids[n]) for n in new]
        a, b = zip(*edges) if edges else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _closer_groups(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, component)``: texts of a group that share one of their rarest shingles.

    Of two sets that are alike enough, each holds a shared shingle among its first
    ``n - ceil(n * percent / 100) + 1``, in any order that both follow. In the order used,
    the rarest of the group come first, so pages that only share a template part here.
    """

    def make():
        return lambda found: [pa.array([shingles(t, words).view(np.int64) for t in found], pa.list_(pa.int64()))]

    split = map_texts(texts, "shingles array<bigint>", make, "words", ["node", "component"])
    each = materialize(
        split.select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
        .select("node", "n", F.xxhash64("component", "shingle").alias("band"))
    )
    shared = each.groupBy("band").agg(F.count("*").alias("times")).where("times > 1")
    ranked = each.join(shared, "band").groupBy("node").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("times", "band"))).alias("bands")
    )
    # Shingles of one text alone come first and leave so many places fewer to the shared ones.
    places = F.expr(f"greatest(0, size(bands) + 1 - (n * {percent}L + 99) div 100)").cast("int")
    return _candidate_groups(materialize(ranked.select(F.col("node").alias("rep"), F.slice("bands.band", 1, places).alias("bands"))))


def _blocks(by: str = "true"):
    """The blocks that the texts for which ``by`` holds need."""
    texts, size = F.count_if(F.expr(by)), F.sum(F.when(F.expr(by), F.octet_length("words")).otherwise(0))
    return F.ceil(F.greatest(texts / BLOCK_TEXTS, size / BLOCK_BYTES)).cast("int")


def _block_of(blocks: str):
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def _in_blocks(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("component").agg(F.min("node").alias("first"), F.greatest(_blocks(), F.lit(1)).alias("blocks"))
    return members.join(sizes, "component")


def _meet(met: DataFrame, words: int, percent: int) -> DataFrame:
    # One key for each meeting: grouped by the component too, all its blocks would stay in one task.
    keyed = met.select(F.explode("meetings").alias("at"), "component", F.col("node").alias("rep"), "words")
    keyed = keyed.select(F.concat_ws(":", "component", "at").alias("meeting"), "rep", "words")
    return keyed.groupBy("meeting").applyInArrow(_link_block(percent, words), "a bigint, b bigint")


def _large_group_links(large: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges inside groups of many blocks, without comparing all blocks with each other.

    Each block is compared in itself and with the group's first text, which joins most
    texts of a group of near copies. Two texts that are joined by then need no further
    comparison, so only those outside the largest joined part meet all other blocks.
    """
    closer = _closer_groups(large, words, percent)
    placed = materialize(_in_blocks(large.select("node", "words").join(closer, "node")))
    # The first text visits every block.
    visits = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_block_of("blocks"))
    )
    links = materialize(_meet(placed.withColumn("meetings", visits.cast("array<string>")), words, percent))
    joined = connected_components(links, "a", "b").withColumnRenamed("component", "part")
    parts = placed.where("blocks > 1").join(joined, "node", "left").withColumn("part", F.coalesce("part", "node"))
    largest = parts.groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts")
    ).where("parts > 1")
    apart = materialize(parts.join(largest, "component").select("component", "node", "words", (F.col("part") == F.col("main")).alias("in_main")))
    sizes = apart.groupBy("component").agg(
        F.greatest(_blocks("in_main"), F.lit(1)).alias("main_blocks"), F.greatest(_blocks("not in_main"), F.lit(1)).alias("rest_blocks")
    )
    # "r m": block r of the rest meets block m of the main part; "r-s": two blocks of the rest meet.
    own, main, rest = (F.col(c) for c in ("own", "main_blocks", "rest_blocks"))
    with_rest = F.transform(F.sequence(F.lit(0), rest - 1), lambda r: F.concat_ws(" ", r, own))
    with_main = F.transform(F.sequence(F.lit(0), main - 1), lambda m: F.concat_ws(" ", own, m))
    among_rest = F.transform(
        F.array_remove(F.sequence(F.lit(0), rest - 1), own), lambda s: F.concat_ws("-", F.least(s, own), F.greatest(s, own))
    )
    met = apart.join(sizes, "component").withColumn(
        "own", F.when(F.col("in_main"), _block_of("main_blocks")).otherwise(_block_of("rest_blocks"))
    )
    met = met.withColumn("meetings", F.when(F.col("in_main"), with_rest).otherwise(F.concat(with_main, among_rest)))
    return links.unionByName(_meet(met, words, percent))


def _verified_links(docs: DataFrame, groups: DataFrame, id_col: str, text: str, words: int, percent: int) -> DataFrame:
    """Edges between texts whose full sets are similar enough; they join what all such pairs would join."""
    ship_package()
    members = docs.select(F.col(id_col).cast("bigint").alias("node"), F.col(text).cast("binary").alias("words")).join(groups, "node")
    placed = _in_blocks(materialize(members.dropDuplicates(["node"])))
    links = _meet(placed.where("blocks = 1").withColumn("meetings", F.array(F.lit("0"))), words, percent)
    large = materialize(placed.where("blocks > 1").select("component", "node", "words"))
    return links if large.isEmpty() else links.unionByName(_large_group_links(large, words, percent))


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                         percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles are ``percent`` % alike or more.

    Returns ``(id, n_shingles, component_id, kept)`` for every row: the smallest id
    reachable over links, and whether the row has that id. Texts without words, null
    ones included, and rows without an id are linked with nothing and kept. Rows that
    share an id count as one document, whose first text is compared.
    """
    signed = materialize(_signatures(docs, id_col, text, words, percent))
    known = signed.where(F.col("set_hash").isNotNull() & F.col(id_col).isNotNull())
    texts = materialize(
        known.groupBy("set_hash").agg(F.min(F.col(id_col).cast("bigint")).alias("rep"), F.first("bands").alias("bands"))
    )
    groups = _candidate_groups(texts)
    links = _verified_links(docs, groups, id_col, text, words, percent)
    found = connected_components(links, "a", "b")
    names = texts.join(found, F.col("rep") == F.col("node"), "left").select(
        "set_hash", F.coalesce("component", "rep").alias("component_id")
    )
    linked = known.join(names, "set_hash").select(id_col, "n_shingles", "component_id")
    alone = signed.where(F.col("set_hash").isNull() | F.col(id_col).isNull())
    return linked.unionByName(
        alone.select(id_col, "n_shingles", F.col(id_col).cast("bigint").alias("component_id"))
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    dropped = find_near_duplicates(docs, id_col, text).where(~F.col("kept")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
