"""Benchmark passages in training text, found with suffix arrays over the training words.

A slice of documents is a shard with its own suffix array. All suffixes of the
benchmark items are binary-searched in it together, one word deeper at a time, which
gives every verbatim match, its length and its places. The benchmark is sent to the
tasks in blocks of bounded size; documents are never shuffled.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.llm.texts import map_texts

BLOCK_BYTES = 16 << 20
WINDOW = 10
#: Digits, letters and all bytes beyond ASCII make words; A-Z are lower-cased.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
FOUND = {"spans": "array<struct<start:int,stop:int>>", "item_ids": "array<bigint>", "longest_match": "int"}


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Passages:
    """The suffixes of a block of benchmark items, as numbers of the block's own words."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        split = [(i, w) for i, t in items if (w := words_of(t))]
        self.ids = {w: n for n, w in enumerate(sorted({x for _, ws in split for x in ws}), 1)}
        numbers = [np.array([self.ids[x] for x in ws], np.int32) for _, ws in split]
        #: All items one after another, each ended by -1, which matches no word.
        self.words = np.concatenate([x for n in numbers for x in (n, [-1])] or [np.zeros(0)]).astype(np.int32)
        starts, needed, owner = [], [], []
        at = 0
        for (item, _), n in zip(split, numbers):
            count = max(1, len(n) - window + 1)
            starts += range(at, at + count)
            needed += [min(window, len(n))] * count
            owner += [item] * count
            at += len(n) + 1
        self.starts, self.needed = np.array(starts, np.int64), np.array(needed, np.int64)
        self.owner = np.array([np.nan if o is None else o for o in owner], object)
        self.shortest = int(self.needed.min()) if len(starts) else 0


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` words (at least) that follow, by doubling the sorted length."""
    rank, length = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while length < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-length] = rank[length:] + 1 if length < len(rank) else 0
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(len(rank), np.int64)
        new[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        rank, length = new, length * 2
        if new[order[-1]] == len(new) - 1:
            break
    return order


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, word: np.ndarray, side: int) -> np.ndarray:
    """First place in each range low..high of the column with a value >= word (side 0) or > word (side 1)."""
    low, high = low.copy(), high.copy()
    while (low < high).any():
        middle = (low + high) >> 1
        right = (low < high) & (column[np.minimum(middle, len(column) - 1)] < word + side)
        low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
    return low


class Shard:
    """Suffix array over the runs of benchmark words in a slice of documents."""

    def __init__(self, documents: list[np.ndarray], passages: Passages):
        words = np.concatenate([x for d in documents for x in (d, [0])]).astype(np.int32)
        # A word unknown to the benchmark ends every match, so only long enough runs of known ones can hold any.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], words != 0, [0]])))
        begin, end = edges[0::2], edges[1::2]
        long = end - begin >= max(1, passages.shortest)
        mask = np.zeros(len(words) + 1, np.int8)
        np.add.at(mask, begin[long], 1)
        np.add.at(mask, np.minimum(end[long] + 1, len(words)), -1)  # with the 0 that ends the run
        self.places = np.flatnonzero(np.cumsum(mask[:-1]))
        self.words = words[self.places]
        self.passages = passages
        lengths = np.array([len(d) + 1 for d in documents])
        self.first = np.concatenate([[0], np.cumsum(lengths)])

    def search(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Occurring windows as (window, start in the shard), then per occurrence its document and longest match."""
        p, none = self.passages, np.zeros(0, np.int64)
        if not len(self.words) or not len(p.starts):
            return none, none, none, none
        order = suffix_array(self.words, int(p.needed.max()))
        low, high = np.zeros(len(p.starts), np.int64), np.full(len(p.starts), len(order))
        padded = np.concatenate([self.words, np.zeros(int(p.needed.max()), np.int32)])
        for depth in range(int(p.needed.max())):
            live = np.flatnonzero((p.needed > depth) & (low < high))
            if not len(live):
                break
            column, word = padded[order + depth], p.words[p.starts[live] + depth]
            low[live], high[live] = (
                _bound(column, low[live], high[live], word, 0), _bound(column, low[live], high[live], word, 1)
            )
        count = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
        found = order[np.repeat(low, count) + within]
        length = self._extend(window, found)
        start = self.places[found]
        return window, start, np.searchsorted(self.first, start, side="right") - 1, length

    def _extend(self, window: np.ndarray, found: np.ndarray) -> np.ndarray:
        p, length = self.passages, self.passages.needed[window].copy()
        live = np.arange(len(window))
        while len(live):
            item, doc = p.starts[window[live]] + length[live], found[live] + length[live]
            inside = (item < len(p.words)) & (doc < len(self.words))
            live, item, doc = live[inside], item[inside], doc[inside]
            live = live[p.words[item] == self.words[doc]]
            length[live] += 1
        return length


def _merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[dict]:
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])
    return [{"start": int(a), "stop": int(b)} for a, b in zip(starts[new], reach[last])]


def _searcher(passages: Passages):
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def search(texts: list[bytes]) -> list[pa.Array]:
        documents = []
        for t in texts:
            words = words_of(t)
            documents.append(np.fromiter(map(passages.ids.get, words, repeat(0)), np.int32, len(words)))
        shard = Shard(documents, passages)
        window, start, doc, length = shard.search()
        spans, items, longest = [[] for _ in texts], [[] for _ in texts], [0] * len(texts)
        order = np.argsort(doc, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(doc) else []:
            d = int(doc[rows[0]])
            begin = start[rows] - shard.first[d]
            spans[d] = _merge_spans(begin, begin + passages.needed[window[rows]])
            items[d] = sorted({int(i) for i in passages.owner[np.unique(window[rows])] if i == i})
            longest[d] = int(length[rows].max())
        return [
            pa.array([len(d) for d in documents], pa.int64()), pa.array(spans, span_type),
            pa.array(items, pa.list_(pa.int64())), pa.array(longest, pa.int32()),
        ]

    return search


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                        keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append to every document what it shares verbatim with benchmark items.

    A match is ``window`` consecutive words of an item (``item_id``, ``text``), or a
    whole shorter item. New columns: ``n_words``; ``spans``, the merged ranges of
    matched words; ``item_ids``, the sorted items matched; ``longest_match`` in words.
    Null texts have no words and match nothing, as do items without words; an item
    without an id marks words but is not listed. An empty benchmark matches nothing.
    """
    sized = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = range(max(1, -(-total // block_bytes)))
    found = docs.drop("n_words", *FOUND)
    keep = keep and [c for c in keep if c in found.columns]
    for block in blocks:
        rows = sized.where(F.pmod(F.xxhash64("text"), F.lit(len(blocks))) == block).collect()
        passages = Passages([(r.item_id, bytes(r.text)) for r in rows if r.text is not None], window)
        named = ", ".join(["n_words bigint", *(f"{name}_{block} {kind}" for name, kind in FOUND.items())])
        kept = keep and [*keep, *([text] if block + 1 < len(blocks) else []), *(f"{n}_{b}" for n in FOUND for b in range(block))]
        found = map_texts(found, named, lambda p=passages: _searcher(p), text, kept)
    spans, items, longest = ([F.col(f"{name}_{block}") for block in blocks] for name in FOUND)
    whole = {
        "spans": spans[0] if len(blocks) == 1 else F.aggregate(F.array_sort(F.concat(*spans)), F.array().cast(FOUND["spans"]), _add_span),
        "item_ids": F.array_sort(F.array_distinct(F.concat(*items))),
        "longest_match": longest[0] if len(blocks) == 1 else F.greatest(*longest),
    }
    carried = [c for c in docs.columns if c in (keep if keep is not None else found.columns)]
    return found.select(*carried, "n_words", *(c.alias(name) for name, c in whole.items()))


def _add_span(spans, span):
    """Append a span to sorted ones, or widen the last one that it touches."""
    last = F.try_element_at(spans, F.lit(-1))
    widened = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
    touches = (F.size(spans) > 0) & (last["stop"] >= span["start"])
    return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(widened))).otherwise(
        F.concat(spans, F.array(span))
    )


def drop_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return find_benchmark_text(docs, benchmark, text).where(F.size("spans") == 0).select(docs.columns)
