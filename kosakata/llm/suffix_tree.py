"""Language model scores from a probabilistic suffix tree over characters.

The tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996) holds contexts of up to
``DEPTH`` characters. Spark counts the contexts of the whole corpus; one is a node when its
next characters diverge from what the nearest shorter node predicts. The test weighs all
occurrences, so the tree grows with the corpus. Distributions are smoothed towards the
shorter node's, and each character is predicted by the longest node that fits.

Neither the tree nor the word counts are ever collected: words and runs of characters
common enough to be bounded in number are sent to the tasks, the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosakata.functions.shipping import ship_package
from kosakata.llm.texts import map_texts, slices
from kosakata.sources.store import materialize

DEPTH = 5
DIVERGENCE = 20.0  # least gain of a context in nats over all its occurrences
COMMON_SHARE = 2e-6
COMMON_GRAMS = 1e-7
#: Bytes of text whose grams or words are counted at once, and different grams held in a task.
GRAMS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 23
GRAMS_HELD = 1 << 20
SCORED_AT_ONCE = 1 << 20
#: Ends a text, among characters as among words; no word holds a line break.
END = b"\n"
GRAMS = "array<struct<old:bigint,new:bigint>>"

#: A gram is a character with the DEPTH before it: the older half in ``old``, the newer in ``new``.
BITS = 21
HALF = (DEPTH + 1) // 2
CHARACTERS = 0x110000
#: So many different characters at most can be numbered for a gram to fit one integer.
WIDEST = int(2 ** (63 / (DEPTH + 1))) - 1


def characters(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, A-Z lower-cased; a text without any has an empty one."""
    # Read as they are: the functions below look at ASCII only, so bytes that are no UTF-8 do no harm.
    plain = pc.fill_null(texts.cast(pa.binary()), b"").view(pa.string())
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(plain)))


def symbols(words: pa.ListArray) -> np.ndarray:
    """Characters of all texts: DEPTH ends, the words parted by one space, then the end."""
    framed = pc.binary_join_element_wise((END * DEPTH).decode(), pc.binary_join(words, " "), END.decode(), "")
    return characters(b"".join(framed.cast(pa.binary()).to_pylist()))


def _text_starts(s: np.ndarray) -> np.ndarray:
    """Where each text starts; line breaks stand only around the texts."""
    return np.flatnonzero(s == END[0])[:: DEPTH + 1]


def _numbered(ranks: np.ndarray, width: int) -> np.ndarray:
    """The gram that ends at each place from DEPTH on, as one number to the base ``width``."""
    half = np.zeros(len(ranks) - HALF + 1, np.int64)
    for k in range(HALF):
        half *= width
        half += ranks[k : len(ranks) - HALF + 1 + k]
    return half[:-HALF] * width**HALF + half[HALF:]


def _halves(codes: np.ndarray, alphabet: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``old`` and ``new`` of numbered grams."""
    halves = [np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)]
    for k in range(DEPTH + 1):
        codes, rank = np.divmod(codes, width)
        halves[k < HALF] |= alphabet[rank] << BITS * (k % HALF)
    return halves[0], halves[1]


class GramCounts:
    """Counts of grams, summed over many texts before they leave the task.

    Characters are numbered as they come. When there are more than WIDEST, or many
    different grams, the counts so far are given out and counting starts anew.
    """

    def __init__(self):
        self.ranks = np.full(CHARACTERS, -1, np.int64)
        self.alphabet = np.zeros(0, np.int64)
        self.held: list[tuple[np.ndarray, ...]] = []  # codes, times seen, times in training
        self.merged = 0

    def add(self, s: np.ndarray, counted: np.ndarray, training: bool) -> Iterator[pa.RecordBatch]:
        """Count the grams of ``s`` that end where ``counted`` holds."""
        ranks = self.ranks[s]
        strange = np.unique(s[ranks < 0])
        if len(self.alphabet) + len(strange) > WIDEST:
            yield from self.rows()
            strange = np.unique(s)
            if len(strange) > WIDEST:
                half = len(s) // 2
                yield from self.add(s[: half + DEPTH], counted[: half + DEPTH], training)
                yield from self.add(s[half:], counted[half:], training)
                return
        if len(strange):
            self.ranks[strange] = np.arange(len(strange)) + len(self.alphabet)
            self.alphabet = np.append(self.alphabet, strange)
            ranks = self.ranks[s]
        codes, times = np.unique(_numbered(ranks, WIDEST)[counted[DEPTH:]], return_counts=True)
        self.held.append((codes, times, times * training))
        if sum(len(h[0]) for h in self.held) - self.merged > GRAMS_HELD:
            self._merge()
            if self.merged > GRAMS_HELD:
                yield from self.rows()

    def _merge(self) -> None:
        codes, *times = map(np.concatenate, zip(*self.held))
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        self.held = [(codes[first], *(np.add.reduceat(t[order], first) for t in times))]
        self.merged = len(first)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """Give out the counts and forget them."""
        if self.held:
            self._merge()
            codes, *times = self.held[0]
            columns = [*_halves(codes, self.alphabet, WIDEST), *times]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["old", "new", "seen", "times"])
        self.ranks[self.alphabet] = -1
        self.alphabet, self.held, self.merged = self.alphabet[:0], [], 0


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of ``(text, training)`` rows with their counts in all texts and in those for training."""
    counts = GramCounts()
    for batch in batches:
        for training in (False, True):
            texts = batch.column(0).filter(pc.equal(batch.column(1), training))
            for start, stop in slices(texts, GRAMS_AT_ONCE):
                s = symbols(split_words(texts[start:stop]))
                counted = np.ones(len(s), bool)
                counted[_text_starts(s)[:, None] + np.arange(DEPTH)] = False
                yield from counts.add(s, counted, training)
    yield from counts.rows()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0)
        for start, stop in slices(texts, WORDS_AT_ONCE):
            found = split_words(texts[start:stop]).flatten().value_counts()
            words, times = found.field("values").cast(pa.binary()), found.field("counts")
            real = pc.not_equal(words, b"")
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.filter(real), pa.array([END])]), pa.concat_arrays([times.filter(real), pa.array([stop - start])])],
                names=["token", "times"],
            )


def _shorter(length: int) -> list[Column]:
    """The gram cut to a context of ``length`` characters."""
    kept = [max(0, length + 1 - HALF), min(length + 1, HALF)]
    return [F.col(c).bitwiseAND(F.lit((1 << BITS * n) - 1)).alias(c) for c, n in zip(("old", "new"), kept)]


def suffix_tree(docs: DataFrame, training: Column, text: str = "text", divergence: float = DIVERGENCE) -> DataFrame:
    """``(old, new, seen, chance)``: every gram of the texts, how often it occurs, and the chance of
    its last character after the others by the tree learnt where ``training`` holds.
    """
    ship_package()
    counted = docs.select(F.col(text).cast("binary"), F.coalesce(training, F.lit(False))).mapInArrow(
        _count_grams, "old bigint, new bigint, seen bigint, times bigint"
    )
    totals = [F.sum("seen").alias("seen"), F.sum("times").alias("times")]
    levels = [materialize(counted.groupBy("old", "new").agg(*totals))]
    for length in reversed(range(DEPTH)):
        levels.append(materialize(levels[-1].groupBy(*_shorter(length)).agg(*totals)))
    characters = levels.pop()
    total = characters.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    # A character that never occurred is spelt in bytes, all equally likely.
    size = 1 + sum((F.col("new") >= first).cast("int") for first in (0x80, 0x800, 0x10000))
    chances = characters.select("old", "new", ((F.col("times") + 128 * F.pow(F.lit(256.0), -size)) / (total + 128)).alias("chance"))
    for length in range(1, DEPTH + 1):
        old, new = _shorter(length - 1)
        shorter = chances.select(F.col("old").alias("o"), F.col("new").alias("n"), F.col("chance").alias("base"))
        level = levels.pop().withColumns({"o": old, "n": new}).join(shorter, ["o", "n"])
        context = Window.partitionBy("old", F.shiftright("new", BITS))
        level = level.withColumns({"all": F.sum("times").over(context), "kinds": F.sum((F.col("times") > 0).cast("int")).over(context)})
        gain = F.when(F.col("times") > 0, F.col("times") * F.log(F.col("times") / F.col("all") / F.col("base")))
        own = (F.col("times") + F.col("kinds") * F.col("base")) / (F.col("all") + F.col("kinds"))
        level = level.withColumn("gain", F.sum(gain).over(context))
        chances = level.select("old", "new", "seen", F.when(F.col("gain") >= divergence, own).otherwise(F.col("base")).alias("chance"))
    return materialize(chances)


#: No gram's number: an empty slot, and a gram with a character that has no number.
FREE, STRANGE = -1, -2


class GramTable:
    """log10 chances of numbered grams in an open-addressed table that answers for whole arrays.

    A gram that finds no place within PROBES slots is left out, the rarest first, and so
    counts as one of those that are joined.
    """

    PROBES = 6

    def __init__(self, codes: np.ndarray, logs: np.ndarray):
        """``codes`` from the rarest to the most frequent gram."""
        self.bits = max(4, int(4 * len(codes)).bit_length())
        # A gram and its chance lie side by side, so that both are fetched at once.
        self.table = np.full((1 << self.bits, 2), FREE)
        keys, held = self.table[:, 0], self.table[:, 1].view(np.float64)
        for probe in range(self.PROBES):
            at = self._slots(codes, probe) & (1 << self.bits) - 1
            free = keys[at] == FREE
            keys[at[free]] = codes[free]
            placed = keys[at] == codes
            held[at[placed]] = logs[placed]
            codes, logs = codes[~placed], logs[~placed]

    def _slots(self, codes: np.ndarray, probe: int) -> np.ndarray:
        slots = codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots >>= np.uint64(64 - self.bits)
        return slots.view(np.int64) + probe if probe else slots.view(np.int64)

    def _fetch(self, codes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.table.take(self._slots(codes, probe), axis=0, mode="wrap")
        return rows[:, 0], rows[:, 1].view(np.float64)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each gram, 0 where it is not held, and whether it is."""
        keys, held = self._fetch(codes, 0)
        found = keys == codes
        logs = np.where(found, held, 0.0)
        left = np.flatnonzero(~found & (codes != STRANGE) & (keys != FREE))
        for probe in range(1, self.PROBES):
            keys, held = self._fetch(codes[left], probe)
            hit = keys == codes[left]
            logs[left[hit]], found[left[hit]] = held[hit], True
            left = left[~hit & (keys != FREE)]
        return logs, found


class CommonGrams:
    """log10 chances of the grams that make up at least ``share`` of all, for use in the tasks."""

    def __init__(self, chances: DataFrame, share: float):
        total = chances.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
        found = chances.where(F.col("seen") >= share * total).select("old", "new", "seen", F.log10("chance").alias("log")).toArrow()
        old, new, seen, logs = (found[c].to_numpy() for c in ("old", "new", "seen", "log"))
        last, times = np.unique(new & ((1 << BITS) - 1), return_counts=True)
        self.alphabet = np.sort(last[np.argsort(-times, kind="stable")[: WIDEST - 1]])
        ranks, codes = self._ranks(), np.zeros(len(old), np.int64)
        inside = np.ones(len(old), bool)
        for half in (old, new):
            for k in reversed(range(HALF)):
                rank = ranks[half >> BITS * k & ((1 << BITS) - 1)]
                inside &= rank < len(self.alphabet)
                codes = codes * len(self.alphabet) + rank
        order = np.argsort(seen[inside], kind="stable")
        self.codes, self.logs = codes[inside][order], logs[inside][order]

    def _ranks(self) -> np.ndarray:
        ranks = np.full(CHARACTERS, len(self.alphabet), np.int64)
        ranks[self.alphabet] = np.arange(len(self.alphabet))
        return ranks

    def scorer(self):
        """A function from the words of texts to the sum over each one's common grams, and its others.

        The others are given as ``old`` and ``new``, with the number of them in each text.
        """
        ranks, table = self._ranks(), GramTable(self.codes, self.logs)

        def score(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            s = symbols(words)
            starts = _text_starts(s)
            rank = ranks[s]
            codes = np.concatenate([np.full(DEPTH, STRANGE), _numbered(rank, len(self.alphabet))])
            strange = np.flatnonzero(rank == len(self.alphabet))
            codes[np.minimum(strange[:, None] + np.arange(DEPTH + 1), len(s) - 1)] = STRANGE
            logs, found = table.look_up(codes)
            found[starts[:, None] + np.arange(DEPTH)] = True
            logs[starts[:, None] + np.arange(DEPTH)] = 0.0
            at = np.flatnonzero(~found)
            old, new = (sum(s[at - k].astype(np.int64) << BITS * (k % HALF) for k in part) for part in (range(HALF, 2 * HALF), range(HALF)))
            per_text = np.diff(np.searchsorted(at, np.append(starts, len(s))))
            return np.add.reduceat(logs, starts), old, new, per_text

        return score


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(token, times)`` over all texts; the end of a text counts as a token, a line break."""
    ship_package()
    counted = docs.select(F.col(text).cast("binary")).mapInArrow(_count_words, "token binary, times bigint")
    return counted.groupBy("token").agg(F.sum("times").alias("times"))


class _Gains(dict):
    """What common words add to a score; not a number for all others."""

    def __missing__(self, word: bytes) -> float:
        return math.nan


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by the suffix tree and by add-one word counts, both learnt where ``training`` holds.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``. Scores are
    log10 probabilities. A null text is an empty one: a single end. Without training
    texts every character is equally likely and no word is known.
    """
    learnt = docs.where(training)
    chances = suffix_tree(docs, training, text)
    grams = CommonGrams(chances, COMMON_GRAMS)
    words = materialize(count_words(learnt, text))
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    common = {
        bytes(r.token): r.times for r in words.where(F.col("times") >= COMMON_SHARE * total).where("times > 0").collect()
    }

    def make():
        gains = _Gains({w: float(np.log10(n + 1)) for w, n in common.items()} | {b"": 0.0})
        score_grams = grams.scorer()

        def score(texts: list[bytes]) -> list[pa.Array]:
            words = split_words(pa.array(texts, pa.binary()))
            scores, old, new, others = score_grams(words)
            # Each different word is looked up once; the end follows the words of every text.
            coded = words.flatten().cast(pa.binary()).dictionary_encode()
            different = pa.concat_arrays([coded.dictionary, pa.array([END])])
            stops = words.offsets.to_numpy()[1:]
            tokens = np.insert(coded.indices.to_numpy(), stops, len(different) - 1)
            starts = np.append(0, stops + np.arange(1, len(texts) + 1))
            known = np.fromiter(map(gains.__getitem__, different.to_numpy(zero_copy_only=False)), np.float64, len(different))[tokens]
            sums = np.add.reduceat(np.nan_to_num(known), starts[:-1])
            unknown = np.flatnonzero(np.isnan(known))
            tails, rare = np.searchsorted(unknown, starts), different.take(pa.array(tokens[unknown]))
            blank = pc.equal(pc.binary_length(pc.binary_join(words, "")), 0).to_numpy(zero_copy_only=False)
            structs = pa.StructArray.from_arrays([pa.array(old), pa.array(new)], ["old", "new"])
            return [
                pa.array(np.diff(starts) - blank), pa.array(sums), pa.array(scores),
                pa.ListArray.from_arrays(pa.array(tails, pa.int32()), rare),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(others)]), pa.int32()), structs),
            ]

        return score

    outputs = f"n_tokens bigint, gain double, score double, rare array<binary>, grams {GRAMS}"
    scored = materialize(map_texts(docs, outputs, make, text, [id_col], SCORED_AT_ONCE).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("token"))
    joined = rare.join(words.hint("shuffle_hash"), "token").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("times") + 1)).alias("rare_gain")
    )
    others = scored.select("row", F.explode("grams").alias("g")).select("row", "g.old", "g.new")
    logs = others.join(chances.hint("shuffle_hash"), ["old", "new"]).groupBy("row").agg(F.sum(F.log10("chance")).alias("rare_score"))
    gain = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
    return scored.join(joined, "row", "left").join(logs, "row", "left").select(
        id_col, "n_tokens", (F.col("n_tokens") - F.size("rare") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (gain - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
