"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

Each word is a segment tree whose leaves hold the merge rank of a symbol and its
right neighbour. The root is the lowest rank, the leftmost on a tie; after a merge
the three leaves it touches are updated upwards, until no pair can merge. The trees
of many words are rows of shared arrays, so one numpy call steps all of them.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kosakata.llm.texts import map_texts

NO_PAIR = np.iinfo(np.int64).max
CACHED_WORDS = 400_000
TREE_CELLS = 1 << 20


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(free)) for b in range(256)]


class Vocabulary:
    """Tokens, merge ranks and word pattern of a tokenizer file (JSON, BPE with word ends)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int32)
        self.last = np.array([ids[s + end] for s in symbols], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * len(self.tokens) + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where they do not merge; symbol -1 is none."""
        key = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], -1)


def merge_words(vocab: Vocabulary, words: list[bytes]) -> list[bytes]:
    """Token ids of each word, as little-endian unsigned 32-bit integers."""
    out: list[bytes] = [b""] * len(words)
    widths = np.array([len(w).bit_length() for w in words])  # leaves: a power of two above the length
    for width in np.unique(widths):
        rows, leaves = np.flatnonzero(widths == width), 1 << int(width)
        step = max(1, TREE_CELLS // leaves)
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            symbols = _merge(vocab, [words[i] for i in part], leaves)
            left = symbols >= 0
            flat, ends = symbols[left].astype("<u4").tobytes(), np.cumsum(left.sum(1)) * 4
            for i, start, stop in zip(part, [0, *ends], ends):
                out[i] = flat[start:stop]
    return out


def _merge(vocab: Vocabulary, words: list[bytes], leaves: int) -> np.ndarray:
    symbols = np.full((len(words), leaves), -1, np.int32)
    for row, word in zip(symbols, words):
        row[: len(word)] = vocab.inner[np.frombuffer(word, np.uint8)]
        row[len(word) - 1] = vocab.last[word[-1]]
    # The last cell of a row is always empty: it ends the chain on both sides.
    following = np.tile(np.minimum(np.arange(1, leaves + 1), leaves - 1), (len(words), 1))
    previous = np.tile(np.arange(-1, leaves - 1) % leaves, (len(words), 1))

    def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        rank = vocab.rank(left, right)
        return np.where(rank < 0, NO_PAIR, rank * leaves + at)

    tree = [np.full(symbols.shape, NO_PAIR)]
    tree[0][:, :-1] = leaf(symbols[:, :-1], symbols[:, 1:], np.arange(leaves - 1))
    while tree[-1].shape[1] > 1:
        tree.append(np.minimum(tree[-1][:, 0::2], tree[-1][:, 1::2]))
    live = np.arange(len(words))
    while True:
        live = live[tree[-1][live, 0] != NO_PAIR]
        if not len(live):
            return symbols
        rank, at = np.divmod(tree[-1][live, 0], leaves)
        gone = following[live, at]
        after, before = following[live, gone], previous[live, at]
        symbols[live, at], symbols[live, gone] = vocab.merged[rank], -1
        following[live, at], previous[live, after] = after, at
        tree[0][live, gone] = NO_PAIR
        tree[0][live, at] = leaf(symbols[live, at], symbols[live, after], at)
        tree[0][live, before] = leaf(symbols[live, before], symbols[live, at], before)
        touched = [gone, at, before]
        for below, level in zip(tree, tree[1:]):
            touched = [t >> 1 for t in touched]
            for t in touched:
                level[live, t] = np.minimum(below[live, 2 * t], below[live, 2 * t + 1])


class Encoder:
    """Encodes texts, remembering the ids of words it has met."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.pieces = regex.compile(vocab.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")") if vocab.special else None
        self.known: dict[bytes, bytes] = {}

    def _split(self, chunk: bytes) -> list[bytes | int]:
        """Words and special tokens of a run of text without white space."""
        text = chunk.decode("utf-8", "replace")
        parts = self.special.split(text) if self.special else [text]
        out: list[bytes | int] = []
        for part in parts:
            if part in self.vocab.special:
                out.append(self.vocab.special[part])
            else:
                # One character at a time, as a final capital sigma is no exception here.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += [p.encode() for p in self.pieces.findall(plain)]
        return out

    def learn(self, chunks: set[bytes]) -> None:
        split = {c: self._split(c) for c in chunks}
        words = list({p for parts in split.values() for p in parts if isinstance(p, bytes)})
        ids = dict(zip(words, merge_words(self.vocab, words)))
        for chunk, parts in split.items():
            self.known[chunk] = b"".join(ids[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in parts)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [t.split() for t in texts]
        self.learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``token_ids``: the tokens of the whole text as packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of the tokenizer file, read on the driver. Special tokens
    written out in a text become their ids; none are added. A null, empty or blank
    text has no tokens.
    """
    vocab = Vocabulary(tokenizer)

    def make():
        encoder = Encoder(vocab)
        return lambda texts: [pa.array(encoder(texts), pa.binary())]

    return map_texts(docs, "token_ids binary", make, text, keep)


def decode(tokens: DataFrame, tokenizer: str, token_ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Append ``decoded``: the tokens of packed ids, special ones included, joined by one space."""
    vocab = Vocabulary(tokenizer)

    def make():
        names = vocab.tokens
        return lambda packed: [
            pa.array([" ".join(map(names.__getitem__, np.frombuffer(p, "<u4").tolist())) for p in packed], pa.string())
        ]

    return map_texts(tokens, "decoded string", make, token_ids, keep)
