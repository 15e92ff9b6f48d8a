"""Personal data in text: known forms, and unseen ones learnt from their contexts.

Matches of the known forms are seeds. The words around them become lexical patterns,
and Spark scores the graph of patterns and the strings they surround in turns, until no
new string is found: a pattern by how far the trusted strings it surrounds are of one
kind, a string by the patterns that surround it. Strings of trusted patterns are reported
beside the seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosakata.llm.texts import map_texts
from kosakata.sources.store import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where a run of digits does, which spares a search from each digit of a long run.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Strings that may identify somebody: five characters or more with a digit or an at sign inside a word.
MENTION = re.compile(r"(?<!\S)(?=[^\s0-9@]*[0-9@])[^\s]{5,}")
#: Groups of digits parted by single spaces, as in a local phone number.
GROUPS = re.compile(r"(?<!\S)[(]?[0-9][0-9()/.-]*(?: [(]?[0-9][0-9()/.-]*)+(?![^\s,;:!?\"'\]>])")
EDGES = ".,;:!?\"'()[]<>|#$%&*"
CONTEXT_CHARS = 80

LEAST_SEEDS = 3
TRUSTED = 0.8

SPAN = "struct<start:int,rank:int,kind:string,stop:int>"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each at sign to the left: a search from the left would try every start in long words.
    done = at = 0
    while m := DOMAIN.search(text, at):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = at = m.end()
        else:
            at = m.start() + 1


def _digits(match: str) -> str:
    return "".join(c for c in match if "0" <= c <= "9")


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, rank of the kind, stop)`` of the known forms, leftmost and without overlap in each kind."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]  # Python refuses to convert very long numbers
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        number = _digits(m[0])
        if 12 <= len(number) <= 19 and passes_luhn(number):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _contexts(text: str, start: int, stop: int) -> list[str]:
    """The two words before, and the word before with the word after."""
    before = text[max(0, start - CONTEXT_CHARS) : start].lower().split()[-2:]
    after = text[stop : stop + CONTEXT_CHARS].lower().split()[:1]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Seeds and other strings that may identify somebody, with the patterns around them."""
    for start, rank, stop in spans:
        yield {"start": start, "stop": stop, "rank": rank, "value": text[start:stop].lower(), "patterns": _contexts(text, start, stop)}
    for form in (MENTION, GROUPS):
        taken = 0
        for m in form.finditer(text):
            start, stop = m.start() + len(m[0]) - len(m[0].lstrip(EDGES)), m.end() - len(m[0]) + len(m[0].rstrip(EDGES))
            while taken < len(spans) and spans[taken][2] <= start:
                taken += 1
            if stop - start >= 5 and not any(a < stop and start < b for a, _, b in spans[taken : taken + len(KINDS) + 1]):
                yield {"start": start, "stop": stop, "rank": None, "value": text[start:stop].lower(), "patterns": _contexts(text, start, stop)}


def _extract(texts: list[bytes]) -> list[pa.Array]:
    spans, mentions = [], []
    for raw in texts:
        text = raw.decode("utf-8", "replace")
        found = known_spans(text)
        spans.append([{"start": a, "rank": r, "kind": KINDS[r], "stop": b} for a, r, b in found])
        mentions.append(list(_mentions(text, found)))
    i, s = pa.int32(), pa.string()
    return [
        pa.array(spans, pa.list_(pa.struct([("start", i), ("rank", i), ("kind", s), ("stop", i)]))),
        pa.array(mentions, pa.list_(pa.struct([("start", i), ("stop", i), ("rank", i), ("value", s), ("patterns", pa.list_(s))]))),
    ]


def trusted_values(mentions: DataFrame, least_seeds: int = LEAST_SEEDS, trusted: float = TRUSTED) -> DataFrame:
    """``(value, rank)`` of strings that trusted patterns surround and that no known form fits.

    ``mentions`` has ``value``, ``rank`` (null unless a known form) and ``patterns``.
    A pattern is trusted for a kind when it surrounds at least ``least_seeds`` different
    trusted strings of it, and these are ``trusted`` of those whose kind is known.
    """
    edges = materialize(
        mentions.select("value", "rank", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "value").agg(F.max("rank").alias("rank"))
    )
    seeds = edges.where("rank is not null").select("value", "rank").distinct()
    unknown = edges.where("rank is null").select("pattern", "value")
    found, known = None, seeds
    while True:
        support = edges.select("pattern", "value").join(known, "value").groupBy("pattern", "rank").agg(F.count("*").alias("n"))
        support = support.withColumn("all", F.sum("n").over(Window.partitionBy("pattern")))
        patterns = support.where((F.col("n") >= least_seeds) & (F.col("n") >= trusted * F.col("all"))).select("pattern", "rank")
        new = unknown.join(patterns, "pattern").join(known.select("value"), "value", "left_anti")
        new = materialize(new.groupBy("value").agg(F.mode("rank", True).alias("rank")))
        found = new if found is None else found.unionByName(new)
        if new.isEmpty():
            return found
        known = seeds.unionByName(found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, known, learnt)`` for every document: arrays of spans in characters.

    ``known`` holds e-mail addresses, IP addresses, card numbers that pass the Luhn test
    and international phone numbers; ``learnt`` holds further strings found by context,
    under the kind of their patterns' seeds. A null text is an empty one and has none.
    """
    found = materialize(
        map_texts(
            docs, f"known array<{SPAN}>, mentions array<struct<start:int,stop:int,rank:int,value:string,patterns:array<string>>>",
            lambda: _extract, text, [id_col],
        ).withColumn("row", F.monotonically_increasing_id())
    )
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    values = trusted_values(mentions)
    kinds = F.array(*map(F.lit, KINDS))
    learnt = (
        mentions.where("rank is null").drop("rank").join(values, "value")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "rank", kinds[F.col("rank")].alias("kind"), "stop"))).alias("learnt"))
    )
    return found.join(learnt, "row", "left").select(
        id_col, "known", F.coalesce("learnt", F.array().cast(f"array<{SPAN}>")).alias("learnt")
    )
