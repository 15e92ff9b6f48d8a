"""Sentences of the corpus: splitting, matching lexicon words, polarity scores."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.functions import text as tx
from kosakata.operators.evaluate import first_n
from kosakata.sources.store import materialize

FIRST_IDS = 1000


def split_sentences(records: DataFrame) -> DataFrame:
    """``(doc_id, sentence_no, sentence)`` from each record's raw content."""
    return records.select("doc_id", F.posexplode(tx.split_sentences("content")).alias("pos", "sentence")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence"
    )


def _alphabet_class(words: DataFrame) -> tuple[str, int, int]:
    # The characters lexicon words are made of (bounded by the distinct code
    # points in the words, not by their number) and their length range.
    lowered = words.select(F.lower("word").alias("w"))
    chars = [r.c for r in lowered.select(F.explode(F.split("w", "")).alias("c")).where(F.col("c") != "")
             .distinct().collect()]
    stats = lowered.agg(F.min(F.length("w")).alias("lo"), F.max(F.length("w")).alias("hi")).first()
    cls = "[" + "".join(re.escape(c) for c in sorted(chars)) + "]+"
    return cls, stats["lo"] or 0, stats["hi"] or 0


def match_sentences(sentences: DataFrame, words: DataFrame) -> DataFrame:
    """Sentences containing a lexicon word as a case-insensitive substring.

    ``words`` has ``(word, first_doc, first_pos)``; the reported word is the
    matching one first in that order. Every occurrence of a word lies inside a
    maximal run of characters the lexicon words are made of, so the join runs
    on such runs: distinct runs are cut into their substrings of word lengths,
    equi-joined to the lexicon, and the best word per run is joined back to
    the sentences. No sentence is compared with every word.
    """
    lexicon = words.select(F.lower("word").alias("sub"), F.struct("first_doc", "first_pos", "word").alias("o"))
    cls, lo, hi = _alphabet_class(words)
    if hi == 0:
        return sentences.select("doc_id", "sentence_no", "sentence", F.lit(None).cast("string").alias("matched_word")).limit(0)
    runs = sentences.select(
        "doc_id", "sentence_no",
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("sentence"), F.lit(cls), 0))).alias("run"),
    )
    distinct_runs = runs.select("run").distinct()
    n = F.length("run")
    lengths = F.sequence(F.lit(lo), F.least(F.lit(hi), n))
    subs = distinct_runs.where(n >= lo).select(
        "run",
        F.explode(F.flatten(F.transform(
            lengths, lambda k: F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.substring("run", i, k)))
        )).alias("sub"),
    ).distinct()
    best_per_run = subs.join(lexicon, "sub").groupBy("run").agg(F.min("o").alias("o"))
    best = runs.join(best_per_run, "run").groupBy("doc_id", "sentence_no").agg(F.min("o").alias("o"))
    return sentences.join(best, ["doc_id", "sentence_no"]).select("doc_id", "sentence_no", "sentence", F.col("o.word").alias("matched_word"))


def first_matched(records: DataFrame, doc_ids: DataFrame, words: DataFrame, n: int) -> DataFrame:
    """The first ``n`` matched sentences in document order, ranked from 1.

    Records are matched from the smallest id on, over a range of ids that grows tenfold
    until it holds ``n`` such sentences or all records. ``doc_ids`` holds the ids in one
    column; its bounds are read without the texts.
    """
    low, high = doc_ids.agg(*(f(doc_ids.columns[0]) for f in (F.min, F.max))).first()
    span = FIRST_IDS
    while True:
        is_all = low is None or low + span > high
        part = records if is_all else records.where(F.col("doc_id") < low + span)
        matched = match_sentences(split_sentences(part), words)
        top = materialize(first_n(matched, [F.col("doc_id"), F.col("sentence_no")], n))
        if is_all or top.count() == n:
            return top
        span *= 10


def sentence_polarity(matched: DataFrame, valence: DataFrame) -> DataFrame:
    """Positive, neutral, negative and compound scores and a category per sentence.

    Tokens are the lowercased white-space pieces stripped of non-alphanumeric
    ends. A token's valence is the mean of the valence rows of its lowercased
    word. With ``s`` the sum of valences, compound = s / sqrt(s*s + 15); the
    other scores are the shares of tokens with positive, no or zero, and
    negative valence. No tokens: all four are 0. Only scored tokens are shuffled.
    """
    lexicon = valence.groupBy(F.lower("word").alias("token")).agg(F.avg("valence").alias("v"))
    toks = matched.select("doc_id", "sentence_no", tx.polarity_tokens("sentence").alias("tokens"))
    scored = (
        toks.select("doc_id", "sentence_no", F.explode("tokens").alias("token"))
        .join(lexicon, "token")
        .groupBy("doc_id", "sentence_no")
        .agg(F.sum("v").alias("s"), F.count_if(F.col("v") > 0).alias("pos"), F.count_if(F.col("v") < 0).alias("neg"))
    )
    j = toks.select("doc_id", "sentence_no", F.size("tokens").alias("n")).join(
        scored, ["doc_id", "sentence_no"], "left"
    )
    s = F.coalesce(F.col("s"), F.lit(0.0))
    n = F.col("n").cast("double")
    has = F.col("n") > 0
    n_pos = F.coalesce(F.col("pos"), F.lit(0))
    n_neg = F.coalesce(F.col("neg"), F.lit(0))
    pos = F.when(has, n_pos / n).otherwise(0.0)
    neg = F.when(has, n_neg / n).otherwise(0.0)
    neu = F.when(has, (F.col("n") - n_pos - n_neg) / n).otherwise(0.0)
    compound = F.when(has, s / F.sqrt(s * s + 15.0)).otherwise(0.0)
    out = j.select(
        "doc_id", "sentence_no",
        pos.alias("positive_score"), neu.alias("neutral_score"), neg.alias("negative_score"),
        compound.alias("compound_score"),
    )
    return out.withColumn("sentiment_category", tx.sentence_sentiment_label("compound_score"))
