"""Evaluation: content tokens, n-gram overlap, summary pairs, POS agreement, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosakata.functions import text as tx
from kosakata.functions.posmaps import gold_label
from kosakata.functions.wordsets import WordList, member


def content_tokens(texts: DataFrame, column: str, stopwords: WordList, out: str = "tokens") -> DataFrame:
    """Adds ``out``: lowercased letter-and-digit runs of ``column`` that are not stop words."""
    runs = tx.content_word_runs(column)
    stop = stopwords.inline()
    if stop is not None:
        return texts.withColumn(out, F.filter(runs, lambda t: ~member(t, stop)))
    # A long list is joined to the distinct words of each distinct text.
    words = texts.select(column).distinct().select(column, F.explode(F.array_distinct(runs)).alias("word"))
    listed = words.join(stopwords.words, "word", "left_semi").groupBy(column).agg(F.collect_list("word").alias("_listed"))
    kept = F.filter(runs, lambda t: ~F.array_contains(F.coalesce("_listed", F.array().cast("array<string>")), t))
    return texts.join(listed, column, "left").select(*texts.columns, kept.alias(out))


def overlap_scores(pred, ref) -> tuple[F.Column, F.Column, F.Column]:
    """Precision, recall and F1 of two n-gram arrays taken as sets; 0.0 on a zero denominator."""
    p, r = F.array_distinct(pred), F.array_distinct(ref)
    both = F.size(F.array_intersect(p, r)).cast("double")
    precision = F.when(F.size(p) > 0, both / F.size(p)).otherwise(0.0)
    recall = F.when(F.size(r) > 0, both / F.size(r)).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return precision, recall, f1


def ngram_overlap(pairs: DataFrame, candidate: str, reference: str, stopwords: WordList, n: int = 2) -> DataFrame:
    """Adds precision, recall and f1 of the content-token n-grams of two text columns."""
    texts = {"_candidate": candidate, "_reference": reference}
    tokens = pairs.select("*", *(F.coalesce(c, F.lit("")).alias(name) for name, c in texts.items()))
    for name in texts:
        tokens = content_tokens(tokens, name, stopwords, f"{name}_tokens")
    precision, recall, f1 = overlap_scores(*(tx.ngrams(f"{name}_tokens", n) for name in texts))
    return tokens.select(*pairs.columns, precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def macro_scores(scored: DataFrame) -> DataFrame:
    """``(pairs, precision, recall, f1)``: row count and unweighted means; 0.0 with no rows."""
    return scored.agg(
        F.count("*").alias("pairs"),
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")],
    )


def first_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in a total order, ranked 1..n (a distributed top-n, then a small window)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def pos_eval_sample(lexicon: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` lexicon words by text whose POS is set and has no 'NaN'."""
    usable = lexicon.where(F.col("part_of_speech").isNotNull() & ~F.col("part_of_speech").contains("NaN"))
    return first_n(usable.select("word", "part_of_speech"), [F.col("word")], n).select("rank", "word", "part_of_speech")


def gold_pos_table(sample: DataFrame, translations: DataFrame, tagged: DataFrame, column: str = "english") -> DataFrame:
    """``(word, english, tag, gold_pos)``: tags of the chosen column mapped to gold labels.

    ``tagged`` is ``(column, tag)`` from ``inference.tag_texts``.
    """
    base = sample.select("word").join(translations, "word", "left")
    joined = base.join(tagged, column, "left") if column in tagged.columns else base.withColumn("tag", F.lit(None))
    return joined.select("word", "english", "tag", gold_label(F.col("tag")).alias("gold_pos"))


def pos_vs_gold(sample: DataFrame, gold: DataFrame) -> DataFrame:
    """Lexicon POS against the gold label, matched on the trimmed lowercased word."""
    def key(c):
        return F.lower(tx.strip(c))

    s = sample.select(key("word").alias("k"), "word", "part_of_speech")
    g = gold.select(key("word").alias("k"), "gold_pos")
    return s.join(g, "k").select(
        "word", "part_of_speech", "gold_pos",
        F.coalesce(F.col("part_of_speech") == F.col("gold_pos"), F.lit(False)).alias("pos_match"),
    )


def pos_accuracy(compared: DataFrame) -> DataFrame:
    """``(compared, matches, accuracy)``; accuracy is NULL when nothing was compared."""
    return compared.agg(
        F.count("*").alias("compared"), F.count_if("pos_match").alias("matches")
    ).select("compared", "matches", F.try_divide(F.col("matches").cast("double"), F.col("compared")).alias("accuracy"))
