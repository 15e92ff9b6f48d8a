"""From article records to cleaned lines, token arrays and word-list filters.

An article record is rendered as archive text, split into lines, cleaned line by
line and tokenised. All of it is row-local: one article record is one row, the
lines live in an array and the word lists are hash sets in the plan, so the
whole step runs without a shuffle. Only when a word list is too large to inline
does ``token_arrays`` fall back to joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.functions import text as tx
from kosakata.functions.wordsets import WordList, member

TOKEN_COLUMNS = ("tokens", "deduplicated_tokens", "stop_tokens", "minus_tokens", "final_tokens")


def archive_lines(records: DataFrame) -> DataFrame:
    """Raw lines of each rendered record: ``(doc_id, line_no, value)``, numbered from 1."""
    rendered = tx.render_article("url", "title", "content")
    return records.select("doc_id", F.posexplode(F.split(rendered, "\n", -1)).alias("pos", "value")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )


def clean_text(records: DataFrame) -> DataFrame:
    """Cleaned non-empty lines of each record: ``(doc_id, line_no, value)``."""
    return (
        archive_lines(records)
        .select("doc_id", "line_no", tx.clean_line("value").alias("value"))
        .where(F.col("value") != "")
    )


def clean_lines(records: DataFrame) -> DataFrame:
    """Each record with ``cleaned``, its non-empty cleaned lines in line order, as an array."""
    rendered = tx.render_article("url", "title", "content")
    cleaned = F.filter(F.transform(F.split(rendered, "\n", -1), lambda line: tx.clean_line(line)), lambda v: v != "")
    return records.withColumn("cleaned", cleaned)


def assemble_records(records: DataFrame) -> DataFrame:
    """Runs of consecutive non-blank raw lines, each run one record.

    Lines are stripped and joined by a space; blank lines end a run and never
    form one. Output ``(doc_id, record_no, text)``, ``record_no`` from 1.
    """
    rendered = tx.render_article("url", "title", "content")
    lines = F.transform(F.split(rendered, "\n", -1), lambda line: tx.strip(line))
    # Stripped lines joined by newlines: a run of blank lines becomes two or more
    # newlines in a row, which is where one record ends and the next begins.
    pieces = F.split(F.array_join(lines, "\n"), "\n{2,}", -1)
    runs = F.filter(
        F.transform(pieces, lambda r: F.regexp_replace(F.regexp_replace(r, "^\n+|\n+$", ""), "\n", " ")),
        lambda r: r != "",
    )
    return records.select("doc_id", F.posexplode(runs).alias("pos", "text")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("record_no"), "text"
    )


def token_arrays(records: DataFrame, stopwords: WordList, english: WordList, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every article record with ``has_lines``, ``combined_text`` and the five token arrays.

    * ``tokens``: the cleaned text split on white space, in order.
    * ``deduplicated_tokens``: first occurrences, first-seen order.
    * ``stop_tokens``: deduplicated tokens on the stop list.
    * ``minus_tokens``: tokens not on the stop list, repeats and English words kept.
    * ``final_tokens``: deduplicated tokens on neither list.

    Records whose cleaning leaves no line get ``has_lines = false`` and empty arrays.
    ``keep`` names further columns of the records to carry.
    """
    base = clean_lines(records).select(
        "doc_id", *keep,
        (F.size("cleaned") > 0).alias("has_lines"),
        F.array_join("cleaned", " ").alias("combined_text"),
    )
    base = base.withColumn("tokens", tx.split_words(F.lower("combined_text"))).withColumn(
        "deduplicated_tokens", F.array_distinct("tokens")
    )
    stop_inline, eng_inline = stopwords.inline(), english.inline()
    if stop_inline is not None and eng_inline is not None:

        def is_stop(t):
            return member(t, stop_inline)

        def is_eng(t):
            return member(t, eng_inline)

        return base.select(
            "doc_id", *keep, "has_lines", "combined_text", "tokens", "deduplicated_tokens",
            F.filter("deduplicated_tokens", is_stop).alias("stop_tokens"),
            F.filter("tokens", lambda t: ~is_stop(t)).alias("minus_tokens"),
            F.filter("deduplicated_tokens", lambda t: ~is_stop(t) & ~is_eng(t)).alias("final_tokens"),
        )
    return _token_arrays_by_join(base, stopwords, english, keep)


def _token_arrays_by_join(base: DataFrame, stopwords: WordList, english: WordList, keep: tuple[str, ...]) -> DataFrame:
    # Large word lists: flag each distinct token of a record by joins, then
    # gather the flagged tokens back per record in first-seen order.
    flagged = (
        base.select("doc_id", F.posexplode("deduplicated_tokens").alias("pos", "token"))
        .join(stopwords.words.select(F.col("word").alias("token"), F.lit(True).alias("is_stop")), "token", "left")
        .join(english.words.select(F.col("word").alias("token"), F.lit(True).alias("is_eng")), "token", "left")
    )
    lists = flagged.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_stop"), F.struct("pos", "token")))).alias("s"),
        F.array_sort(F.collect_list(F.when(F.col("is_eng") & F.col("is_stop").isNull(), F.struct("pos", "token")))).alias("e"),
    )
    joined = base.join(lists, "doc_id", "left").select(
        "*",
        F.coalesce(F.transform("s", lambda x: x["token"]), F.array().cast("array<string>")).alias("stop_tokens"),
        F.coalesce(F.transform("e", lambda x: x["token"]), F.array().cast("array<string>")).alias("_eng"),
    )
    return joined.select(
        "doc_id", *keep, "has_lines", "combined_text", "tokens", "deduplicated_tokens", "stop_tokens",
        F.filter("tokens", lambda t: ~F.array_contains("stop_tokens", t)).alias("minus_tokens"),
        F.filter(
            "deduplicated_tokens", lambda t: ~F.array_contains("stop_tokens", t) & ~F.array_contains("_eng", t)
        ).alias("final_tokens"),
    )


def token_records(records: DataFrame, stopwords: WordList, english: WordList) -> DataFrame:
    """Records with at least one cleaned line, with ``combined_text`` and the token arrays."""
    return token_arrays(records, stopwords, english).where("has_lines").drop("has_lines")


def fill_missing_tokens(arrays: DataFrame, marker: str = "missing") -> DataFrame:
    """``(doc_id, tokens)``: the final tokens, or ``[marker]`` when none are left.

    ``arrays`` is the output of ``token_arrays`` (every record, with or without lines).
    """
    return arrays.select(
        "doc_id",
        F.when(F.size("final_tokens") > 0, F.col("final_tokens")).otherwise(F.array(F.lit(marker))).alias("tokens"),
    )


def missing_token_count(arrays: DataFrame) -> DataFrame:
    """One row: ``missing``, the number of records that cleaning left without lines."""
    return arrays.agg(F.count_if(~F.col("has_lines")).cast("bigint").alias("missing"))
