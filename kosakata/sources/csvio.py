"""CSV exports and imports: the lexicon, sentence results and gold summaries.

Fields holding a comma, quote or newline are quoted with ``"`` and inner
quotes are doubled; NULL and the empty string are both written as an empty,
unquoted field. Readers use ``multiLine`` so quoted newlines survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEXICON_HEADER = (
    ("word", "Word"),
    ("stemmed_word", "Stemmed Word"),
    ("definitions", "Definitions"),
    ("part_of_speech", "Part of Speech"),
    ("contexts", "Contexts"),
    ("synonyms", "Synonyms"),
    ("antonyms", "Antonyms"),
    ("derived_words", "Derived Words"),
    ("hypernyms", "Hypernyms"),
    ("hyponyms", "Hyponyms"),
    ("meronyms", "Meronyms"),
    ("holonyms", "Holonyms"),
    ("sentiment_score", "Sentiment_Score"),
    ("sentiment_label", "Sentimental_Label"),
)
"""Lexicon columns and their CSV header names, in file order."""

LIST_COLUMNS = ("contexts", "synonyms", "antonyms", "derived_words", "hypernyms", "hyponyms", "meronyms", "holonyms")

_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    writer = df.write.mode(mode)
    for k, v in (_WRITE_OPTIONS | options).items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    reader = spark.read
    for k, v in (_READ_OPTIONS | options).items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def lexicon_csv_cells(lexicon: DataFrame) -> DataFrame:
    """The 14 text cells of each lexicon row, named by their snake-case column.

    List cells are elements joined by ', ' with every ';' turned into ','. A POS
    of '-' is empty; the score is its decimal text.
    """
    def cell(name: str):
        c = F.col(name)
        if name in LIST_COLUMNS or name == "definitions":
            return F.translate(F.array_join(c, ", "), ";", ",")
        if name == "part_of_speech":
            return F.when(c != "-", c)
        if name == "sentiment_score":
            return c.cast("string")
        return c

    return lexicon.select([cell(n).alias(n if n != "sentiment_label" else "sentimental_label")
                           for n, _ in LEXICON_HEADER])


def write_lexicon_csv(lexicon: DataFrame, path: str) -> DataFrame:
    """Write the headed 14-column lexicon CSV; returns the cells as written."""
    cells = lexicon_csv_cells(lexicon)
    names = dict(LEXICON_HEADER)
    names["sentimental_label"] = names.pop("sentiment_label")
    write_csv(cells.select([F.col(c).alias(names[c]) for c in cells.columns]), path)
    return cells


LEXICON_CSV_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for _, h in LEXICON_HEADER])


def scan_lexicon_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon CSV into typed columns; list cells split on ', ' into arrays."""
    raw = read_csv(spark, path, LEXICON_CSV_SCHEMA)
    empty = F.array().cast("array<string>")
    out = []
    for name, header in LEXICON_HEADER:
        c = F.col(f"`{header}`")
        if name in LIST_COLUMNS:
            c = F.when(c.isNull() | (c == ""), empty).otherwise(F.split(c, ", ", -1))
        elif name == "sentiment_score":
            c = F.expr(f"try_cast(`{header}` AS DOUBLE)")
        else:
            c = F.when(c != "", c)
        out.append(c.alias(name if name != "sentiment_label" else "sentimental_label"))
    return raw.select(out)


SENTENCE_RESULT_COLUMNS = (
    "sentence", "matched_word", "positive_score", "neutral_score", "negative_score", "compound_score",
    "sentiment_category",
)


def write_sentence_results(results: DataFrame, path: str) -> None:
    """The seven-column sentence results as a headed CSV (white space kept as is)."""
    write_csv(results.select(*SENTENCE_RESULT_COLUMNS), path)


SENTENCE_RESULTS_SCHEMA = T.StructType(
    [T.StructField("sentence", T.StringType()), T.StructField("matched_word", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in SENTENCE_RESULT_COLUMNS[2:6]]
    + [T.StructField("sentiment_category", T.StringType())]
)


def scan_sentence_results(spark: SparkSession, path: str) -> DataFrame:
    """Read sentence results back with their types; raises when there is no ``sentence`` column."""
    header = read_csv(spark, path).columns
    if "sentence" not in header:
        raise ValueError(f"{path}: no 'sentence' column in the header {header}")
    return read_csv(spark, path, SENTENCE_RESULTS_SCHEMA)


def write_gold_summaries(gold: DataFrame, path: str) -> None:
    """Write ``sentence`` and ``reference_summary``; an empty text is quoted, which tells it from NULL."""
    write_csv(gold.select("sentence", "reference_summary"), path, emptyValue='""')


def scan_gold_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``(sentence, reference_summary)`` rows of a gold-summary CSV; an empty field is NULL unless quoted.

    Raises ``ValueError`` when the file has no ``sentence`` column.
    """
    # With a null mark that no text holds, a quoted empty field stays an empty text.
    raw = read_csv(spark, path, nullValue="\0")
    if "sentence" not in raw.columns:
        raise ValueError(f"{path}: no 'sentence' column in the header {raw.columns}")
    summary = F.col("reference_summary") if "reference_summary" in raw.columns else F.lit(None).cast("string")
    return raw.select(F.col("sentence").cast("string"), summary.cast("string").alias("reference_summary"))
