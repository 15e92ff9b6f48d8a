"""From stored dictionary look-ups to one dictionary entry per word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.functions.posmaps import normalize_dictionary_pos
from kosakata.operators.extract import parse_dictionary_pages

DICTIONARY_COLUMNS = (
    "word", "stemmed_word", "definitions", "part_of_speech", "contexts", "synonyms", "antonyms", "derived_words",
)


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per word, the page with HTML and the latest fetch time (ties: the greater HTML)."""
    with_html = pages.where(F.col("html").isNotNull())
    best = with_html.groupBy("word").agg(
        F.max_by(F.struct("url", "fetched_at", "html"), F.struct("fetched_at", "html")).alias("b")
    )
    return best.select("word", "b.url", "b.fetched_at", "b.html")


def build_dictionary(pages: DataFrame) -> DataFrame:
    """One entry per word whose chosen page has definitions; POS mapped to allowed labels."""
    parsed = parse_dictionary_pages(latest_pages(pages))
    return parsed.where(F.size("definitions") > 0).select(
        "word", "stemmed_word", "definitions",
        normalize_dictionary_pos(F.col("raw_pos")).alias("part_of_speech"),
        "contexts", "synonyms", "antonyms", "derived_words",
    )
