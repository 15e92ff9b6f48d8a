"""Field extraction from stored pages: news articles and dictionary entries.

Each page type is parsed once, in one ``mapInArrow`` pass that yields all the
fields its queries need; the queries then only select and filter. Columns not
needed by the parser are dropped before the Python stage, and narrow inputs are
spread over all cores first. A task holds few pages as Python objects at a time,
however many it has to parse.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosakata.functions.shipping import ship_package

from kosakata.functions.html import parse
from kosakata.sources.tables import spread


PAGES_AT_ONCE = 50


def parse_in_parts(batches: Iterator[pa.RecordBatch], parse_page: Callable[[str], tuple], fields: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a page's HTML, by the ``fields`` that ``parse_page`` finds in it."""
    for batch in batches:
        names = batch.schema.names[:-1] + [name for name, _ in fields]
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            found = zip(*map(parse_page, part.column(part.num_columns - 1).to_pylist()))
            columns = [pa.array(values, kind) for values, (_, kind) in zip(found, fields)]
            yield pa.RecordBatch.from_arrays(part.columns[:-1] + columns, names=names)


@dataclass(frozen=True)
class ArticleLayout:
    """Where a news page keeps its parts; every name is a parameter."""

    section_class: str = "section"
    section_keyword: str = "sukan"
    title_tag: str = "h1"
    title_class: str = "title"
    article_tag: str = "article"
    paragraph_tag: str = "p"
    noise_classes: tuple[str, ...] = ("text-promo", "related-article-inside-body")
    missing_title: str = "No title found"


NEWS_FIELDS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("section_ok", T.BooleanType()),
    T.StructField("has_article", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
])


def news_page_fields(html: str, layout: ArticleLayout = ArticleLayout()) -> tuple[bool, bool, str, str | None]:
    """``(section_ok, has_article, title, content)`` of one news page.

    * section_ok: the first section div has a link whose lowercased href holds
      the keyword, or the page has no section div.
    * title: stripped text of the first title heading, else the missing-title text.
    * content: stripped text of each paragraph of the first article, noise
      blocks removed, joined by newlines; NULL when there is no article.
    """
    doc = parse(html)
    section = doc.find("div", class_=layout.section_class)
    if section is None:
        section_ok = True
    else:
        section_ok = any(
            "href" in a.attrs and layout.section_keyword in a.attrs["href"].lower()
            for a in doc.find_all("a", within=section)
        )
    heading = doc.find(layout.title_tag, class_=layout.title_class)
    title = heading.text().strip() if heading is not None else layout.missing_title
    for cls in layout.noise_classes:
        for block in doc.find_all("div", class_=cls):
            doc.remove(block)
    article = doc.find(layout.article_tag)
    if article is None:
        return section_ok, False, title, None
    content = "\n".join(p.text().strip() for p in doc.find_all(layout.paragraph_tag, within=article))
    return section_ok, True, title, content


def parse_news_pages(pages: DataFrame, layout: ArticleLayout = ArticleLayout()) -> DataFrame:
    """``(page_id, url, [fetched_at,] section_ok, has_article, title, content)`` per page with HTML.

    ``fetched_at`` is carried through when the input has it.
    """
    carry = ["page_id", "url"] + (["fetched_at"] if "fetched_at" in pages.columns else [])
    schema = T.StructType(
        [f for f in NEWS_FIELDS.fields if f.name in ("page_id", "url")]
        + ([T.StructField("fetched_at", T.TimestampType())] if "fetched_at" in carry else [])
        + [f for f in NEWS_FIELDS.fields if f.name not in ("page_id", "url")]
    )

    fields = [("section_ok", pa.bool_()), ("has_article", pa.bool_()), ("title", pa.string()), ("content", pa.string())]

    def run(batches):
        return parse_in_parts(batches, lambda html: news_page_fields(html, layout), fields)

    narrow = pages.where(F.col("html").isNotNull()).select(*carry, "html")
    ship_package()
    return spread(narrow, "page_id").mapInArrow(run, schema)


def filter_section_pages(parsed: DataFrame) -> DataFrame:
    """Pages that belong to the section: ``(page_id, url)``."""
    return parsed.where("section_ok").select("page_id", "url")


def extract_articles(parsed: DataFrame) -> DataFrame:
    """Pages with an article: ``(page_id, url, title, content)``."""
    return parsed.where("has_article").select("page_id", "url", "title", "content")


# -- dictionary pages -------------------------------------------------------

THESAURUS_LABELS = (
    ("contexts", ("Dalam konteks", "dalam konteks")),
    ("synonyms", ("Bersinonim dengan", "bersinonim dengan")),
    ("antonyms", ("Berantonim dengan", "berantonim dengan")),
)
"""Bold labels of the dictionary's information table, each in both first-letter cases."""

DERIVED_LABEL = "Kata Terbitan : "
STEM_HEADER = "Tesaurus"

_STRINGS = T.ArrayType(T.StringType())
DICTIONARY_FIELDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("definitions", _STRINGS),
    T.StructField("has_table", T.BooleanType()),
    T.StructField("raw_pos", T.StringType()),
    T.StructField("contexts", _STRINGS),
    T.StructField("synonyms", _STRINGS),
    T.StructField("antonyms", _STRINGS),
    T.StructField("stemmed_word", T.StringType()),
    T.StructField("derived_words", _STRINGS),
])

_ASCII_WORD = re.compile(r"\b[A-Za-z]+\b")


def dictionary_page_fields(html: str) -> dict:
    """All fields of one dictionary page.

    * definitions: divs with id 1, 2, ... in the first ``div.panel-body`` up to
      the first missing number; each its stripped non-empty text nodes joined by
      a space.
    * raw_pos: ASCII words of the first ``font`` from ``table.info`` on.
    * contexts, synonyms, antonyms: for each labelled ``b`` in the table, the
      stripped text of the first link after it.
    * stemmed_word: first ``span`` after the row after the ``Tesaurus`` header.
    * derived_words: the links of the first ``i`` after the derived-words label.
    """
    doc = parse(html)
    out = {"definitions": [], "has_table": False, "raw_pos": None, "contexts": [], "synonyms": [],
           "antonyms": [], "stemmed_word": None, "derived_words": []}
    panel = doc.find("div", class_="panel-body")
    if panel is not None:
        n = 1
        while True:
            div = doc.find("div", within=panel, id=str(n))
            if div is None:
                break
            out["definitions"].append(" ".join(s.strip() for s in div.strings() if s.strip()))
            n += 1
    table = doc.find("table", class_="info")
    if table is None:
        return out
    out["has_table"] = True
    font = doc.find("font", start=table.index)
    if font is not None:
        out["raw_pos"] = " ".join(_ASCII_WORD.findall(font.text()))
    for b in doc.find_all("b", within=table):
        label = b.text().strip()
        for field, prefixes in THESAURUS_LABELS:
            if label.startswith(prefixes):
                link = doc.find_next(b, "a")
                if link is not None:
                    out[field].append(link.text().strip())
                break
    header = next((th for th in doc.find_all("th") if th.text() == STEM_HEADER), None)
    row = doc.find_next(header, "tr") if header is not None else None
    span = doc.find_next(row, "span") if row is not None else None
    if span is not None:
        out["stemmed_word"] = span.text().strip()
    label = doc.find_next(table, "b", text=DERIVED_LABEL)
    box = doc.find_next(label, "i") if label is not None else None
    if box is not None:
        out["derived_words"] = [a.text().strip() for a in doc.find_all("a", within=box)]
    return out


def parse_dictionary_pages(pages: DataFrame) -> DataFrame:
    """All dictionary fields per page with HTML (see ``dictionary_page_fields``)."""
    kinds = {"has_table": pa.bool_(), "raw_pos": pa.string(), "stemmed_word": pa.string()}
    names = [f.name for f in DICTIONARY_FIELDS.fields if f.name not in ("word", "url", "fetched_at")]
    fields = [(n, kinds.get(n, pa.list_(pa.string()))) for n in names]

    def run(batches):
        return parse_in_parts(batches, lambda html: tuple(map(dictionary_page_fields(html).get, names)), fields)

    narrow = pages.where(F.col("html").isNotNull()).select("word", "url", "fetched_at", "html")
    ship_package()
    return spread(narrow, "word").mapInArrow(run, DICTIONARY_FIELDS)


def extract_definitions(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("definitions") > 0).select("word", "fetched_at", "definitions")


def extract_thesaurus(parsed: DataFrame) -> DataFrame:
    return parsed.select("word", "fetched_at", "raw_pos", "contexts", "synonyms", "antonyms")


def extract_morphology(parsed: DataFrame) -> DataFrame:
    return parsed.select("word", "fetched_at", "stemmed_word", "derived_words")
