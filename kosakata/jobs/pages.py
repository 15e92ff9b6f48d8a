"""Queries over stored page fetches: news articles, the archive and dictionary entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.functions.posmaps import normalize_dictionary_pos as pos_map
from kosakata.jobs.dataset import DEFAULT_CUTOFF, DataSet
from kosakata.operators import extract
from kosakata.plans import corpus, dictionary
from kosakata.sources import archive, textio
from kosakata.sources.store import materialize
from kosakata.workspace import run_folder

ARTICLE_URL_TEMPLATE = "https://berita.example/%d/berita/sukan/%d"
"""Site address of an article number (the number appears twice)."""


def filter_section_pages(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_section_pages(extract.parse_news_pages(DataSet(spark, folder).table("news_pages")))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_articles(extract.parse_news_pages(DataSet(spark, folder).table("news_pages")))


def build_article_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table, stored with its archive in a new run folder."""
    pages = DataSet(spark, folder).table("news_pages")
    return corpus.store_corpus(corpus.build_article_corpus(pages), run_folder(spark, "article_corpus"))


def append_articles(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    pages = DataSet(spark, folder).table("news_pages")
    return corpus.append_articles(spark, pages, cutoff, run_folder(spark, "append_articles"))


def candidate_urls(spark: SparkSession, folder: str, template: str = ARTICLE_URL_TEMPLATE) -> DataFrame:
    """The article numbers that any crawl range asks for, as site URLs."""
    return corpus.candidate_urls(corpus.requested_numbers(DataSet(spark, folder).table("crawl_ranges")), template)


def new_urls(spark: SparkSession, folder: str, template: str = ARTICLE_URL_TEMPLATE) -> DataFrame:
    return corpus.new_urls(candidate_urls(spark, folder, template), DataSet(spark, folder).table("news_pages"))


def crawl_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each crawl range has got, and the articles gained from it."""
    ds = DataSet(spark, folder)
    pages = ds.table("news_pages")
    articles = materialize(corpus.build_article_corpus(pages).select("url"))
    return corpus.crawl_progress(ds.table("crawl_ranges"), pages, articles)


def reconcile_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that the archive or the article topic lost, or that differ between them."""
    ds = DataSet(spark, folder)
    return corpus.reconcile_articles(corpus.build_article_corpus(ds.table("news_pages")), ds.delivered)


def write_article_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus articles written as an archive; the rows are the blocks written."""
    pages = DataSet(spark, folder).table("news_pages")
    out = run_folder(spark, "article_archive")
    articles = corpus.store_corpus(corpus.build_article_corpus(pages), out)
    return archive.article_blocks(articles)


def scan_article_archive(spark: SparkSession, folder: str) -> DataFrame:
    pages = DataSet(spark, folder).table("news_pages")
    out = run_folder(spark, "article_archive")
    corpus.store_corpus(corpus.build_article_corpus(pages), out)
    return archive.scan_article_archive(spark, f"{out}/archive")


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The article archive of the corpus read back one line per row."""
    pages = DataSet(spark, folder).table("news_pages")
    out = run_folder(spark, "article_archive")
    corpus.store_corpus(corpus.build_article_corpus(pages), out)
    return textio.scan_text_lines(spark, f"{out}/archive")


def scan_crawled_urls(spark: SparkSession, folder: str) -> DataFrame:
    pages = DataSet(spark, folder).table("news_pages")
    out = run_folder(spark, "article_archive")
    corpus.store_corpus(corpus.build_article_corpus(pages), out)
    return archive.scan_crawled_urls(spark, f"{out}/archive")


def _parsed_dictionary_pages(spark: SparkSession, folder: str) -> DataFrame:
    return extract.parse_dictionary_pages(DataSet(spark, folder).table("dictionary_pages"))


def extract_definitions(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_definitions(_parsed_dictionary_pages(spark, folder))


def extract_thesaurus(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_thesaurus(_parsed_dictionary_pages(spark, folder))


def extract_morphology(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_morphology(_parsed_dictionary_pages(spark, folder))


def normalize_dictionary_pos(spark: SparkSession, folder: str) -> DataFrame:
    raw = extract_thesaurus(spark, folder).where(F.col("raw_pos").isNotNull()).select("raw_pos").distinct()
    return raw.select("raw_pos", pos_map(F.col("raw_pos")).alias("part_of_speech"))


def build_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary table, stored in a new run folder."""
    entries = dictionary.build_dictionary(DataSet(spark, folder).table("dictionary_pages"))
    path = run_folder(spark, "dictionary") + "/dictionary"
    entries.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
