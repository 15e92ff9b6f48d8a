"""From stored page fetches to the article corpus, its archive and its deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosakata.functions.ordering import with_running_totals
from kosakata.operators.extract import ArticleLayout, parse_news_pages
from kosakata.operators.monitoring import current_versions
from kosakata.sources import archive
from kosakata.sources.store import BatchTable, materialize

STORED_ARTICLE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
CORPUS_COLUMNS = ("url", "page_id", "fetched_at", "title", "content")


def latest_good_fetch(pages: DataFrame) -> DataFrame:
    """Per URL, the successful fetch (status 200, HTML present) with the latest time.

    Ties go to the larger ``page_id``. The fetch is chosen from narrow columns; only
    the chosen pages' HTML is then read on.
    """
    good = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    best = good.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("b")).select("b.page_id")
    return good.join(best, "page_id", "left_semi").select("url", "page_id", "fetched_at", "html")


def build_article_corpus(pages: DataFrame, layout: ArticleLayout = ArticleLayout()) -> DataFrame:
    """``(url, page_id, fetched_at, title, content)`` for each URL whose chosen page is an article.

    Only the chosen fetch of each URL is parsed; it must pass the section check
    and contain an article, with no fall-back to an older fetch.
    """
    return parsed_articles(latest_good_fetch(pages), layout)


def parsed_articles(fetches: DataFrame, layout: ArticleLayout = ArticleLayout()) -> DataFrame:
    """Corpus rows of the fetches whose page passes the section check and has an article."""
    parsed = parse_news_pages(fetches, layout)
    return parsed.where(F.col("section_ok") & F.col("has_article")).select(*CORPUS_COLUMNS)


def store_corpus(corpus: DataFrame, folder: str) -> DataFrame:
    """Write the corpus table and the archive (both replaced) under ``folder``; return the table."""
    corpus.write.mode("overwrite").parquet(f"{folder}/corpus")
    stored = corpus.sparkSession.read.parquet(f"{folder}/corpus")
    archive.write_article_archive(stored, f"{folder}/archive", "overwrite")
    return stored


def append_articles(spark: SparkSession, pages: DataFrame, cutoff, folder: str,
                    layout: ArticleLayout = ArticleLayout()) -> DataFrame:
    """Corpus of fetches before ``cutoff`` (batch 0) plus the new URLs of all fetches (batch 1).

    Side outputs under ``folder``: ``corpus/`` partitioned by batch and the
    archive, to which the delta is appended. With no new article, nothing is
    written for the delta. Existing rows are never changed.
    """
    table = BatchTable(spark, f"{folder}/corpus", STORED_ARTICLE)
    table.write_batch(build_article_corpus(pages.where(F.col("fetched_at") < F.lit(cutoff)), layout), 0)
    existing = table.before(1)
    archive.write_article_archive(existing, f"{folder}/archive", "overwrite")
    # Known URLs go before the pages are parsed; no older fetch of theirs is a new article.
    unknown = latest_good_fetch(pages).join(existing.select("url"), "url", "left_anti")
    delta = materialize(parsed_articles(unknown, layout))
    if not delta.isEmpty():
        table.write_batch(delta, 1)
        archive.write_article_archive(delta, f"{folder}/archive", "append")
    return table.read()


NUMBERS_AT_ONCE = 10_000


def requested_numbers(ranges: DataFrame) -> DataFrame:
    """``article_id``: each number that a range ``first_no`` to ``last_no`` asks for, once.

    A range whose end lies before its start asks for nothing.
    """
    asked = ranges.where(F.col("first_no") <= F.col("last_no")).select("first_no", "last_no")
    # Long ranges are cut first, so no row holds all numbers of one.
    step = F.lit(NUMBERS_AT_ONCE).cast("bigint")
    cut = asked.select("last_no", F.explode(F.sequence("first_no", "last_no", step)).alias("start"))
    numbers = F.sequence("start", F.least(F.col("start") + (NUMBERS_AT_ONCE - 1), F.col("last_no")))
    return cut.select(F.explode(numbers).alias("article_id")).distinct()


def candidate_urls(numbers: DataFrame, template: str) -> DataFrame:
    """``(article_id, url)`` for each ``article_id``; ``template`` has ``%d`` for each use of it."""
    n = template.count("%d")
    return numbers.select("article_id", F.format_string(template, *([F.col("article_id")] * n)).alias("url"))


def article_number(url) -> F.Column:
    """The first path segment after the host."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/?#]*)", 1)


def new_urls(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Candidates whose number no successful fetch has archived yet."""
    archived = (
        pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
        .select(article_number("url").alias("segment"))
        .distinct()
    )
    keyed = candidates.withColumn("segment", F.col("article_id").cast("string"))
    return keyed.join(archived, "segment", "left_anti").select("article_id", "url")


def _numbered(pages: DataFrame) -> DataFrame:
    """The pages whose address has an article number, with that number as ``n``."""
    segment = article_number("url")
    return pages.withColumn("segment", segment).withColumn("n", F.expr("try_cast(segment as bigint)")).where(
        F.col("n").cast("string") == F.col("segment")
    ).drop("segment")


def crawl_progress(ranges: DataFrame, pages: DataFrame, articles: DataFrame) -> DataFrame:
    """How many numbers of each range were fetched, failed or are open, and how many gave an article.

    ``articles`` are corpus rows. A number counts as fetched when any of its pages is good,
    as failed when it has pages but no good one; ranges may overlap and have any length.
    The numbers are sorted once and counted from the start, and a range is the difference
    of the counts at its ends, so no range is compared with the numbers it holds.
    """
    good = (F.col("http_status") == 200) & F.col("html").isNotNull()
    seen = _numbered(pages.select("url", F.coalesce(good, F.lit(False)).cast("int").alias("good"))).groupBy("n").agg(
        F.max("good").alias("fetched"), (1 - F.max("good")).alias("failed")
    )
    gained = _numbered(articles.select("url")).select("n", F.lit(1).alias("articles")).distinct()
    zero = F.lit(0)
    counted = seen.join(gained, "n", "left").select(
        "n", zero.alias("ask"), F.lit(None).cast("bigint").alias("range_id"), zero.alias("sign"), "fetched", "failed",
        F.coalesce("articles", zero).alias("articles"),
    )
    # Each range asks for the counts before its first number and up to its last.
    real = ranges.where(F.col("first_no") <= F.col("last_no"))
    ends = F.explode(F.array(
        F.struct((F.col("first_no") - 1).alias("n"), F.lit(-1).alias("sign")), F.struct(F.col("last_no").alias("n"), F.lit(1).alias("sign"))
    ))
    asks = real.select("range_id", ends.alias("e")).select(
        "e.n", F.lit(1).alias("ask"), "range_id", "e.sign", *(zero.alias(c) for c in ("fetched", "failed", "articles"))
    )
    names = ("fetched", "failed", "articles")
    totals = with_running_totals(
        counted.unionByName(asks), ["n", "ask", "range_id", "sign"], {f"{c}_so_far": c for c in names}
    )
    held = totals.where("ask = 1").groupBy("range_id").agg(*(F.sum(F.col(f"{c}_so_far") * F.col("sign")).alias(c) for c in names))
    numbers = F.greatest(F.col("last_no") - F.col("first_no") + 1, F.lit(0))
    found = {c: F.coalesce(F.col(c), zero).cast("bigint") for c in names}
    return ranges.join(held, "range_id", "left").select(
        "range_id", "requested_at", numbers.alias("numbers"), found["fetched"].alias("fetched"), found["failed"].alias("failed"),
        (numbers - found["fetched"] - found["failed"]).alias("not_fetched"), found["articles"].alias("articles"),
    )


def reconcile_articles(corpus: DataFrame, records: DataFrame) -> DataFrame:
    """``(url, status, fetched_at, published_at)``: where the archive and the article topic differ.

    ``corpus`` are archived articles, ``records`` the topic's article records, of which
    the latest of each URL counts. ``status`` is ``archive_only``, ``topic_only``,
    ``same`` or ``different``. Empty articles are on neither side, and a missing title
    equals none. Texts are compared by their digests, so none is shuffled.
    """
    length = F.octet_length("title").cast("string")
    text = F.sha2(F.concat(length, F.lit(":"), F.col("title"), F.col("content")).cast("binary"), 256)
    archived = corpus.where(F.col("content") != "").select("url", "fetched_at", text.alias("archived"))
    told = records.select("url", "published_at", "doc_id", text.alias("told"), (F.col("content") != "").alias("full"))
    current = current_versions(told, "published_at", "doc_id").where("full").select("url", "published_at", "told")
    status = (
        F.when(F.col("published_at").isNull(), "archive_only").when(F.col("fetched_at").isNull(), "topic_only")
        .when(F.col("archived") == F.col("told"), "same").otherwise("different")
    )
    return archived.join(current, "url", "full_outer").select("url", status.alias("status"), "fetched_at", "published_at")
