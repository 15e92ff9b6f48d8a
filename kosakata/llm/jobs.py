"""The operators applied to the tables of a folder, one function per query.

Each takes the session and the folder, reads whole tables and returns one row per
document or page. Texts, spans and tokens are summed up as counts and SHA-256 digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.llm import (
    bpe,
    conversation_trie,
    decontaminate,
    exact_dedup,
    html_text,
    near_dedup,
    personal_data,
    quality,
    secret_scan,
    sharding,
    suffix_tree,
    url_filter,
    whitening,
)
from kosakata.llm.texts import fold
from kosakata.sources.store import materialize
from kosakata.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
GOOD_SCORE = 0.3
SHARDS = 8
#: Sites and sections that the crawl allows or blocks: host, start of the path, decision.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _digest(text: Column | str) -> Column:
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.judge_urls(read_table(spark, folder, "pages"), rules)


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    path = tokenizer or tokenizer_path()
    tokens = bpe.encode(read_table(spark, folder, "documents"), path, keep=["doc_id"])
    return bpe.decode(tokens, path).select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"),
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out of the training."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality(docs, read_table(spark, folder, "labels"), fold("doc_id", 5) != 0)
    return quality.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontaminate.find_benchmark_text(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.concat_ws(",", names)).alias("items_sha256"), (hit > 0).alias("contaminated"),
        "longest_match",
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays of each."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by the suffix tree and by word counts; a seventh is held out."""
    held_out = fold("doc_id", 7) == 2
    scored = suffix_tree.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"), keep=["page_id", "url"])


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and places."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(_count("known", k) for k in personal_data.KINDS),
        _digest(secret_scan.span_list(F.col("known"))).alias("base_sha256"),
        secret_scan.span_list(F.concat("known", "learnt")).alias("spans"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts, places, and how many are copied by several sources."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), repository="lang")
    known = F.transform("known", lambda s: s.dropFields("secret"))
    owned = F.transform("owned", lambda s: s.dropFields("secret"))
    return found.select(
        "doc_id", *(_count("known", k) for k in secret_scan.FORMS),
        _digest(secret_scan.span_list(known)).alias("base_sha256"),
        secret_scan.span_list(F.concat(known, owned)).alias("spans"),
        "n_copied",
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the first components of their covariance, one row a component.

    A deviation beyond the range of bigint, as sums over very many vectors give, is null;
    ``whitening.whiten`` returns it whole.
    """
    vectors = read_table(spark, folder, "embeddings")
    model = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, model, keep=["vec_id"])
    explained = F.array(*(F.lit(float(e)) for e in (model.explained if model else ()))).cast("array<double>")
    return found.select(
        "vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows if model else 0).cast("bigint").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its place there, and its shard once there is one more."""
    placed = sharding.place_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def build_conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The shared openings of all conversations.

    Conversations come in fives that start alike: each takes its first turns, none to
    eight by its id, from the first of its five.
    """
    sequences = materialize(conversation_trie.turn_sequences(read_table(spark, folder, "conversations")))
    first = F.col("conv_id") - F.col("conv_id") % 5
    opened = conversation_trie.share_openings(sequences, first, fold("conv_id", 9), most=8)
    return conversation_trie.prefix_trie(opened)
