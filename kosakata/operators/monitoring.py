"""How well the lexicon serves its readers: gaps, contradictions, trends and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosakata.functions import text as tx
from kosakata.operators.graph import EMPTY_MARKER


def current_versions(records: DataFrame, *order: str) -> DataFrame:
    """Per URL, the record that is last by the columns ``order``."""
    rest = [c for c in records.columns if c != "url"]
    last = records.groupBy("url").agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("r"))
    return last.select("url", "r.*").select(records.columns)


def article_sentiment(articles: DataFrame, polarity: DataFrame) -> DataFrame:
    """Sentiment of each article from that of its sentences; articles without any are left out.

    ``articles`` has ``url``, ``doc_id``, ``published_at`` and ``title``; ``polarity``
    is the result of ``sentence_polarity``.
    """
    per_doc = polarity.groupBy("doc_id").agg(
        F.count("*").alias("sentences"),
        F.count_if(F.col("sentiment_category") == "Positive").alias("positive_sentences"),
        F.count_if(F.col("sentiment_category") == "Negative").alias("negative_sentences"),
        F.avg("compound_score").alias("mean_compound"),
    )
    return articles.select("url", "doc_id", "published_at", "title").join(per_doc, "doc_id").select(
        "url", "doc_id", "published_at", "title", "sentences", "positive_sentences", "negative_sentences",
        "mean_compound", tx.sentence_sentiment_label("mean_compound").alias("sentiment"),
    )


def unmet_searches(searches: DataFrame, lexicon: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Searched terms that are no lexicon word, with how often and by how many sessions they were sought.

    ``searches`` has one row per search. ``in_vocabulary`` tells words that only lack
    a dictionary entry from words the corpus does not know.
    """
    normal = searches.where(F.col("term").isNotNull()).withColumn("normalized", tx.normalize_search_term("term"))
    per_term = normal.where(tx.strip("normalized") != "").groupBy("normalized").agg(
        F.count("*").alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.max("searched_at").alias("last_searched"),
    )
    missed = per_term.join(lexicon.select(F.col("word").alias("normalized")), "normalized", "left_anti")
    known = vocabulary.select(F.col("word").alias("normalized"), F.lit(True).alias("known")).distinct()
    return missed.join(known, "normalized", "left").select(
        "normalized", "searches", "sessions", "last_searched", F.coalesce("known", F.lit(False)).alias("in_vocabulary")
    )


def lexicon_coverage(dated_tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per month, how many content tokens are lexicon words.

    ``dated_tokens`` has ``published_at`` and the array ``minus_tokens``. Tokens are
    counted per month and word before they meet the lexicon.
    """
    month = F.trunc(tx.utc_date("published_at"), "month")
    counts = dated_tokens.select(month.alias("month"), F.explode("minus_tokens").alias("word")).groupBy("month", "word").agg(
        F.count("*").alias("n")
    )
    known = lexicon.select("word", F.lit(True).alias("known")).distinct()
    covered = F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0))
    return counts.join(known, "word", "left").groupBy("month").agg(
        F.sum("n").alias("tokens"), covered.alias("covered_tokens"), F.count_if(F.col("known").isNull()).alias("missing_words")
    ).select("month", "tokens", "covered_tokens", (F.col("covered_tokens") / F.col("tokens")).alias("coverage"), "missing_words")


def trending_searches(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words of each week whose searches rose most over the week before.

    ``events`` has one row per message. Weeks run from Monday, by the event's own
    time; events whose time is not exactly ``yyyy-MM-ddTHH:mm:ss`` are left out.
    """
    written = F.col("event_timestamp").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    day = F.when(written, F.expr("try_cast(event_timestamp AS timestamp_ntz)")).cast("date")
    weekly = events.select("searched_word", day.alias("day")).dropna().groupBy(
        F.date_sub("day", F.weekday("day")).alias("week_start"), "searched_word"
    ).agg(F.count("*").alias("searches"))
    # Each count also stands as the earlier one of the week after.
    both = weekly.select("week_start", "searched_word", "searches", F.lit(0).cast("bigint").alias("previous_searches")).unionByName(
        weekly.select(F.date_add("week_start", 7).alias("week_start"), "searched_word", F.lit(0).cast("bigint").alias("searches"),
                      F.col("searches").alias("previous_searches"))
    ).groupBy("week_start", "searched_word").agg(F.sum("searches").alias("searches"), F.sum("previous_searches").alias("previous_searches"))
    rise = F.col("searches") - F.col("previous_searches")
    order = Window.partitionBy("week_start").orderBy(F.desc("rise"), "searched_word")
    ranked = both.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("week_start", "rank", "searched_word", "searches", "previous_searches", "rise")


def _named(values: str) -> F.Column:
    clean = F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.lower(tx.strip(v)))
    return F.array_distinct(F.filter(clean, lambda v: v.isNotNull() & (v != "") & (v != EMPTY_MARKER)))


def lexicon_audit(lexicon: DataFrame) -> DataFrame:
    """``(word, rule, value)``: entries that lack a part of speech or contradict themselves or each other.

    Rules: ``no_part_of_speech``, ``circular_definition``, ``self_relation``,
    ``synonym_and_antonym``, ``one_way_synonym`` and ``one_way_antonym``. The last two
    only concern values that are lexicon words too.
    """
    words = lexicon.select(
        "word", "part_of_speech", F.coalesce("definitions", F.array().cast("array<string>")).alias("definitions"),
        _named("synonyms").alias("synonyms"), _named("antonyms").alias("antonyms"),
    )
    no_text = F.array().cast("array<string>")
    word = F.col("word")

    def found(rule: str, values: F.Column) -> F.Column:
        return F.transform(values, lambda v: F.struct(F.lit(rule).alias("rule"), v.alias("value")))

    own = F.concat(
        found("no_part_of_speech", F.when(F.coalesce("part_of_speech", F.lit("")) == "", F.array(F.lit(""))).otherwise(no_text)),
        found("circular_definition", F.filter("definitions", lambda d: F.array_contains(tx.split_words(F.lower(d)), word))),
        found("self_relation", F.when(
            F.array_contains("synonyms", word) | F.array_contains("antonyms", word), F.array(word)).otherwise(no_text)),
        found("synonym_and_antonym", F.array_intersect("synonyms", "antonyms")),
    )
    findings = words.select("word", F.explode(own).alias("f")).select("word", "f.rule", "f.value")
    links = words.select("word", F.explode(F.concat(found("one_way_synonym", F.col("synonyms")), found("one_way_antonym", F.col("antonyms")))).alias("f"))
    links = links.select("word", "f.rule", "f.value").where("word <> value")
    back = links.select(F.col("value").alias("word"), "rule", F.col("word").alias("value"))
    one_way = links.join(words.select(F.col("word").alias("value")), "value", "left_semi").join(back, ["word", "rule", "value"], "left_anti")
    return findings.unionByName(one_way.select("word", "rule", "value")).distinct()


def word_sense_consistency(sentences: DataFrame, vocabulary: DataFrame, senses: DataFrame, lang: str = "zsm") -> DataFrame:
    """Per word, how many of the sentences that use it point to the sense stored for it.

    A sense is picked by gloss overlap, ties to the largest id: the stored one with the
    word alone as context, the others with each whole sentence.
    """
    glosses = senses.where(F.col("lang") == lang).select(
        F.col("lemma").alias("word"), F.struct("synset_id", tx.split_words(F.lower("gloss")).alias("tokens")).alias("s")
    )
    candidates = glosses.join(vocabulary.select("word"), "word", "left_semi").groupBy("word").agg(F.collect_set("s").alias("senses"))

    def pick(context: F.Column) -> F.Column:
        overlap = F.transform("senses", lambda s: F.struct(F.size(F.array_intersect(context, s["tokens"])), s["synset_id"]))
        return F.array_max(overlap)["synset_id"]

    stored = candidates.withColumn("word_sense", pick(tx.split_words(F.lower("word"))))
    uses = sentences.select(
        tx.split_words(F.lower("sentence")).alias("context"), F.explode(F.array_distinct(tx.polarity_tokens("sentence"))).alias("word")
    )
    seen = uses.join(stored, "word").select("word", "word_sense", pick(F.col("context")).alias("picked"))
    counts = seen.groupBy("word", "word_sense").agg(
        F.count("*").alias("sentences"), F.count_if(F.col("picked") == F.col("word_sense")).alias("agreeing"),
        F.count_distinct("picked").alias("distinct_senses"),
    )
    return counts.withColumn("consistency", F.col("agreeing") / F.col("sentences"))


def refresh_batches(records: DataFrame) -> DataFrame:
    """Records that monthly refreshes take, with ``batch_id`` 0, 1, ... for the months that have records.

    A batch takes the records of URLs that no earlier month has.
    """
    dated = records.withColumn("month", F.trunc(tx.utc_date("published_at"), "month"))
    months = dated.select("month").distinct().withColumn("batch_id", F.row_number().over(Window.orderBy("month")) - 1)
    first = dated.groupBy("url").agg(F.min("month").alias("month"))
    return dated.join(first, ["url", "month"]).join(months, "month").select(*records.columns, "batch_id")


def refresh_report(articles: DataFrame) -> DataFrame:
    """One row per monthly refresh batch: articles taken, words added and the vocabulary's size.

    A batch takes the records of URLs that no earlier month has, and adds the words
    that no earlier batch added; so each URL and each word counts in its first month.
    ``articles`` has ``url``, ``published_at`` and the array ``final_tokens``.
    """
    month = F.trunc(tx.utc_date("published_at"), "month")
    dated = articles.select("url", month.alias("batch_start"), "final_tokens")
    first = dated.groupBy("url").agg(F.min("batch_start").alias("batch_start"))
    taken = dated.join(first, ["url", "batch_start"])
    words = taken.select("batch_start", F.explode("final_tokens").alias("word"))
    added = words.groupBy("word").agg(F.min("batch_start").alias("batch_start"))
    zero = F.lit(0).cast("bigint")
    counts = (
        dated.select("batch_start", zero.alias("a"), zero.alias("w"))
        .unionByName(first.select("batch_start", F.lit(1).cast("bigint").alias("a"), zero.alias("w")))
        .unionByName(added.select("batch_start", zero.alias("a"), F.lit(1).cast("bigint").alias("w")))
        .groupBy("batch_start").agg(F.sum("a").alias("new_articles"), F.sum("w").alias("words_added"))
    )
    order = Window.orderBy("batch_start")  # one row per month
    return counts.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("batch_id"), "batch_start", "new_articles", "words_added",
        F.sum("words_added").over(order).alias("total_words"),
    )
