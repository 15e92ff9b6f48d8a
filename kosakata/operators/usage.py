"""How the corpus uses the lexicon's words, and which words readers and editors may want.

Example sentences, the tone of the sentences around a word, fixed two-word terms,
corrections of misspelt searches, and the broader terms of a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosakata.functions import text as tx
from kosakata.sources.store import materialize

#: Chi-squared with one degree of freedom exceeds this by chance once in a thousand times.
SIGNIFICANT = 10.83


def usage_examples(sentences: DataFrame, articles: DataFrame, words: DataFrame, examples: int = 3) -> DataFrame:
    """``(word, rank, sentence, url, published_at, doc_id, sentence_no)``: each word's latest sentences.

    ``sentences`` has ``(doc_id, sentence_no, sentence)`` of the ``articles``. A sentence uses
    a word that is one of its tokens; equal sentences count at their latest place only.
    Texts stay out of the shuffles: the places are chosen by digests.
    """
    dated = sentences.join(articles.select("doc_id", "published_at"), "doc_id")
    place = F.struct("published_at", "doc_id", (-F.col("sentence_no")).alias("before"))
    uses = dated.select(
        place.alias("place"), F.unhex(F.md5(F.col("sentence").cast("binary"))).alias("text"),
        F.explode(F.array_distinct(tx.polarity_tokens("sentence"))).alias("word"),
    ).join(words.select("word").distinct(), "word")
    latest = uses.groupBy("word", "text").agg(F.max("place").alias("place"))
    order = Window.partitionBy("word").orderBy(F.desc("place"))
    chosen = latest.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= examples).select(
        "word", "rank", "place.published_at", "place.doc_id", (-F.col("place.before")).cast("int").alias("sentence_no")
    )
    return chosen.join(sentences, ["doc_id", "sentence_no"]).join(articles.select("doc_id", "url"), "doc_id").select(
        "word", "rank", "sentence", "url", "published_at", "doc_id", "sentence_no"
    )


def word_sentiment_consistency(matched: DataFrame, polarity: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Whether each word's label agrees with the mean score of the sentences that use it.

    ``polarity`` is the result of ``sentence_polarity`` for the ``matched`` sentences;
    ``lexicon`` has ``word`` and ``sentiment_label``. Words in no sentence are left out.
    """
    tokens = matched.select("doc_id", "sentence_no", F.array_distinct(tx.polarity_tokens("sentence")).alias("tokens"))
    uses = tokens.join(polarity.select("doc_id", "sentence_no", "compound_score"), ["doc_id", "sentence_no"]).select(
        F.explode("tokens").alias("word"), "compound_score"
    )
    tone = uses.groupBy("word").agg(F.count("*").alias("sentences"), F.avg("compound_score").alias("mean_compound"))
    label = tx.sentence_sentiment_label("mean_compound")
    return tone.join(lexicon.select("word", "sentiment_label"), "word").select(
        "word", "sentences", "mean_compound", label.alias("context_label"), "sentiment_label",
        F.coalesce(label == F.col("sentiment_label"), F.lit(False)).alias("agrees"),
    )


def multiword_terms(sentences: DataFrame, vocabulary: DataFrame, least: int = 3, score: float = SIGNIFICANT) -> DataFrame:
    """``(first_word, second_word, occurrences, score)``: neighbours that meet more often than by chance.

    The score is the log-likelihood ratio of Dunning, "Accurate Methods for the Statistics
    of Surprise and Coincidence" (1993). All tokens count; only pairs of vocabulary words
    are reported.
    """
    tokens = sentences.select(tx.polarity_tokens("sentence").alias("t")).where(F.size("t") > 1)
    last = F.size("t") - 1
    neighbours = F.arrays_zip(F.slice("t", F.lit(1), last).alias("first"), F.slice("t", F.lit(2), last).alias("second"))
    pairs = materialize(
        tokens.select(F.explode(neighbours).alias("p")).groupBy("p.first", "p.second").agg(F.count("*").alias("c"))
    )
    total = pairs.agg(F.sum("c")).first()[0] or 0
    n = F.lit(float(total))
    known = vocabulary.select("word").distinct()
    counted = (
        pairs.where(F.col("c") >= least)
        .join(known.withColumnRenamed("word", "first"), "first", "left_semi")
        .join(known.withColumnRenamed("word", "second"), "second", "left_semi")
        .join(pairs.groupBy("first").agg(F.sum("c").alias("a")), "first")
        .join(pairs.groupBy("second").agg(F.sum("c").alias("b")), "second")
    )
    a, b, c = F.col("a"), F.col("b"), F.col("c")

    def cell(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (
        cell(c, a * b / n) + cell(a - c, a * (n - b) / n) + cell(b - c, (n - a) * b / n) + cell(n - a - b + c, (n - a) * (n - b) / n)
    )
    return counted.where(c > a * b / n).select(
        F.col("first").alias("first_word"), F.col("second").alias("second_word"), c.alias("occurrences"), ratio.alias("score")
    ).where(F.col("score") >= score)


def _without_letters(text: str, most: int) -> Column:
    """The text and all that is left of it without one letter, ... up to ``most`` letters."""
    forms = F.array(text)
    for _ in range(most):
        shorter = F.flatten(F.transform(forms, lambda f: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(f)), lambda i: i > 0),
            lambda i: F.concat(F.substring(f, F.lit(1), i - 1), F.substring(f, i + 1, F.length(f))),
        )))
        forms = F.array_distinct(F.concat(forms, shorter))
    return forms


def search_suggestions(unmet: DataFrame, words: DataFrame, frequency: DataFrame, most: int = 2) -> DataFrame:
    """``(normalized, searches, suggestion, distance)``: the lexicon word that a misspelt search meant.

    ``unmet`` has ``normalized`` and ``searches``. Terms that the articles use are not
    misspelt. Two texts at most ``most`` edits apart share a form with at most so many
    letters left out of each, so terms and words meet on such forms and no term is
    compared with every word. The nearest word wins, then the more frequent.
    """
    lexicon = materialize(words.select("word").distinct().join(frequency.withColumnRenamed("token", "word"), "word", "left"))
    longest = lexicon.agg(F.max(F.length("word"))).first()[0] or 0
    strange = unmet.join(frequency.select(F.col("token").alias("normalized")), "normalized", "left_anti").where(
        F.length("normalized") <= longest + most
    )
    forms = strange.select("normalized", F.explode(_without_letters("normalized", most)).alias("form"))
    near = forms.join(lexicon.select("word", F.explode(_without_letters("word", most)).alias("form")), "form").select(
        "normalized", "word"
    ).distinct()
    measured = near.withColumn("distance", F.levenshtein("normalized", "word")).where(F.col("distance") <= most)
    rank = F.struct("distance", (-F.coalesce("count", F.lit(0))).alias("rarer"), "word")
    best = measured.join(lexicon, "word").groupBy("normalized").agg(F.min(rank).alias("best"))
    return strange.join(best, "normalized").select(
        "normalized", "searches", F.col("best.word").alias("suggestion"), F.col("best.distance").cast("int").alias("distance")
    )


def broader_words(words: DataFrame, senses: DataFrame, links: DataFrame, lang: str = "zsm") -> DataFrame:
    """``(word, broader, distance)``: every term above a word in the wordnet and the fewest links to it.

    Each step follows one more link from what the last step reached for the first time,
    so cycles end; a word that is reached again is its own broader term.
    """
    lemmas = senses.where(F.col("lang") == lang).select("synset_id", "lemma").distinct()
    up = materialize(links.where("kind = 'hypernym'").select(F.col("src_synset").alias("synset_id"), F.col("dst_synset").alias("above")).distinct())
    front = words.select("word").distinct().join(lemmas.withColumnRenamed("lemma", "word"), "word").select("word", "synset_id")
    reached, distance = None, 0
    while True:
        distance += 1
        step = front.join(up, "synset_id").select("word", F.col("above").alias("synset_id")).distinct()
        if reached is not None:
            step = step.join(reached, ["word", "synset_id"], "left_anti")
        step = materialize(step.withColumn("distance", F.lit(distance)))
        if step.isEmpty():
            break
        front = step.select("word", "synset_id")
        reached = step if reached is None else reached.unionByName(step)
    found = step if reached is None else reached
    return found.join(lemmas, "synset_id").groupBy("word", F.col("lemma").alias("broader")).agg(F.min("distance").alias("distance"))
