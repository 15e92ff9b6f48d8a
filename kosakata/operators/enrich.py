"""Enriching vocabulary words: dictionary entries, wordnet relations, senses, translations.

All of these are equi-joins on the word or the synset id; Spark picks the join
strategy (and adaptive execution turns a small side into a broadcast at run
time), so none of the lookup tables has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosakata.functions import text as tx

RELATIONS = ("hypernyms", "hyponyms", "meronyms", "holonyms")

# Wordnet link kind to the lexicon relation it feeds.
LINK_RELATION = {
    "hypernym": "hypernyms",
    "hyponym": "hyponyms",
    "part_meronym": "meronyms",
    "substance_meronym": "meronyms",
    "member_meronym": "meronyms",
    "part_holonym": "holonyms",
    "substance_holonym": "holonyms",
    "member_holonym": "holonyms",
}


def enrich_from_dictionary(vocabulary: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Vocabulary words that have a dictionary entry, with the entry and the lexicon order."""
    return vocabulary.select("word", "first_doc", "first_pos").join(dictionary, "word", "inner").select(
        "word", "first_doc", "first_pos", "stemmed_word", "definitions", "part_of_speech",
        "contexts", "synonyms", "antonyms", "derived_words",
    )


def semantic_relations(words: DataFrame, senses: DataFrame, links: DataFrame, lang: str = "zsm") -> DataFrame:
    """Distinct ``(word, relation, lemma)`` one wordnet link away from each word's senses."""
    lemmas = senses.where(F.col("lang") == lang).select("synset_id", "lemma").distinct()
    word_senses = words.select("word").distinct().join(
        lemmas.withColumnRenamed("lemma", "word"), "word"
    )
    kind = F.col("kind")
    relation = F.when(kind == "hypernym", "hypernyms").when(kind == "hyponym", "hyponyms")
    for k, r in LINK_RELATION.items():
        if r in ("meronyms", "holonyms"):
            relation = relation.when(kind == k, r)
    typed = links.where(kind.isin(list(LINK_RELATION))).select(
        F.col("src_synset").alias("synset_id"), relation.alias("relation"), F.col("dst_synset")
    ).distinct()
    hops = word_senses.join(typed, "synset_id").select("word", "relation", "dst_synset")
    return (
        hops.join(lemmas.withColumnRenamed("synset_id", "dst_synset"), "dst_synset")
        .select("word", "relation", "lemma")
        .distinct()
    )


def top_relations_per_word(words: DataFrame, relations: DataFrame, k: int = 3) -> DataFrame:
    """Per word, the first ``k`` related lemmas of each relation in code-point order.

    The ``row_number() <= k`` filter is planned as a window group limit, which
    keeps at most k rows per group before the shuffle. Words without relations
    get empty arrays.
    """
    w = Window.partitionBy("word", "relation").orderBy("lemma")
    top = relations.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    per_word = top.groupBy("word").agg(*[
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("relation") == r, F.struct("rn", "lemma")))),
            lambda x: x["lemma"],
        ).alias(r)
        for r in RELATIONS
    ])
    empty = F.array().cast("array<string>")
    return words.select("word").distinct().join(per_word, "word", "left").select(
        "word", *[F.coalesce(F.col(r), empty).alias(r) for r in RELATIONS]
    )


def word_senses(words: DataFrame, senses: DataFrame, lang: str = "zsm", context: str | None = None) -> DataFrame:
    """One sense per word by gloss overlap (simplified Lesk), or ``Unknown``.

    ``context`` names a column of ``words`` holding each word's context; by
    default the word is its own context. Overlap counts the context's distinct
    lowercased white-space tokens found in the gloss; ties go to the largest id.
    """
    ctx = F.col(context) if context else F.col("word")
    base = words.select("word", tx.split_words(F.lower(ctx)).alias("ctx")).dropDuplicates(["word"])
    candidates = senses.where(F.col("lang") == lang).select(
        F.col("lemma").alias("word"), "synset_id", tx.split_words(F.lower("gloss")).alias("gloss_tokens")
    ).distinct()
    scored = base.join(candidates, "word").select(
        "word", "synset_id",
        F.size(F.array_intersect(F.array_distinct("ctx"), "gloss_tokens")).alias("overlap"),
    )
    best = scored.groupBy("word").agg(F.max_by("synset_id", F.struct("overlap", "synset_id")).alias("word_sense"))
    return base.select("word").join(best, "word", "left").select(
        "word", F.coalesce("word_sense", F.lit("Unknown")).alias("word_sense")
    )


def translate_words(words: DataFrame, translations: DataFrame) -> DataFrame:
    """Each word's latest cached English translation; NULL when none is usable.

    Ties on time go to the greater English text, NULL counting as smallest.
    """
    latest = translations.groupBy("word").agg(
        F.max_by("english", F.struct("translated_at", "english")).alias("english")
    )
    return words.select("word").distinct().join(latest, "word", "left").select("word", "english")
