"""The word graph as vertex and edge tables.

* word vertices ``(name, definitions, part_of_speech, sentiment_score, sentiment_label)``
* edges ``(src, rel, dst_label, dst)`` from a word to a related text
* related vertices ``(label, name)``, one per label and text reached by an edge

``GraphStore`` keeps each load in its own partition: a load is written with
partition overwrite, so re-applying it changes nothing, and reads resolve the
latest word properties and the union of all edges. Edges are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.functions import text as tx
from kosakata.sources.store import BatchTable, materialize

# Lexicon column, the label of the vertex it points to, and the edge type.
RELATION_COLUMNS = (
    ("stemmed_word", "Stemmed Word", "HAS_STEMMED_WORD"),
    ("contexts", "Context", "HAS_CONTEXT"),
    ("synonyms", "Synonym", "HAS_SYNONYM"),
    ("antonyms", "Antonym", "HAS_ANTONYM"),
    ("derived_words", "DerivedWord", "HAS_DERIVED_WORD"),
    ("hypernyms", "Hypernym", "HAS_HYPERNYM"),
    ("hyponyms", "Hyponym", "HAS_HYPONYM"),
    ("meronyms", "Meronym", "HAS_MERONYM"),
    ("holonyms", "Holonym", "HAS_HOLONYM"),
)

EMPTY_MARKER = "tiada maklumat"
"""Dictionary text meaning "no information"; never becomes an edge."""

VERTEX_COLUMNS = ("name", "definitions", "part_of_speech", "sentiment_score", "sentiment_label")
VERTEX_SCHEMA = "name string, definitions array<string>, part_of_speech string, sentiment_score double, sentiment_label string"
EDGE_SCHEMA = "src string, rel string, dst_label string, dst string"


def relation_edges(lexicon: DataFrame) -> DataFrame:
    """Distinct typed edges from each lexicon word to its trimmed relation values.

    Relation columns that the rows lack give no edges. NULL, empty and 'tiada maklumat' values (any case, after trimming) are skipped.
    """
    def tagged(label: str, rel: str):
        return lambda v: F.struct(F.lit(rel).alias("rel"), F.lit(label).alias("dst_label"), tx.strip(v).alias("dst"))

    parts = []
    for column, label, rel in RELATION_COLUMNS:
        if column not in lexicon.columns:
            continue
        values = F.array(F.col(column)) if column == "stemmed_word" else F.coalesce(
            F.col(column), F.array().cast("array<string>"))
        parts.append(F.transform(values, tagged(label, rel)))
    edges = lexicon.select(F.col("word").alias("src"), F.explode(F.concat(*parts)).alias("e")).select(
        "src", "e.rel", "e.dst_label", "e.dst"
    )
    return edges.where(
        F.col("dst").isNotNull() & (F.col("dst") != "") & (F.lower("dst") != EMPTY_MARKER)
    ).distinct()


def word_vertices(lexicon: DataFrame) -> DataFrame:
    return lexicon.select(
        F.col("word").alias("name"), "definitions", "part_of_speech", "sentiment_score", "sentiment_label"
    )


def related_vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst_label").alias("label"), F.col("dst").alias("name")).distinct()


class GraphStore:
    """Word vertices and edges under one folder, one partition per load."""

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {"word_vertices": VERTEX_SCHEMA, "edges": EDGE_SCHEMA, "related_vertices": "label string, name string"}
        self.tables = {n: BatchTable(spark, f"{folder}/{n}", f"{s}, load bigint", "load") for n, s in schemas.items()}

    def merge(self, lexicon: DataFrame, load: int) -> None:
        """Upsert the lexicon's words and add its edges and related vertices as load ``load``.

        Each table gets one partition per load, computed from this load alone.
        """
        # The edges are staged once because two tables are made from them.
        edges = materialize(relation_edges(lexicon))
        rows = {"word_vertices": word_vertices(lexicon), "edges": edges, "related_vertices": related_vertices(edges)}
        for name, table in self.tables.items():
            table.write_batch(rows[name], load, stage=False)

    def word_vertices(self) -> DataFrame:
        """One vertex per word, with the properties of the latest load holding it."""
        latest = self.tables["word_vertices"].read().groupBy("name").agg(
            F.max_by(F.struct(*VERTEX_COLUMNS[1:]), F.col("load")).alias("v")
        )
        return latest.select("name", *[F.col(f"v.{c}").alias(c) for c in VERTEX_COLUMNS[1:]])

    def edges(self) -> DataFrame:
        return self.tables["edges"].read().drop("load").distinct()

    def related_vertices(self) -> DataFrame:
        """One vertex per label and name over all loads."""
        return self.tables["related_vertices"].read().drop("load").distinct()


def word_profile(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One search profile per word vertex, edges aggregated per word before the join."""
    def listed(rel: str):
        return F.array_sort(F.collect_set(F.when(F.col("rel") == rel, F.col("dst"))))

    per_word = edges.groupBy("src").agg(
        listed("HAS_DERIVED_WORD").alias("derived_words"),
        listed("HAS_SYNONYM").alias("synonyms"),
        listed("HAS_ANTONYM").alias("antonyms"),
        listed("HAS_CONTEXT").alias("context"),
    )
    empty = F.array().cast("array<string>")
    return vertices.join(per_word, vertices["name"] == per_word["src"], "left").select(
        F.col("name").alias("word"), "part_of_speech", "sentiment_label",
        *[F.coalesce(F.col(c), empty).alias(c) for c in ("derived_words", "synonyms", "antonyms", "context")],
    )


def synonym_network(edges: DataFrame, words: DataFrame) -> DataFrame:
    """Distinct unordered synonym pairs ``(word_a <= word_b)``, each end flagged if a lexicon word."""
    pairs = edges.where(F.col("rel") == "HAS_SYNONYM").select(
        F.least("src", "dst").alias("word_a"), F.greatest("src", "dst").alias("word_b")
    ).distinct()
    known = words.select(F.col("word").alias("w")).distinct().withColumn("k", F.lit(True))
    a = known.select(F.col("w").alias("word_a"), F.col("k").alias("a_is_word"))
    b = known.select(F.col("w").alias("word_b"), F.col("k").alias("b_is_word"))
    return pairs.join(a, "word_a", "left").join(b, "word_b", "left").select(
        "word_a", "word_b",
        F.coalesce("a_is_word", F.lit(False)).alias("a_is_word"),
        F.coalesce("b_is_word", F.lit(False)).alias("b_is_word"),
    )


def network_display_cut(network: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` synonym pairs by ``(word_a, word_b)``, for drawing the network."""
    return network.orderBy("word_a", "word_b").limit(n)
