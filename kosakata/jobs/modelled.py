"""Queries that need caller models: annotation, sentiment scores and what depends
on them (word graph, sentiment reports, search events), POS evaluation and
summary evaluation.

Each function takes ``(spark, folder, ...models)``. Model protocols:

* annotator ``(word) -> (sentiment, [universal POS tags])``
* rater ``(word) -> (star label such as '4 stars', confidence in [0, 1])``
* tagger ``(text) -> [universal POS tags]``
* summarizer ``(text, min_length=, max_length=) -> text``

Models run inside tasks, so they must be importable on the executors or
picklable by value (closures and ``__main__`` functions are).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosakata.jobs.dataset import DEFAULT_CUTOFF, DataSet
from kosakata.jobs.sentences import first_matched
from kosakata.operators import enrich, evaluate, graph, inference, monitoring, reports, sentences, usage, vocabulary
from kosakata.plans import lexicon as lexicon_plan
from kosakata.plans.refresh import LexiconState, Models, refresh_delta
from kosakata.sources import csvio
from kosakata.streaming import articles, runner, searches
from kosakata.workspace import run_folder
from kosakata.sources.store import materialize


def _senses(ds: DataSet) -> DataFrame:
    return ds.table("wordnet_senses")


def annotate_vocabulary(spark: SparkSession, folder: str, annotator: Callable) -> DataFrame:
    """Annotations of every vocabulary word, stored as a snapshot and read back."""
    ds = DataSet(spark, folder)
    notes = inference.annotate_words(ds.vocabulary, annotator, _senses(ds), enrich.word_senses)
    path = run_folder(spark, "annotations") + "/annotations"
    notes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _state(ds: DataSet, name: str, annotator: Callable, rater: Callable) -> LexiconState:
    return LexiconState(ds.spark, run_folder(ds.spark, name), ds.sources, Models(annotator, rater), _senses(ds))


def _first_load_and_refresh(ds: DataSet, state: LexiconState, cutoff) -> int:
    """Batch 0 from records before ``cutoff``, then the refresh delta as batch 1; returns words added."""
    earlier = ds.records_before(cutoff)
    state.apply_batch(ds.arrays_of(earlier), 0)
    delta = refresh_delta(earlier, ds.records_from(cutoff))
    return state.apply_batch(ds.arrays_of(delta), 1)


def annotate_missing(spark: SparkSession, folder: str, annotator: Callable, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """After the first load, annotate only the refresh's unannotated words."""
    ds = DataSet(spark, folder)
    state = _state(ds, "annotate_missing", annotator, None)
    earlier = ds.records_before(cutoff)
    state.vocabulary.write_batch(vocabulary.build_vocabulary(ds.arrays_of(earlier)), 0)
    state.annotate_missing(0)
    delta = refresh_delta(earlier, ds.records_from(cutoff))
    state.vocabulary.write_batch(vocabulary.delta_vocabulary(ds.arrays_of(delta), state.vocabulary.before(1), 1), 1)
    return state.annotate_missing(1)


def word_sentiment_score(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    return inference.word_sentiment_score(DataSet(spark, folder).lexicon_words, rater)


def build_lexicon(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    """The enriched lexicon, stored as a table and a CSV in a new run folder."""
    ds = DataSet(spark, folder)
    lexicon = lexicon_plan.build_lexicon(ds.vocabulary, ds.sources, rater)
    return lexicon_plan.store_lexicon(lexicon, run_folder(spark, "lexicon"))


def word_sentiment_consistency(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    """Whether each word's sentiment is that of the sentences that use it."""
    ds = DataSet(spark, folder)
    matched = materialize(sentences.match_sentences(sentences.split_sentences(ds.records), ds.lexicon_words))
    lexicon = lexicon_plan.build_lexicon(ds.vocabulary, ds.sources, rater)
    return usage.word_sentiment_consistency(matched, sentences.sentence_polarity(matched, ds.table("valence_lexicon")), lexicon)


def write_lexicon_csv(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    """The lexicon CSV's cells as written (empty cells as '')."""
    stored = build_lexicon(spark, folder, rater)
    cells = csvio.write_lexicon_csv(stored, run_folder(spark, "lexicon_csv") + "/csv")
    return cells.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in cells.columns])


def scan_lexicon_csv(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    path = run_folder(spark, "lexicon_csv") + "/csv"
    csvio.write_lexicon_csv(build_lexicon(spark, folder, rater), path)
    return csvio.scan_lexicon_csv(spark, path)


def load_word_graph(spark: SparkSession, folder: str, rater: Callable) -> graph.GraphStore:
    """The lexicon of all records loaded into a new graph."""
    return lexicon_plan.load_word_graph(build_lexicon(spark, folder, rater), run_folder(spark, "graph"), 0)


def load_word_graph_edges(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    return load_word_graph(spark, folder, rater).edges()


def word_profile(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    store = load_word_graph(spark, folder, rater)
    return graph.word_profile(store.word_vertices(), store.edges())


def refreshed_state(spark: SparkSession, folder: str, annotator: Callable | None, rater: Callable,
                    cutoff=DEFAULT_CUTOFF) -> LexiconState:
    """State after the first load and one refresh."""
    ds = DataSet(spark, folder)
    state = _state(ds, "refresh", annotator, rater)
    _first_load_and_refresh(ds, state, cutoff)
    return state


def compact_lexicon_tables(spark: SparkSession, folder: str, annotator: Callable, rater: Callable) -> DataFrame:
    """The vocabulary after monthly refreshes whose stored batches were then merged."""
    ds = DataSet(spark, folder)
    state = _state(ds, "compact", annotator, rater)
    taken = materialize(monitoring.refresh_batches(ds.records))
    for batch_id in sorted(r.batch_id for r in taken.select("batch_id").distinct().collect()):
        state.apply_batch(ds.arrays_of(taken.where(F.col("batch_id") == batch_id)), batch_id)
    return state.compact(f"{state.folder}/compacted").vocabulary.read()


def refresh_lexicon(spark: SparkSession, folder: str, annotator: Callable, rater: Callable) -> DataFrame:
    return refreshed_state(spark, folder, annotator, rater).vocabulary.read()


def merge_word_vertices(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    """Word vertices after the first load and one refresh; they need no annotations."""
    return refreshed_state(spark, folder, None, rater).graph.word_vertices()


def sentiment_distribution(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    return reports.sentiment_distribution(merge_word_vertices(spark, folder, rater))


def mean_sentiment(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    return reports.mean_sentiment(merge_word_vertices(spark, folder, rater))


def sentiment_entropy(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    return reports.sentiment_entropy(sentiment_distribution(spark, folder, rater))


def dominant_sentiment(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    return reports.dominant_sentiment(sentiment_distribution(spark, folder, rater))


def stream_lexicon_refresh(spark: SparkSession, folder: str, annotator: Callable, rater: Callable) -> DataFrame:
    """The article topic streamed through the refresh, one vocabulary batch per trigger."""
    ds = DataSet(spark, folder)
    state = _state(ds, "stream_refresh", annotator, rater)
    stream = articles.decode_article_stream(runner.file_stream(spark, f"{folder.rstrip('/')}/article_messages.parquet"))
    runner.run_available(
        stream.writeStream.foreachBatch(articles.lexicon_refresh_batches(ds.arrays_of, state))
        .option("checkpointLocation", f"{state.folder}/checkpoint")
    )
    return state.vocabulary.read().select("word", "batch_id", "first_doc")


def _published_searches(spark: SparkSession, folder: str, rater: Callable) -> tuple[DataFrame, str]:
    profiles = materialize(word_profile(spark, folder, rater))
    out = run_folder(spark, "search_events")
    terms = runner.file_stream(spark, f"{folder.rstrip('/')}/search_terms.parquet")
    return searches.publish_search_events(terms, profiles, out), out


def search_event_stream(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    """The event of each search that the lexicon answers."""
    return _published_searches(spark, folder, rater)[0]


def publish_search_events(spark: SparkSession, folder: str, rater: Callable) -> DataFrame:
    """The messages sent to the search topic, one for each answered search."""
    _, out = _published_searches(spark, folder, rater)
    return runner.read_epochs(spark, f"{out}/topic", "search_id bigint, value string")


def gold_pos_table(spark: SparkSession, folder: str, tagger: Callable) -> DataFrame:
    ds = DataSet(spark, folder)
    sample = evaluate.pos_eval_sample(ds.lexicon_words, 100)
    english = enrich.translate_words(sample, ds.table("translations"))
    tagged = inference.tag_texts(english, "english", tagger)
    return evaluate.gold_pos_table(sample, english, tagged)


def pos_vs_gold(spark: SparkSession, folder: str, tagger: Callable) -> DataFrame:
    ds = DataSet(spark, folder)
    sample = materialize(evaluate.pos_eval_sample(ds.lexicon_words, 100))
    english = enrich.translate_words(sample, ds.table("translations"))
    gold = evaluate.gold_pos_table(sample, english, inference.tag_texts(english, "english", tagger))
    return evaluate.pos_vs_gold(sample, gold)


def pos_accuracy_evaluation(spark: SparkSession, folder: str, tagger: Callable) -> DataFrame:
    """POS agreement with the gold standard; the per-word comparison is stored."""
    path = run_folder(spark, "pos_eval") + "/comparison"
    pos_vs_gold(spark, folder, tagger).write.mode("overwrite").parquet(path)
    return evaluate.pos_accuracy(spark.read.parquet(path))


def summarize_sentences(spark: SparkSession, folder: str, summarizer: Callable, n: int = 40) -> DataFrame:
    ds = DataSet(spark, folder)
    sample = first_matched(ds, n)
    summaries = inference.summarize_texts(sample, "sentence", summarizer)
    return sample.join(summaries, "sentence", "left").select("rank", "sentence", "summary")


def summary_pairs(spark: SparkSession, folder: str, summarizer: Callable) -> DataFrame:
    generated = summarize_sentences(spark, folder, summarizer)
    gold = DataSet(spark, folder).table("gold_summaries")
    return generated.join(gold, "sentence", "inner").select("sentence", "summary", "reference_summary")


def summary_evaluation(spark: SparkSession, folder: str, summarizer: Callable) -> DataFrame:
    """Macro bigram scores of the generated summaries; per-pair scores are stored."""
    ds = DataSet(spark, folder)
    scored = evaluate.ngram_overlap(summary_pairs(spark, folder, summarizer), "summary", "reference_summary",
                                    ds.stopwords)
    path = run_folder(spark, "summary_eval") + "/pairs"
    scored.write.mode("overwrite").parquet(path)
    return evaluate.macro_scores(spark.read.parquet(path))
