"""Maintenance runs: replays change nothing, and batch boundaries do not change the words."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kosakata.jobs.dataset import DEFAULT_CUTOFF, DataSet
from kosakata.operators.vocabulary import build_vocabulary
from kosakata.plans.refresh import LexiconState, Models, refresh_delta
from kosakata.sources.tables import read_table
from kosakata.streaming import articles, runner


@pytest.fixture()
def models():
    # Defined inside the fixture so the functions are pickled with the tasks.
    def annotator(word):
        return ("neutral", ["NOUN"]) if len(word) % 2 else ("positive", [])

    def rater(word):
        return ("4 stars" if len(word) % 3 else "2 stars"), 0.75

    return Models(annotator, rater)


@pytest.fixture()
def ds(spark, data_dir):
    return DataSet(spark, f"{data_dir}/sf0.001")


def snapshot(state: LexiconState):
    return {
        "vocabulary": sorted(tuple(r) for r in state.vocabulary.read().collect()),
        "annotations": sorted(tuple(r) for r in state.annotations.read().collect()),
        "lexicon": sorted(str(tuple(r)) for r in state.lexicon().collect()),
        "vertices": sorted(str(tuple(r)) for r in state.graph.word_vertices().collect()),
        "edges": sorted(tuple(r) for r in state.graph.edges().collect()),
        "related": sorted(tuple(r) for r in state.graph.related_vertices().collect()),
    }


def test_replayed_refresh_changes_nothing(spark, ds, scratch, models):
    state = LexiconState(spark, scratch, ds.sources, models, ds.table("wordnet_senses"))
    earlier = ds.records_before(DEFAULT_CUTOFF)
    state.apply_batch(ds.arrays_of(earlier), 0)
    delta = ds.arrays_of(refresh_delta(earlier, ds.records_from(DEFAULT_CUTOFF)))
    added = state.apply_batch(delta, 1)
    first = snapshot(state)
    assert state.apply_batch(delta, 1) == added
    assert snapshot(state) == first
    compact = state.compact(f"{scratch}/compacted")
    assert snapshot(compact) == first
    assert snapshot(compact.compact(f"{scratch}/again")) == first
    # A merged batch is not applied again; a new one is stored beside the merged ones.
    assert compact.apply_batch(delta, 1) == added and snapshot(compact) == first
    with pytest.raises(ValueError, match="merged"):
        compact.annotate_missing(1)
    assert compact.apply_batch(delta, 2) == 0 and snapshot(compact)["vocabulary"] == first["vocabulary"]
    assert set(first["related"]) == {(e[2], e[3]) for e in first["edges"]}
    words = {r[0] for r in first["vocabulary"]}
    assert {r[0] for r in first["annotations"]} == words
    assert {r.word for r in state.vocabulary.read().where(F.col("batch_id") == 1).collect()}.isdisjoint(
        {r.word for r in state.vocabulary.read().where(F.col("batch_id") == 0).collect()})


def test_stream_batches_do_not_change_the_vocabulary(spark, ds, scratch, models):
    topic = read_table(spark, ds.folder, "article_messages")
    live = f"{scratch}/topic"
    bounds = topic.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    for i in range(3):
        lo = bounds[0] + i * step
        topic.where((F.col("msg_offset") >= lo) & (F.col("msg_offset") < lo + step)).coalesce(1).write.mode(
            "append").parquet(live)
    state = LexiconState(spark, f"{scratch}/state", ds.sources, models, ds.table("wordnet_senses"))
    stream = articles.decode_article_stream(runner.file_stream(spark, live, max_files_per_trigger=1))
    runner.run_available(stream.writeStream.foreachBatch(articles.lexicon_refresh_batches(ds.arrays_of, state))
                         .option("checkpointLocation", f"{scratch}/checkpoint"))
    got = {(r.word, r.first_doc) for r in state.vocabulary.read().collect()}
    built = {(r.word, r.first_doc) for r in build_vocabulary(ds.arrays).collect()}
    assert got == built
    assert len({r.batch_id for r in state.vocabulary.read().collect()}) > 1
