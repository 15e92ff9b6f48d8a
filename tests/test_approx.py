"""The distinct-count sketches stay within their stated error of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from kosakata.functions.text import utc_date
from kosakata.jobs import streams, text
from kosakata.jobs.dataset import DataSet
from kosakata.sources.tables import read_table
from kosakata.streaming import searches


def test_distinct_tokens_within_two_percent(spark, sf001):
    exact = DataSet(spark, sf001).token_records.select(F.explode("tokens").alias("t")).distinct().count()
    estimate = text.approx_distinct_tokens(spark, sf001).first().distinct_tokens
    assert abs(estimate - exact) <= 0.02 * exact


def test_distinct_words_per_day_within_five_percent(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        parsed = searches.parsed_searches(read_table(spark, folder, "search_messages"))
        exact = {r.day: r.n for r in parsed.groupBy(utc_date("received_at").alias("day"))
                 .agg(F.count_distinct("searched_word").alias("n")).collect()}
        est = {r.day: r.distinct_words for r in streams.approx_distinct_search_words(spark, folder).collect()}
        streamed = {r.day: r.distinct_words for r in streams.stream_approx_distinct_search_words(spark, folder).collect()}
        assert streamed == est
        assert set(est) == set(exact)
        good = sum(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in est)
        assert good >= 0.95 * len(est)
        assert all(est[d] == 0 for d in est if exact[d] == 0)
