"""Batch inference with caller-supplied models.

Every model job has one shape: take the distinct inputs, call the model once
per input inside Arrow batches (``mapInPandas``), and join the results back.
A model may offer ``predict_batch(list) -> list`` to score a whole batch; if a
batch call fails, the batch is retried item by item so one bad input only
fails itself. A model with a ``setup()`` method gets it called once per task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosakata.functions.shipping import ship_package
from kosakata.sources.tables import spread

_OK = T.StructField("model_ok", T.BooleanType())


def _predict_all(model, items: list) -> list[tuple[bool, Any]]:
    batch = getattr(model, "predict_batch", None)
    if batch is not None:
        try:
            out = list(batch(items))
            if len(out) == len(items):
                return [(True, o) for o in out]
        except Exception:
            pass
    results = []
    for item in items:
        try:
            results.append((True, model(item)))
        except Exception:
            results.append((False, None))
    return results


def apply_model(
    inputs: DataFrame,
    key: str,
    model: Callable,
    fields: list[T.StructField],
    to_row: Callable[[Any], tuple],
    skip_null: bool = True,
) -> DataFrame:
    """``(key, *fields, model_ok)`` for each distinct non-NULL value of ``inputs[key]``.

    ``to_row`` turns one model output into the values of ``fields``; a failed
    call (or a ``to_row`` error) gives NULL fields and ``model_ok = false``.
    """
    key_type = inputs.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type)] + fields + [_OK])
    width = len(fields)

    def run(batches):
        setup = getattr(model, "setup", None)
        if setup is not None:
            setup()
        for b in batches:
            items = list(b[key])
            rows = []
            for ok, out in _predict_all(model, items):
                if ok:
                    try:
                        rows.append(tuple(to_row(out)) + (True,))
                        continue
                    except Exception:
                        pass
                rows.append((None,) * width + (False,))
            frame = {key: items}
            for i, f in enumerate(fields + [_OK]):
                frame[f.name] = [r[i] for r in rows]
            yield pd.DataFrame(frame)

    distinct = inputs.select(key)
    if skip_null:
        distinct = distinct.where(F.col(key).isNotNull())
    ship_package()
    return spread(distinct.distinct(), key).mapInPandas(run, schema)


def star_weight(label) -> F.Column:
    """Weight of a star-rating label: '1 star' -1, '2 star' -0.5, '3 star' 0, '4 star' 0.5, '5 star' 1."""
    c = F.col(label) if isinstance(label, str) else label
    return (
        F.when(c.contains("1 star"), -1.0)
        .when(c.contains("2 star"), -0.5)
        .when(c.contains("3 star"), 0.0)
        .when(c.contains("4 star"), 0.5)
        .when(c.contains("5 star"), 1.0)
        .otherwise(0.0)
    )


def word_sentiment_score(words: DataFrame, rater: Callable) -> DataFrame:
    """``(word, label, confidence, sentiment_score)`` from a star-rating model.

    ``rater(word) -> (label, confidence)``. Score is confidence times the label's
    weight (exactly 0.0 for weight 0); a failed word has NULL label, confidence
    and score.
    """
    scored = apply_model(
        words, "word", rater,
        [T.StructField("label", T.StringType()), T.StructField("confidence", T.DoubleType())],
        lambda out: (None if out[0] is None else str(out[0]), None if out[1] is None else float(out[1])),
    )
    weight = star_weight("label")
    score = F.when(F.col("model_ok"), F.when(weight == 0.0, F.lit(0.0)).otherwise(F.col("confidence") * weight))
    return words.select("word").distinct().join(scored, "word", "left").select(
        "word", "label", "confidence", score.alias("sentiment_score")
    )


def annotate_words(words: DataFrame, annotator: Callable, senses: DataFrame, sense_fn) -> DataFrame:
    """``(word, sentiment, pos, word_sense)`` from a caller annotator.

    ``annotator(word) -> (sentiment, [pos tags])``; pos is the first tag, or
    ``Unknown`` for no tags. ``sense_fn(words, senses)`` gives ``(word, word_sense)``.
    A failed word gets ``Error`` in all three fields.
    """
    def to_row(out):
        sentiment, tags = out
        tags = list(tags) if tags is not None else []
        return (None if sentiment is None else str(sentiment), str(tags[0]) if tags else "Unknown")

    predicted = apply_model(
        words, "word", annotator,
        [T.StructField("sentiment", T.StringType()), T.StructField("pos", T.StringType())],
        to_row,
    )
    distinct = words.select("word").distinct()
    sensed = sense_fn(distinct, senses)
    joined = distinct.join(predicted, "word", "left").join(sensed, "word", "left")
    failed = ~F.coalesce(F.col("model_ok"), F.lit(False))
    err = F.lit("Error")
    return joined.select(
        "word",
        F.when(failed, err).otherwise(F.col("sentiment")).alias("sentiment"),
        F.when(failed, err).otherwise(F.col("pos")).alias("pos"),
        F.when(failed, err).otherwise(F.col("word_sense")).alias("word_sense"),
    )


def tag_texts(texts: DataFrame, column: str, tagger: Callable) -> DataFrame:
    """``(column, tag)``: the first tag the tagger gives each distinct non-empty text."""
    usable = texts.where(F.col(column).isNotNull() & (F.col(column) != ""))
    tagged = apply_model(
        usable, column, tagger, [T.StructField("tag", T.StringType())],
        lambda tags: (str(list(tags)[0]) if tags is not None and len(list(tags)) > 0 else None,),
    )
    return tagged.select(column, "tag")


class _Summarizer:
    """A summariser with its lengths set, offering the same optional methods."""

    def __init__(self, model: Callable, lengths: dict[str, int]):
        self.model, self.lengths = model, lengths

    def __call__(self, text: str) -> str:
        return self.model(text, **self.lengths)

    def setup(self) -> None:
        if hasattr(self.model, "setup"):
            self.model.setup()

    def predict_batch(self, texts: list[str]) -> list[str]:
        if hasattr(self.model, "predict_batch"):
            return self.model.predict_batch(texts, **self.lengths)
        raise NotImplementedError


def summarize_texts(texts: DataFrame, column: str, summarizer: Callable,
                    min_length: int = 10, max_length: int = 50) -> DataFrame:
    """``(column, summary)`` for each distinct non-NULL text; a failure gives the text itself.

    The summariser is called as ``summarizer(text, min_length=..., max_length=...)``
    and should not sample; ``predict_batch(texts, ...)`` gets the same lengths.
    """
    model = _Summarizer(summarizer, {"min_length": min_length, "max_length": max_length})
    done = apply_model(texts, column, model, [T.StructField("summary", T.StringType())],
                       lambda out: (None if out is None else str(out),))
    return done.select(column, F.when(F.col("model_ok"), F.col("summary")).otherwise(F.col(column)).alias("summary"))
