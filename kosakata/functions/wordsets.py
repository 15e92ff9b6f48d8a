"""Word lists (stop words, English words) as membership tests.

A list with a proven small size is inlined into the plan as an ``IN`` set
(Catalyst turns it into a hash set), which keeps array filters row-local and
avoids a shuffle. A list above the limit is used through joins instead; see
``operators.tokens``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE_LIMIT = 50_000
"""Largest list that is inlined into the plan instead of joined."""


@dataclass(frozen=True)
class WordList:
    """Distinct words of one list, as a DataFrame with a ``word`` column."""

    words: DataFrame
    limit: int = INLINE_LIMIT
    _probe: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def from_table(cls, word_lists: DataFrame, list_name: str, limit: int = INLINE_LIMIT) -> WordList:
        """Words of ``list_name`` in a ``(word, list_name)`` table, compared exactly as stored."""
        words = word_lists.where(F.col("list_name") == list_name).select("word").where(F.col("word").isNotNull()).distinct()
        return cls(words, limit)

    @classmethod
    def of(cls, spark, words: list[str]) -> WordList:
        return cls(spark.createDataFrame([(w,) for w in words], "word string").distinct())

    def inline(self) -> list[str] | None:
        """The words as a Python list when there are at most ``limit`` of them, else None.

        The size probe runs once per list; at most ``limit + 1`` rows reach the driver.
        """
        if "words" not in self._probe:
            probe = self.words.limit(self.limit + 1).collect()
            self._probe["words"] = None if len(probe) > self.limit else sorted(r.word for r in probe)
        return self._probe["words"]


def member(c: Column, words: list[str]) -> Column:
    """``c IN words``; false (not NULL) for an empty list."""
    if not words:
        return F.lit(False)
    return c.isin(words)
