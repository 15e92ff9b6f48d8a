"""Each message of a stream once, however often and however late it is delivered again.

The memory of what was seen is the ranges of message numbers, not the numbers
themselves: numbers that follow each other merge into one range, so a topic read
without gaps keeps one range for each lane for ever. Numbers are dealt to the lanes in
stripes, which spreads a topic over tasks and still lets each lane's ranges merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kosakata.functions.shipping import ship_package

LANES = 64
STRIPE = 1024


def add_to_ranges(starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put sorted distinct ``numbers`` into sorted ranges (both ends included).

    Returns the new starts and ends, and which numbers were in no range before.
    """
    at = np.searchsorted(starts, numbers, side="right") - 1
    new = (at < 0) | (numbers > ends[at]) if len(starts) else np.ones(len(numbers), bool)
    starts, ends = np.concatenate([starts, numbers[new]]), np.concatenate([ends, numbers[new]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.concatenate([[True], apart])[: len(starts)]], ends[np.concatenate([apart, [True]])[: len(ends)]], new


def first_deliveries(messages: DataFrame, number: str = "msg_offset", source: str | None = None) -> DataFrame:
    """The rows of a stream whose ``number`` has not come before, one for each number.

    ``source`` names a column, such as a topic's partition, that has numbers of its own.
    Rows without a number count as one message. The ranges live in the stream's
    checkpoint, so a stopped query goes on where it was.
    """
    ship_package()
    times = [f.name for f in messages.schema.fields if isinstance(f.dataType, T.TimestampType)]
    # Moments travel as numbers: local times would be ambiguous when clocks change.
    plain = messages.withColumns({name: F.unix_micros(name) for name in times})
    schema = T.StructType([f for f in plain.schema.fields])
    known = F.coalesce(F.col(number).cast("bigint"), F.lit(-1))
    keyed = plain.withColumns({
        "_number": known,
        "_source": F.col(source).cast("string") if source else F.lit(""),
        "_lane": F.expr(f"pmod(coalesce(cast(`{number}` as bigint), -1), {LANES * STRIPE}) div {STRIPE}"),
    })

    def unseen(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(v, np.int64) for v in (state.get if state.exists else ([], [])))
        for part in parts:
            part = part.drop_duplicates("_number").sort_values("_number")
            numbers = part["_number"].to_numpy(np.int64)
            placed = numbers // (LANES * STRIPE) * STRIPE + numbers % STRIPE
            starts, ends, new = add_to_ranges(starts, ends, placed)
            yield part.loc[new, schema.names]
        state.update((starts.tolist(), ends.tolist()))

    fresh = keyed.groupBy("_source", "_lane").applyInPandasWithState(
        unseen, schema, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout
    )
    return fresh.withColumns({name: F.timestamp_micros(name) for name in times})
