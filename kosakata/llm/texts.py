"""Run a function over the whole texts of a table, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosakata.functions.shipping import ship_package

SLICE_BYTES = 4 << 20

TextFunction = Callable[[list[bytes]], list[pa.Array]]


def slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes of text, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield start, stop
        start = stop


def map_texts(
    df: DataFrame, outputs: str, make: Callable[[], TextFunction], text: str = "text", keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns that a function computes from each row's text.

    ``make`` runs once per task and returns the function; that gets a list of UTF-8
    texts (a null text is empty) and returns one Arrow array per output column.
    What ``make`` refers to is sent with the tasks (Spark broadcasts it when large), so
    its size must not depend on the table's. ``keep`` names the input columns to carry, all by default. An input column with
    the name of an output is replaced by it. The function gets some ``slice_bytes`` of text at
    a time.
    """
    ship_package()
    added = T._parse_datatype_string(outputs)
    taken = {f.name.lower() for f in added.fields}
    kept = [f for f in df.schema.fields if (keep is None or f.name in keep) and f.name.lower() not in taken]
    names = [f.name for f in kept]
    own = text in names
    source = df.select(*[df[f"`{n}`"] for n in names], *([] if own else [df[f"`{text}`"].cast("binary")]))
    at = names.index(text) if own else len(names)
    labels = names + [f.name for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            for start, stop in slices(texts, slice_bytes):
                part = pc.fill_null(texts[start:stop], b"").to_pylist()
                columns = [batch.column(i)[start:stop] for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(columns + function(part), names=labels)

    return source.mapInArrow(run, T.StructType(kept + added.fields))


def fold(id_col: str, folds: int):
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
