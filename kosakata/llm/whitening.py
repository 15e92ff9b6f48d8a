"""Whitening of embeddings from exact, bit-sliced cross-products.

Entries become whole numbers. The bits of each dimension, less its smallest value, are
packed across rows into 64-bit words, one word row for each bit. The cross-product of two
dimensions is then the sum of the one-bits that two such rows share, weighted by their
powers of two: exact, whatever the order of the rows. Tasks send these sums alone; Spark
adds them up, and the covariance is centred in whole numbers before its eigenvectors are
taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosakata.functions.shipping import ship_package
from kosakata.sources.store import materialize

STEPS = 1024  # whole numbers in a unit of an entry
OFFSET = 100_000  # keeps them positive
COMPONENTS = 8
#: Larger entries are taken as damage, like those that are not finite.
LARGEST = 2.0**32
PLANE_BYTES = 1 << 25
SUM_TYPE = "decimal(38,0)"


@dataclass
class Whitening:
    """What ``whiten`` needs: row count, sums, and the components by falling variance."""

    size: int
    rows: int
    sums: list[int]
    components: np.ndarray  # one unit vector a row
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _codes(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole numbers of the usable vectors of each length, or of length ``size``."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.fill_null(column.flatten(), np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]) if size is None else [size]:
        rows = np.flatnonzero(lengths == length)
        values = flat[starts[rows][:, None] + np.arange(length)]
        usable = (np.abs(values) <= LARGEST).all(axis=1)
        yield rows[usable], np.floor(STEPS * values[usable]).astype(np.int64) + OFFSET


def _cross_products(codes: np.ndarray) -> np.ndarray:
    """Exact ``[codes, 1].T @ [codes, 1]`` as Python integers, by counting shared bits."""
    rows, size = codes.shape
    low = codes.min(axis=0)
    shifted = (codes - low).T
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = np.zeros((size, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> bit & 1).astype(np.uint8), axis=1)
        planes[:, bit, : packed.shape[1]] = packed
    words = planes.reshape(size * bits, -1).view(np.uint64)
    # Counts of one weight add up in int64 first; the weights may need more than 64 bits.
    by_weight = np.zeros((2 * bits - 1, size, size), np.int64)
    for at, word in enumerate(words):
        first, bit = divmod(at, bits)
        shared = np.bitwise_count(words[first * bits :] & word).sum(axis=1, dtype=np.int64)
        by_weight[bit : bit + bits, first, first:] += shared.reshape(-1, bits).T
    weights = [1 << w for w in range(2 * bits - 1)]
    if 2 * bits + rows.bit_length() < 63:
        upper = np.tensordot(np.array(weights), by_weight, 1).astype(object)
    else:
        upper = sum(w * part.astype(object) for w, part in zip(weights, by_weight))
    products = np.triu(upper) + np.triu(upper, 1).T
    ones = np.bitwise_count(words).sum(axis=1, dtype=np.int64).reshape(size, bits)
    sums = (ones.astype(object) * np.array(weights[:bits], object)).sum(axis=1)
    low = low.astype(object)
    out = np.empty((size + 1, size + 1), object)
    out[:size, :size] = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    out[size, :size] = out[:size, size] = sums + rows * low
    out[size, size] = rows
    return out


def _task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, codes in _codes(batch.column(0)):
            size = codes.shape[1]
            step = max(64, PLANE_BYTES // (16 * size))
            for start in range(0, len(codes), step):
                part = _cross_products(codes[start : start + step])
                totals[size] = totals[size] + part if size in totals else part
    for size, total in totals.items():
        for i in range(size + 1):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([size] * (i + 1), pa.int32()),
                    pa.array([i] * (i + 1), pa.int32()),
                    pa.array(range(i + 1), pa.int32()),
                    pa.array([Decimal(v) for v in total[i, : i + 1]], pa.decimal128(38, 0)),
                ],
                names=["size", "i", "j", "total"],
            )


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit the whitening of all usable vectors; None when there are none.

    Vectors that are null, empty, or hold null, non-finite or enormous entries are left
    out. Of vectors of different lengths the most frequent length counts. Components
    without variance are left out too. What reaches the driver is one number for each
    pair of dimensions.
    """
    ship_package()
    sums = vectors.select(column).mapInArrow(_task_sums, f"size int, i int, j int, total {SUM_TYPE}")
    sums = materialize(sums.groupBy("size", "i", "j").agg(F.sum("total").cast(SUM_TYPE).alias("total")))
    counted = sums.where((F.col("i") == F.col("size")) & (F.col("j") == F.col("size")))
    top = counted.orderBy(F.desc("total"), F.desc("size")).first()
    if top is None:
        return None
    size, rows = top["size"], int(top["total"])
    product = np.zeros((size + 1, size + 1), object)
    for _, i, j, total in sums.where(F.col("size") == size).collect():
        product[i, j] = product[j, i] = int(total)
    total = product[size, :size]
    centred = rows * product[:size, :size] - np.outer(total, total)
    covariance = (centred / rows**2).astype(float)
    variances, found = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > np.trace(covariance) * size * np.finfo(float).eps]
    chosen, kept = found[:, order].T, variances[order]
    scaled = chosen / np.sqrt(kept)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(kept))).max(initial=0.0)
    return Whitening(size, rows, total.tolist(), chosen, kept, kept / max(np.trace(covariance), 1e-300), float(error))


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """The usable vectors with ``deviation`` and their ``whitened`` components.

    ``deviation`` is the sum over dimensions of ``(rows * code - sum) ** 2``, exact.
    ``keep`` names the input columns to carry, all by default; those named like an output
    are replaced. Without a model there are no usable vectors and no rows.
    """
    ship_package()
    added = T._parse_datatype_string(f"deviation {SUM_TYPE}, whitened array<double>")
    taken = {f.name.lower() for f in added.fields}
    kept = [f for f in vectors.schema.fields if (keep is None or f.name in keep) and f.name.lower() not in taken]
    names = [f.name for f in kept]
    schema = T.StructType(kept + added.fields)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = (model.components / np.sqrt(model.variances)[:, None]).T
        for batch in batches:
            [(rows, codes)] = _codes(batch.column(len(names)), model.size)
            reach = max(abs(int(codes.max(initial=0))), abs(int(codes.min(initial=0))), OFFSET) * 2 * model.rows
            exact = np.int64 if model.size * reach**2 < 2**63 else object
            centred = codes.astype(exact) * model.rows - np.array(model.sums, exact)
            deviation = [Decimal(int(v)) for v in (centred * centred).sum(axis=1)]
            values = (centred / model.rows).astype(float) @ scaled
            ends = np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1]
            columns = [batch.column(i).take(pa.array(rows)) for i in range(len(names))]
            columns += [pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    source = vectors.select(*[vectors[f"`{n}`"] for n in names], vectors[f"`{column}`"].alias("_vector"))
    return source.mapInArrow(run, schema)
