"""Whitening of vectors from an exact covariance.

Every entry becomes a whole number of fine steps.  A task shifts each
dimension of a block of rows to start at zero and packs its bits, plane by
plane, across rows into 64-bit words.  The population count of two planes'
AND, weighted by the planes' places, gives the sum of products of two
dimensions without any rounding.  Spark adds the tasks' sums; the covariance
is centred in whole numbers before its eigenvectors are taken, so neither the
number of rows nor a large common offset costs precision.

Vectors that are null, empty, or that hold null, non-finite or huge values
(``LARGEST`` steps and more) are left out, as are vectors whose length is not
the table's most frequent one (the longest of equally frequent ones).
Repeated rows count as often as they occur.  Directions in which the vectors
do not vary have no component, so equal vectors or an empty table give no
components, and no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.llm.tables import stored

#: Steps per unit: how finely an entry is resolved.
STEPS = 1024
#: Entries of so many steps and more count as non-finite.
LARGEST = 2.0**40
#: Rows whose planes are packed together.
BLOCK_ROWS = 1 << 15


def steps(column: pa.Array, width: int | None = None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The usable vectors of ``column``, one array of whole steps per length, and their rows.

    With ``width``, only vectors of that length are usable.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = np.floor(flat * STEPS)
    good = np.abs(values) < LARGEST  # false for NaN, which nulls become too
    starts = np.cumsum(lengths) - lengths
    found, rows = [], []
    for size in np.unique(lengths[lengths > 0]) if width is None else [width]:
        at = np.flatnonzero((lengths == size) & (lengths > 0))
        places = starts[at][:, None] + np.arange(size)
        whole = good[places].all(axis=1)
        found.append(values[places[whole]].astype(np.int64))
        rows.append(at[whole])
    return found, rows


class Scatter:
    """Exact sums, and sums of products, of the dimensions of vectors of one length."""

    def __init__(self, width: int) -> None:
        self.n, self.sums, self.products = 0, np.zeros(width, object), np.zeros((width, width), object)

    def add(self, x: np.ndarray) -> None:
        """Add the rows of ``x``, whole numbers, by their bit planes."""
        rows, width = x.shape
        shift = x.min(axis=0)
        shifted = (x - shift).T
        planes = int(shifted.max()).bit_length()
        padded = np.zeros((width, -(-rows // 64) * 64), np.uint8)
        packed = []
        for place in range(planes):
            padded[:, :rows] = (shifted >> place) & 1
            packed.append(np.packbits(padded, axis=1).view(np.uint64))
        weighted = np.zeros((2 * planes, width, width), np.int64)
        for a, left in enumerate(packed):
            for b, right in enumerate(packed[a:], a):
                counts = np.stack([np.bitwise_count(word & right).sum(axis=1, dtype=np.int64) for word in left])
                weighted[a + b] += counts if a == b else counts + counts.T
        sums, low = shifted.sum(axis=1).astype(object), shift.astype(object)
        products = sum((layer.astype(object) << place for place, layer in enumerate(weighted)), np.zeros_like(self.products))
        # Undo the shift: the sum of (s + l)(t + m) from the sums of s, t and s * t.
        self.products += products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
        self.sums += sums + rows * low
        self.n += rows


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums: for each length, a row (width, i, j, value) per pair of dimensions; j = -1 for plain sums, i = -1 for the count."""
    scatters: dict[int, Scatter] = {}
    waiting: dict[int, list[np.ndarray]] = defaultdict(list)

    def drain(least: int) -> None:
        for width, parts in waiting.items():
            if parts and sum(map(len, parts)) >= least:
                scatters.setdefault(width, Scatter(width)).add(np.concatenate(parts))
                parts.clear()

    for batch in batches:
        for x in steps(batch.column(0))[0]:
            for start in range(0, len(x), BLOCK_ROWS):
                waiting[x.shape[1]].append(x[start : start + BLOCK_ROWS])
                drain(BLOCK_ROWS)
    drain(1)
    for width, s in scatters.items():
        i, j = np.triu_indices(width)
        values = [str(v) for v in (s.n, *s.sums, *s.products[i, j])]
        first, second = np.r_[-1, np.arange(width), i], np.r_[-1, np.full(width, -1), j]
        yield pa.record_batch([np.full(len(values), width), first, second, values], ["width", "i", "j", "value"])


@dataclass
class Whitening:
    """What a table's vectors have in common: their number, sums and components, widest first."""

    n: int
    sums: list[int]
    trace: float
    eigenvalues: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return [float(e) / self.trace for e in self.eigenvalues]


def components(n: int, sums: list[int], products: np.ndarray) -> Whitening:
    """Components from exact sums; of ``products``, the upper triangle counts."""
    width = len(sums)
    scatter = [[n * products[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    covariance = np.array([[value / (n * n) for value in row] for row in scatter])
    values, vectors = np.linalg.eigh(covariance)
    trace = sum(scatter[i][i] for i in range(width)) / (n * n)
    varied = [k for k in range(width - 1, -1, -1) if values[k] > trace * width * np.finfo(float).eps]
    return Whitening(n, sums, trace, values[varied], vectors[:, varied])


def fit(df: DataFrame, vector: str = "embedding") -> Whitening:
    """Learn the whitening of all usable vectors; it has no components where there are none."""
    partial = df.select(F.col(vector).cast("array<double>")).mapInArrow(_sums, "width bigint, i bigint, j bigint, value string")
    totals = stored(partial.groupBy("width", "i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")), "scatter")
    most = totals.where("i = -1").orderBy(F.desc("value"), F.desc("width")).first()
    if not most:
        return Whitening(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    sums, products = [0] * most.width, np.zeros((most.width, most.width), object)
    for i, j, value in totals.where(f"width = {most.width} and i >= 0").select("i", "j", "value").collect():
        if j < 0:
            sums[i] = int(value)
        else:
            products[i, j] = int(value)
    return components(int(most.value), sums, products)


def transform(df: DataFrame, model: Whitening, vector: str = "embedding", kept: int = 8, out: str = "whitened", deviation: str = "deviation") -> DataFrame:
    """The rows with a usable vector, with its first ``kept`` whitened components and its deviation.

    The deviation is the sum over dimensions of (n * x - S) squared, with x in
    steps, n vectors and their sum S: an exact whole number, or null where it
    does not fit a long.  An existing column ``out`` or ``deviation`` is replaced.
    """
    rest = [c for c in df.columns if c not in (out, deviation)]
    held = "__vector"
    source = df.select(*rest, F.col(vector).cast("array<double>").alias(held))
    n, width = model.n, len(model.sums)
    whole = np.array([s // n for s in model.sums], np.int64)
    part = np.array([s % n for s in model.sums], np.int64)
    scaled = model.axes[:, :kept] / np.sqrt(model.eigenvalues[:kept])

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x,), (rows,) = steps(batch.column(held), width)
            centred = x - whole
            values = (centred - part / n) @ scaled
            # Whole numbers wrap around, so the sum is exact wherever its size, known well enough in doubles, fits.
            with np.errstate(over="ignore"):
                exact = ((n * centred - part) ** 2).sum(axis=1)
            size = ((n * centred.astype(float) - part) ** 2).sum(axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
            columns = batch.take(pa.array(rows)).select(rest).columns
            yield pa.record_batch([*columns, lists, pa.array(exact, mask=size > 2.0**63 * (1 - 1e-9))], [*rest, out, deviation])

    schema = T.StructType([*df.select(rest).schema, T.StructField(out, T.ArrayType(T.DoubleType())), T.StructField(deviation, T.LongType())])
    return source.mapInArrow(whiten, schema)


def identity_error(df: DataFrame, width: int, whitened: str = "whitened") -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    if not pairs:
        return 0.0
    measured = df.agg(*[F.covar_pop(F.col(whitened)[i], F.col(whitened)[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, measured))
