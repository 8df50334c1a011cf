"""Embedding whitening: vectors as uncorrelated components of equal spread.

Vectors are put on a grid of whole numbers first, so counts, sums and the covariance are exact
and do not depend on how Spark deals out the rows. The covariance is taken over different
vectors only: a vector that a third of all rows repeat counts once. Its leading eigenvectors
come from :mod:`tidymart.llm.eigen`; the driver only sees one matrix of dimensions x dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.eigen import leading_eigenpairs
from tidymart.staging import stored

GRID = 256
COMPONENTS = 4
ROWS = 4096
_WIDTHS = (np.int8, np.int16, np.int32, np.int64)


def _grid_vectors(column: pa.Array, grid: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row positions, whole-number vectors) of the usable rows, for each length of vector."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            values = np.floor(flat.astype(np.float64).reshape(-1, length) * grid)
        good = (np.abs(values) < 2.0 ** 63).all(1)  # false for NaN, which also stands for NULL
        yield rows[good], values[good].astype(np.int64)


def _packed(vectors: np.ndarray) -> list[bytes]:
    """Each vector in the narrowest whole numbers that hold it, after their width."""
    low, high = vectors.min(1), vectors.max(1)
    width = sum(((low < np.iinfo(k).min) | (high > np.iinfo(k).max)).astype(int) for k in _WIDTHS)
    found = [b""] * len(vectors)
    for i, kind in enumerate(_WIDTHS):
        for row in np.flatnonzero(width == i):
            found[row] = bytes([i]) + vectors[row].astype(kind).tobytes()
    return found


def _unpacked(column: pa.Array) -> Iterator[np.ndarray]:
    """Packed vectors as matrices of up to ``ROWS`` rows, one for each length and width."""
    values = column.to_pylist()
    shapes: dict[tuple[int, int], list[bytes]] = {}
    for value in values:
        shapes.setdefault((value[0], len(value)), []).append(value[1:])
    for (width, _), rows in shapes.items():
        for i in range(0, len(rows), ROWS):
            part = rows[i:i + ROWS]
            yield np.frombuffer(b"".join(part), _WIDTHS[width]).reshape(len(part), -1).astype(np.int64)


def _exact(values: np.ndarray, bits: int) -> np.ndarray:
    """``values``, as Python's unbounded integers if some need more than ``bits`` bits."""
    return values if values.size == 0 or np.abs(values.astype(float)).max() < 2.0 ** bits else values.astype(object)


def _added(fit: DataFrame, entries: Callable[[np.ndarray], np.ndarray | None]) -> dict[int, dict[int, int]]:
    """Sums over the fit list of what ``entries`` gives for each matrix, by vector length and entry."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for vectors in _unpacked(batch.column("vector")):
                found = entries(vectors)
                if found is not None:
                    length = vectors.shape[1]
                    sums[length] = sums.get(length, 0) + found.astype(object)
        for length, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(total)), pa.array(range(len(total))), pa.array(map(str, total))],
                ["length", "entry", "total"])

    found: dict[int, dict[int, int]] = {}
    for length, entry, total in (fit.mapInArrow(add, "length long, entry long, total string")
                                 .groupBy("length", "entry")
                                 .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()):
        found.setdefault(length, {})[entry] = int(total)
    return found


@dataclass
class Whitening:
    """What turns a vector into its whitened components."""

    count: int  # vectors in the fit list
    sums: list[int]  # of the fit list, one for each dimension
    axes: np.ndarray  # one column for each component: unit vector / square root of its eigenvalue
    explained: np.ndarray
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded to whole numbers."""
        return np.array([round_half(s, self.count) for s in self.sums], np.int64)

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened components of whole-number vectors, and sum((count * x - sums)^2) of each.

        That sum is None where it does not fit 64 bits.
        """
        near = vectors - self.centre
        rest = np.array([s - self.count * int(c) for s, c in zip(self.sums, self.centre)], object)
        components = (near - (rest / self.count).astype(float)) @ self.axes
        most = self.count * (np.abs(near.astype(float)).max(initial=0) + 1)
        apart = near if most ** 2 * len(self.sums) < 2.0 ** 62 else near.astype(object)
        apart = apart * self.count - (rest.astype(np.int64) if apart is near else rest)
        deviation = (apart * apart).sum(1).tolist()
        return components, [d if d < 1 << 63 else None for d in deviation]


def round_half(total: int, count: int) -> int:
    """total / count to the nearest whole number, in exact arithmetic."""
    return (2 * total + count) // (2 * count)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, grid: int = GRID) -> Whitening | None:
    """Fit on the different vectors of column ``embedding``; None if there is no usable vector."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in _grid_vectors(batch.column("embedding"), grid):
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(_packed(found), pa.binary())], ["vector"])

    fit = stored(vectors.select("embedding").mapInArrow(pack, "vector binary").distinct(), "whitening-vectors")

    def count_and_sum(part: np.ndarray) -> np.ndarray:
        return np.append(len(part), _exact(part, 50).sum(0))

    totals = _added(fit, count_and_sum)
    if not totals:
        return None
    size = max(totals, key=lambda length: (totals[length][0], length))
    count = totals[size][0]
    sums = [totals[size][i + 1] for i in range(size)]
    centre = np.array([round_half(s, count) for s in sums], np.int64)
    upper = np.triu_indices(size)

    def products(part: np.ndarray) -> np.ndarray | None:
        if part.shape[1] != size:
            return None
        near = _exact(part - centre, 20)  # sums of 2**12 products below 2**40 are exact in double precision
        near = near.astype(float) if near.dtype != object else near
        return np.array([int(v) for v in (near.T @ near)[upper]], object)

    found = _added(fit, products)[size]
    # Around the rounded mean; the rest of the mean is taken out exactly.
    rest = [s - count * int(c) for s, c in zip(sums, centre)]
    covariance = np.zeros((size, size))
    for entry, (i, j) in enumerate(zip(*upper)):
        covariance[i, j] = covariance[j, i] = (count * found[entry] - rest[i] * rest[j]) / count ** 2
    values, axes = leading_eigenpairs(covariance, components)
    axes = axes / np.sqrt(values)
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0)
    return Whitening(count, sums, axes, values / max(np.trace(covariance), 1e-300), float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """One row for each usable row of ``vectors`` (vec_id, embedding) and component.

    ``component`` counts from 1 by falling eigenvalue, ``n`` is the size of the fit list,
    ``deviation`` the squared distance from the mean times n * n (NULL beyond 64 bits),
    ``whitened`` the value, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened fit list is from the identity.

    Left out are rows whose vector is NULL, empty, holds NULL, NaN, infinite or (on the grid)
    more than 64-bit entries, or has another length than most. Directions without variance have
    no component, so one single vector gives no rows, like an empty table. Repeated rows give
    theirs each time; a missing vec_id stays missing; other columns are ignored.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(vectors, components, grid)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    names = [part.split()[0] for part in schema.split(", ")]
    found = len(model.explained)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in _grid_vectors(batch.column("embedding"), grid):
                if not len(rows) or values.shape[1] != len(model.sums) or not found:
                    continue
                whitened, deviation = model.apply(values)
                each = np.repeat(np.arange(len(rows)), found)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows[each])),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), model.count)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                    pa.array(whitened.ravel()), pa.array(np.tile(model.explained, len(rows))),
                    pa.array(np.full(len(each), model.identity_error))], names)

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(apply, schema)
