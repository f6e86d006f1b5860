"""Whitening of vectors: their leading components, each with variance one.

Spark adds up exact sums and then the covariance of the centred vectors; only one
matrix of the vectors' width reaches the driver. Its eigenvalues are counted by
inertia, which cuts the spectrum into intervals with a few each. Per interval a
contour integral of shifted inverses filters a block of vectors down to the wanted
eigenspace, a Rayleigh-Ritz step takes the components out of it, and the counts show
that none is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
#: Eigenvalues that one interval holds at most, unless they lie too close to be told apart.
INTERVAL_VALUES = 8
#: Points of the half circle around an interval, and how often they filter a block.
NODES, STEPS = 8, 12
#: Share of the whole variance below which a direction counts as constant.
LEAST_SHARE = 1e-11
_PIVOT = (1 + 17 ** 0.5) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``: the negative pivots of its factors."""
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        own = size.diagonal().argmax()
        row, column = divmod(int(size.argmax()), len(rest))
        pivots = [own] if size[own, own] >= _PIVOT * size[row, column] else [row, column]
        block = rest[np.ix_(pivots, pivots)]
        if not block.any():
            return negative  # what is left is zero
        others = np.delete(np.arange(len(rest)), pivots)
        beside = rest[np.ix_(others, pivots)]
        negative += int(block[0, 0] < 0) if len(pivots) == 1 else 1  # such a pair has one of each sign
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(block, beside.T)
    return negative


def intervals(matrix: np.ndarray, least: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals above ``least`` with the number of eigenvalues in each, from the top down to the wanted number."""
    top = float(np.abs(matrix).sum(1).max()) * (1 + 1e-9)
    size = len(matrix)
    open_ends, found, total = [(least, top, count_below(matrix, least), size)], [], 0
    while open_ends and total < wanted:
        low, high, below_low, below_high = open_ends.pop()
        count = below_high - below_low
        if count > INTERVAL_VALUES and (cut := _gap(matrix, low, high)):
            open_ends += [(low, cut[0], below_low, cut[1]), (cut[0], high, cut[1], below_high)]
        elif count:
            found.append((low, high, count))
            total += count
    return found


def _gap(matrix: np.ndarray, low: float, high: float) -> tuple[float, int] | None:
    """A place near the middle with no eigenvalue close by, and how many lie below it."""
    margin = (high - low) * 1e-3
    if margin < 1e-13 * high:
        return None
    for part in (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9):
        place = low + part * (high - low)
        below = count_below(matrix, place - margin)
        if below == count_below(matrix, place + margin):
            return place, below
    return None


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size, scale = len(matrix), np.abs(matrix).max()
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (nodes + 1))  # the lower half of the circle mirrors the upper one
    shifts = (low + high) / 2 + (high - low) / 2 * turn
    inverses = np.linalg.inv(shifts[:, None, None] * np.eye(size) - matrix)
    project = np.einsum("k,kij->ij", weights * turn * (high - low) / 4, inverses).real
    width = min(size, 2 * count + 2)
    while True:
        block = np.random.default_rng(width).normal(size=(size, width))
        for _ in range(STEPS):
            values, block = _ritz(matrix, project @ block if width < size else block)
        inside = (values > low) & (values < high)
        found = block[:, inside]
        error = np.abs(matrix @ found - found * values[inside]).max(initial=0)
        if width == size or (inside.sum() == count and error <= 1e-12 * scale):
            return found
        width = min(size, 2 * width)


def _ritz(matrix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best eigenvalues and unit eigenvectors of a matrix within the span of a block."""
    basis, _ = np.linalg.qr(block)
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ turned


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns."""
    least = LEAST_SHARE * float(np.trace(matrix))
    parts = [eigenpairs_within(matrix, *interval) for interval in intervals(matrix, least, wanted)] if least > 0 else []
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = _ritz(matrix, np.concatenate(parts, 1))
    return values[::-1][:wanted], vectors[:, ::-1][:, :wanted]


def _added(vectors: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of a matrix of terms over all vectors; each task sends one matrix, and its rows are added up in parallel."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = terms(_matrix(batch.column("vector"), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["line", "sums"])

    kind = "long" if terms(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    parts = vectors.select("vector").mapInArrow(add, f"line int, sums array<{kind}>")
    lines = parts.select("line", F.posexplode("sums").alias("place", "value")).groupBy("line", "place").agg(
        F.sum("value").alias("value")).groupBy("line").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("sums"))
    return np.array([r.sums for r in lines.select("line", F.col("sums.value").alias("sums")).orderBy("line").collect()])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whiten_vectors(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project centred vectors on their leading components and give each projection variance one.

    rows: vec_id and vector, an array of long; other columns are ignored. Vectors that are
    null or hold nulls are left out; those of another length than others are whitened
    apart. Directions in which the vectors don't vary have no component, so equal vectors,
    a single one and an empty table give no rows. Repeated rows count and are returned each.

    Returns one row per vector and component, numbered from 1 by falling variance: vec_id,
    component, n (vectors), deviation (sum of squares of n times the vector less the sum of
    all; null beyond the range of long), whitened, explained (share of the whole variance)
    and identity_error (largest entry by which the covariance of all results misses the identity).
    """
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    whole = rows.where(F.forall("vector", lambda x: x.isNotNull())).select("vec_id", "vector")
    widths = {r.width: r["count"] for r in whole.groupBy(F.size("vector").alias("width")).count().collect() if r.width}
    parts = [_whiten(whole.where(F.size("vector") == width), width, n, components, schema)
             for width, n in sorted(widths.items())]
    out = rows.sparkSession.createDataFrame([], schema)
    for part in parts:
        out = part if len(parts) == 1 else out.unionByName(part)
    return out


def _whiten(vectors: DataFrame, width: int, n: int, components: int, schema: str) -> DataFrame:
    sums = _added(vectors, width, lambda x: x.sum(0, dtype=np.int64)[None, :])[0]
    middle = sums // n
    rest = (sums - middle * n) / n  # the mean is the whole number in the middle and this fraction

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest

    covariance = _added(vectors, width, lambda x: centred(x).T @ centred(x)) / n
    values, axes = leading_components(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    spread = _added(vectors, width, lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled)) / n
    error = float(np.abs(spread - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"), width)
            rows, count = len(x), len(values)
            each = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, n)), _squares(x, sums, n).take(each), pa.array((centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def _squares(x: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """Exact sum of squares of ``n * x - sums`` per row, null where it doesn't fit a long."""
    if float(np.abs(x - sums / n).max() * n) ** 2 * x.shape[1] < 2 ** 62:
        return pa.array(((n * x - sums) ** 2).sum(1))
    exact = [sum((n * a - s) ** 2 for a, s in zip(row, sums.tolist(), strict=True)) for row in x.tolist()]
    return pa.array([total if total < 2 ** 63 else None for total in exact], pa.int64())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten the embeddings table, whose entries become whole 64ths; vectors with non-finite entries are left out.

    Entries from 2**40 up don't fit the exact sums and count as non-finite.
    """
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < 2 ** 40, F.lit(False)))
    return whiten_vectors(vectors.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector")))
