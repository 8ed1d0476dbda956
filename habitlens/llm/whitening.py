"""Whitening embedding vectors: independent directions of unit variance, strongest first.

Each task sums up its vectors as a count, exact sums and the scatter around their own mean;
two such summaries merge into one without losing precision. The scatter matrix is as large
as one vector squared, whatever the table holds. Its pivoted Cholesky factor is triangular,
and rotating pairs of the factor's columns until all are at right angles (one-sided Jacobi)
gives the principal directions with high relative accuracy, without squaring anything again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_FAN_IN = 32
_LARGEST = float(1 << 31)


@dataclass
class Moments:
    """How many vectors there are, their exact sums and their scatter around their mean."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        if not self.n or not other.n:
            return self if self.n else other
        apart = other.sums / other.n - self.sums / self.n
        between = np.outer(apart, apart) * (self.n * (other.n / (self.n + other.n)))
        return Moments(self.n + other.n, self.sums + other.sums, self.scatter + other.scatter + between)


@dataclass
class Whitening:
    """Unit components as columns with the variance along each, and the mean as exact sums over ``n``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred vectors in coordinates of unit variance."""
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(factor, order)`` with ``a[order][:, order] = factor @ factor.T``, the largest pivot first.

    ``a`` is symmetric without negative eigenvalues. The factor has a column per pivot that
    is more than rounding noise, and is lower triangular.
    """
    a, order = a.copy(), np.arange(len(a))
    factor = np.zeros_like(a)
    noise = len(a) * np.finfo(float).eps * a.diagonal().max(initial=0)
    for j in range(len(a)):
        top = j + int(a.diagonal()[j:].argmax())
        if a[top, top] <= noise:
            return factor[:, :j], order
        for rows in (a, a.T, factor, order):
            rows[[j, top]] = rows[[top, j]]
        factor[j:, j] = a[j:, j] / np.sqrt(a[j, j])
        a[j:, j:] -= np.outer(factor[j:, j], factor[j:, j])
    return factor, order


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. Each step turns disjoint pairs at once."""
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros((1, columns.shape[1]))])
    half, seats = len(columns) // 2, np.arange(len(columns))
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(columns) - 1):
            left, right = seats[:half], seats[half:][::-1]
            a, b = columns[left], columns[right]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            size = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-15 * size
            worst = max(worst, float((np.abs(ab[turn]) / size[turn]).max(initial=0)))
            tilt = (bb - aa) / np.where(turn, 2 * ab, 1)
            t = np.where(turn, np.where(tilt < 0, -1, 1) / (np.abs(tilt) + np.hypot(1, tilt)), 0)[:, None]
            c = 1 / np.hypot(1, t)
            columns[left], columns[right] = c * (a - t * b), c * (b + t * a)
            seats[1:] = np.roll(seats[1:], 1)
        if worst < 1e-14:
            break
    return columns[:factor.shape[1]].T


def principal_components(moments: Moments, most: int) -> Whitening:
    """At most ``most`` components with a variance above 0, strongest first."""
    factor, order = pivoted_cholesky(moments.scatter)
    turned = orthogonal_columns(factor)
    power = (turned**2).sum(0)
    best = np.argsort(-power, kind="stable")[:most]
    components = np.zeros((len(order), len(best)))
    components[order] = turned[:, best] / np.sqrt(power[best])
    return Whitening(moments.n, moments.sums, power[best] / max(1, moments.n), components, power[best] / np.trace(moments.scatter) if len(best) else power)


def _grid(vectors: pa.Array, dims: int, scale: float, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``dims`` finite entries, and those on the whole-number grid."""
    usable = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dims)
    values = vectors.take(pa.array(usable)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(1)
    return usable[finite], np.floor(scale * values[finite]).clip(-_LARGEST, _LARGEST).astype(np.int64) + shift


def _moments(x: np.ndarray) -> Moments:
    sums = x.sum(0)
    centred = x - sums / max(1, len(x))
    return Moments(len(x), sums, centred.T @ centred)


def _sum_up(rows: DataFrame, moments_of: Callable[[pa.RecordBatch], Moments], sums: np.ndarray) -> Moments:
    """Add up the moments of all batches, in tasks and then in ever fewer tasks. ``sums`` holds zeros."""
    zero = Moments(0, sums, np.zeros((len(sums), len(sums))))

    def add(found: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
        total = sum(found, zero)
        yield pa.RecordBatch.from_pydict({"n": pa.array([total.n], pa.int64()), "sums": pa.array([total.sums.tobytes()], pa.binary()),
                                          "scatter": pa.array([total.scatter.tobytes()], pa.binary())})

    def stored(n: int, sums: bytes, scatter: bytes) -> Moments:
        return Moments(n, np.frombuffer(sums, zero.sums.dtype), np.frombuffer(scatter).reshape(zero.scatter.shape))

    schema, parts = "n long, sums binary, scatter binary", rows.rdd.getNumPartitions()
    found = rows.mapInArrow(lambda batches: add(moments_of(b) for b in batches), schema)
    while parts > _FAN_IN:
        parts = -(-parts // _FAN_IN)
        found = found.repartition(parts).mapInArrow(lambda batches: add(stored(*r.values()) for b in batches for r in b.to_pylist()), schema)
    return sum((stored(*row) for row in found.collect()), zero)


def whiten(vectors: DataFrame, vector: str = "embedding", most: int = 8, scale: float = 1024, shift: int = 100_000) -> DataFrame:
    """Project each row's ``vector`` on the ``most`` strongest components, scaled to unit variance.

    Entries are taken as whole numbers, ``floor(scale * entry) + shift``, so that sums are
    exact in any order; they are cut at 2**31 on both sides. Rows whose vector is NULL, has a
    NULL or infinite entry or NaN, or another length than most have, are left out. Repeated
    rows count each. Components without variance don't exist: a table whose vectors are all
    equal, like an empty one, gives no rows.

    Returns, for each row and component, the row's other columns and component (from 1),
    n (vectors used), deviation (the squared distance from the mean times ``n`` squared, exact;
    NULL where a long can't hold it), whitened, explained (the component's share of the
    variance) and identity_error: how far the covariance of the whitened table is from the
    identity at most. Columns of those names are replaced.
    """
    added = {"component": pa.int32(), "n": pa.int64(), "deviation": pa.int64(), "whitened": pa.float64(), "explained": pa.float64(), "identity_error": pa.float64()}
    kept = [c for c in vectors.columns if c.lower() not in {*added, vector.lower()}]
    rows = vectors.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{vector}`").cast("array<double>").alias(vector))
    only = rows.select(F.col(f"`{vector}`"))
    common = only.where(F.size(vector) > 0).groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common.dims if common else 1
    model = principal_components(_sum_up(only, lambda b: _moments(_grid(b.column(0), dims, scale, shift)[1]), np.zeros(dims, np.int64)), most)
    k = len(model.variances)

    def whitened_moments(batch: pa.RecordBatch) -> Moments:
        y = model.apply(_grid(batch.column(0), dims, scale, shift)[1])
        mean = y.sum(0) / max(1, len(y))
        return Moments(len(y), y.sum(0), (y - mean).T @ (y - mean))

    error = 0.0
    if k:
        spread = _sum_up(only, whitened_moments, np.zeros(k))
        error = float(np.abs(spread.scatter / spread.n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = _grid(batch.column(len(kept)), dims, scale, shift)
            apart = model.n * x - model.sums
            fits = (apart.astype(float)**2).sum(1) < 2.0**63 * 0.999
            each = lambda a: np.repeat(a, k)
            values = [np.tile(np.arange(1, k + 1), len(x)), np.full(len(x) * k, model.n), pa.array(each((apart**2).sum(1)), mask=~each(fits)),
                      model.apply(x).ravel(), np.tile(model.explained, len(x)), np.full(len(x) * k, error)]
            same = batch.select(kept).take(pa.array(each(usable)))
            yield pa.RecordBatch.from_arrays([*same.columns, *(pa.array(v).cast(t) for v, t in zip(values, added.values()))], [*kept, *added])

    schema = rows.drop(vector).schema
    for name, kind in added.items():
        schema = schema.add(name, from_arrow_type(kind))
    return rows.mapInArrow(project, schema)
