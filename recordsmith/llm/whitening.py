"""Whitening of embeddings: uncorrelated components with unit variance, strongest first.

The covariance's eigenvectors are found incrementally.  Each task starts with no
vector and adds one at a time: a centred rank-one update of the eigenvalues and
eigenvectors it has so far, by the roots of the secular equation; directions that
an update leaves alone are set aside (deflation).  The tasks' spectra are merged in
groups, again by rank-one updates.  One more pass over all vectors measures the
covariance within the merged eigenvectors (Rayleigh-Ritz), which removes the
rounding errors that the many updates gathered.

A task holds one matrix of dimensions x dimensions; an update costs time
proportional to the cube of the dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from recordsmith.session import materialize

_EPS = np.finfo(float).eps
# So many spectra are merged by one task.
_FAN_IN = 16


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``roots[j] - poles[i]`` at (i, j), for the roots of 1 + sum(weights / (poles - x)).

    ``poles`` rise and ``weights`` are positive, so one root follows each pole.
    Roots are sought as distances from the nearer pole, which keeps them exact
    where they nearly touch it.
    """
    count = len(poles)
    total = weights.sum()
    right = np.append(poles[1:], poles[-1] + total)
    gaps = right - poles
    middle = poles + gaps / 2
    at_middle = 1 + weights @ (1 / (poles[:, None] - middle))
    from_right = at_middle < 0
    from_right[-1] = False
    origin = np.where(from_right, right, poles)
    shifted = poles[:, None] - origin
    low = np.where(from_right, -gaps / 2, np.where(at_middle < 0, gaps / 2, 0))
    high = np.where(from_right, 0, np.where(at_middle < 0, gaps, gaps / 2))
    x = (low + high) / 2
    before = np.triu(np.broadcast_to(weights[:, None], (count, count)))
    left_pole, right_pole = poles - origin, right - origin
    for _ in range(40):
        inverse = 1 / (shifted - x)
        value = 1 + weights @ inverse
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        inverse *= inverse
        slope = weights @ inverse
        slope_left = np.einsum("ij,ij->j", before, inverse)
        # Fit c + s / (left pole - x) + S / (right pole - x) to value and slopes; its root is the next guess.
        a, b = left_pole - x, right_pole - x
        c = value - a * slope_left - b * (slope - slope_left)
        p = (a + b) * value - a * b * slope
        q = a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        step[-1] = a[-1] + slope_left[-1] * a[-1] ** 2 / (value[-1] - slope_left[-1] * a[-1])
        new = x + step
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        # Steps shrink quadratically: after one of this size the root is exact.
        done = np.abs(new - x) <= 1e-8 * np.abs(new)
        x = new
        if done.all():
            break
    return x - shifted


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``change`` times its transpose."""
    z = change @ vectors
    size = np.sqrt(z @ z)
    if not size:
        return values, vectors
    tolerance = 8 * _EPS * max(values[-1], size * size)
    active = np.flatnonzero(np.abs(z) * size > tolerance)
    if not len(active):
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    apart = np.diff(values[active]) > tolerance
    if not apart.all():
        groups = np.split(active, np.flatnonzero(apart) + 1)
        # Within equal eigenvalues any basis will do: turn it so that one vector takes the whole change.
        for group in groups:
            if len(group) > 1:
                part = z[group]
                mirror = part.copy()
                mirror[-1] += np.copysign(np.sqrt(part @ part), part[-1])
                mirror /= np.sqrt(mirror @ mirror)
                vectors[:, group] -= 2 * np.outer(vectors[:, group] @ mirror, mirror)
                z[group] = 0
                z[group[-1]] = -np.copysign(np.sqrt(part @ part), part[-1])
        active = np.array([group[-1] for group in groups])
    poles, part = values[active], z[active]
    with np.errstate(all="ignore"):
        ahead = _secular_roots(poles, part * part)
    # The change that has exactly these roots, so that the new vectors are orthogonal.
    count = len(active)
    other = np.where(np.tri(count, count - 1, -1, dtype=bool), poles[:-1], poles[1:]) - poles[:, None]
    exact = np.sqrt(np.abs(ahead[:, -1] * np.prod(ahead[:, :-1] / other, axis=1)))
    turned = np.copysign(exact, part)[:, None] / ahead
    turned /= np.sqrt((turned * turned).sum(0))
    values[active] = poles + np.diagonal(ahead)
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, sums, and eigenvalues and eigenvectors of the scatter matrix of the vectors seen so far."""

    def __init__(self, size: int):
        self.count, self.sums = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def _update(self, change: np.ndarray) -> None:
        self.values, self.vectors = rank_one_update(self.values, self.vectors, change)

    def add(self, vector: np.ndarray) -> None:
        if self.count:
            self._update((vector - self.sums / self.count) * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> None:
        if self.count and other.count:
            apart = other.sums / other.count - self.sums / self.count
            self._update(apart * np.sqrt(self.count * other.count / (self.count + other.count)))
        for value, vector in zip(other.values, other.vectors.T):
            self._update(vector * np.sqrt(max(value, 0)))
        self.count += other.count
        self.sums = self.sums + other.sums

    def row(self, part: int) -> dict:
        return {"part": part, "count": self.count, "sums": self.sums, "values": self.values, "vectors": self.vectors.ravel()}

    @classmethod
    def of(cls, row: dict) -> Spectrum:
        spectrum = cls(len(row["sums"]))
        spectrum.count, spectrum.sums, spectrum.values = row["count"], np.array(row["sums"]), np.array(row["values"])
        spectrum.vectors = np.array(row["vectors"]).reshape(len(spectrum.sums), -1)
        return spectrum


_SPECTRUM = pa.schema([("part", pa.int64()), ("count", pa.int64())]
                      + [(name, pa.list_(pa.float64())) for name in ("sums", "values", "vectors")])
_SPECTRUM_SQL = "part long, count long, sums array<double>, values array<double>, vectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """``components`` are unit eigenvectors (columns) of the covariance, by falling ``variances``.

    Directions without spread have no component.  ``sums`` are exact for whole
    numbers while they stay below 2 ** 53.
    """
    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    def whiten(self, vector: Column, most: int | None = None) -> Column:
        """The first ``most`` whitened components of a usable vector, as an array."""
        mean, turn = self.sums / max(self.count, 1), (self.components / np.sqrt(self.variances))[:, :most]

        @F.arrow_udf("array<double>")
        def project(batch: pa.Array) -> pa.Array:
            rows = (_matrix(batch, len(mean)) - mean) @ turn
            return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

        return project(vector.cast("array<double>"))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` has only finite numbers and the most common length (the greater of equals)."""
    number = F.col(vector).cast("array<double>")
    finite = F.size(vector) > 0
    finite &= F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col(vector).isNotNull()).where(finite)
    length = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(vector) == (length["size"] if length else 0))


def scatter(rows: DataFrame, vector: str, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The sum over all rows of y times its transpose, for y = (vector - mean) in ``basis``."""
    size = basis.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            turned = (_matrix(batch.column(0), len(mean)) - mean) @ basis
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    entries = (rows.select(F.col(vector).cast("array<double>")).mapInArrow(partial, "place long, value double")
               .groupBy("place").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(size * size)
    for place, value in entries:
        total[place] = value
    return total.reshape(size, size)


def fit(rows: DataFrame, vector: str) -> Whitening:
    """The whitening of all ``usable`` rows; one without components if there are none."""
    def add_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for batch in batches:
            if batch.num_rows:
                numbers = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                spectrum = spectrum or Spectrum(numbers.shape[1])
                for row in numbers:
                    spectrum.add(row)
        if spectrum:
            yield pa.RecordBatch.from_pylist([spectrum.row(TaskContext.get().partitionId())], schema=_SPECTRUM)

    def merge_all(group: pa.Table) -> pa.Table:
        first, *others = sorted(group.to_pylist(), key=lambda row: row["part"])
        merged = Spectrum.of(first)
        for other in others:
            merged.merge(Spectrum.of(other))
        return pa.Table.from_pylist([merged.row(first["part"] // _FAN_IN)], schema=_SPECTRUM)

    spectra = materialize(rows.select(F.col(vector).cast("array<double>")).mapInArrow(add_all, _SPECTRUM_SQL), "spectra")
    while spectra.count() > 1:
        spectra = materialize(
            spectra.groupBy(F.floor(F.col("part") / _FAN_IN)).applyInArrow(merge_all, _SPECTRUM_SQL), "spectra")
    found = spectra.first()
    if not found:
        return Whitening(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    merged = Spectrum.of(found.asDict())
    basis = np.linalg.qr(merged.vectors)[0]
    values, turn = np.linalg.eigh(scatter(rows, vector, merged.sums / merged.count, basis) / merged.count)
    order = np.flatnonzero(values > len(values) * _EPS * max(values[-1], 0))[::-1]
    return Whitening(merged.count, merged.sums, float(values.sum()), values[order], (basis @ turn)[:, order])


def identity_error(rows: DataFrame, whitened: str, count: int, size: int) -> float:
    """How far the covariance of ``whitened`` (arrays of ``size``) is from the identity: its largest entry apart."""
    if not count or not size:
        return 0.0
    mean = np.array(rows.agg(*[F.avg(F.get(whitened, F.lit(i))) for i in range(size)]).first())
    return float(np.abs(scatter(rows, whitened, mean, np.eye(size)) / count - np.eye(size)).max())
