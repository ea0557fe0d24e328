"""Whitening of embedding vectors by an incremental eigendecomposition.

The covariance matrix is never factorised from scratch.  Each partition keeps
the eigenvalues and eigenvectors of its scatter matrix and updates them for
every vector: a centred vector changes the matrix by a term of rank one, so the
new eigenvalues are the roots of a secular equation, and values that the vector
does not touch are deflated.  Two spectra are combined in the same way: one
takes the other's eigenvectors as successive terms, and the shift between their
means as a last one.  Spectra meet in groups of ``FAN_IN`` until one is left.

Rounding errors of many updates are removed by one Rayleigh-Ritz step: a pass
over all vectors projects their covariance on the eigenvectors found, and the
small matrix is solved exactly.

Vectors are taken as whole multiples of 1/256 (rounded down), so that equal
vectors are found exactly and their sums do not depend on order.  Each distinct
vector counts once in the covariance, whatever the number of its copies.

Defined results: vectors that are NULL or hold a NULL, NaN or infinite entry
are left out.  Vectors of another length than the most common one (the longer
on a tie) have no place in the space; they stay, with NULL results.  A component
without variance whitens to NULL.  Repeated rows stay repeated.  Columns of the
input are kept in the struct ``row``, so none can clash with a result.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from barlake.sources.lake import materialize

#: Vectors are taken in steps of one part in so many.
UNITS = 256

#: Spectra that one task combines.
FAN_IN = 16

SPECTRUM = ("slot long, size long, n long, sums array<long>, mean array<double>, eigenvalues array<double>, "
            "vectors array<double>")
_SPECTRUM_ARROW = pa.schema([
    ("slot", pa.int64()), ("size", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
    *[(name, pa.list_(pa.float64())) for name in ("mean", "eigenvalues", "vectors")]])
WHITENED = "deviation long, whitened array<double>"

_EPS = np.finfo(float).eps


@dataclass
class Spectrum:
    """The scatter matrix of some vectors, by ascending eigenvalues and columns of eigenvectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector: a term of rank one around the mean so far."""
        step = vector - self.mean
        self.values, self.vectors = rank_one(self.values, self.vectors, step, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + step / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in another spectrum: one term for each of its eigenvectors, and one for the shift of the mean."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            self.values, self.vectors = rank_one(self.values, self.vectors, vector, value)
        shift, n = other.mean - self.mean, self.n + other.n
        self.values, self.vectors = rank_one(self.values, self.vectors, shift, self.n * (other.n / n))
        self.mean = self.mean + shift * (other.n / n)
        self.n = n


def rank_one(values: np.ndarray, vectors: np.ndarray, u: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``vectors diag(values) vectors' + weight u u'``, weight >= 0."""
    z = vectors.T @ u * np.sqrt(max(weight, 0.0))
    scale = max(abs(values[-1]), z @ z) if len(z) else 0.0
    if not scale:
        return values, vectors
    tiny = 8 * _EPS * scale
    values, vectors = values.copy(), vectors.copy()
    live = np.flatnonzero(np.abs(z) * np.sqrt(scale) > tiny)
    if len(live) > 1 and (np.diff(values[live]) <= tiny).any():
        # Of equal eigenvalues, a rotation lets only the last meet the vector.
        for i, j in zip(live[:-1], live[1:], strict=True):
            if values[j] - values[i] <= tiny:
                r = np.hypot(z[i], z[j])
                c, s = z[j] / r, z[i] / r
                vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
                z[i], z[j] = 0.0, r
        live = live[np.abs(z[live]) * np.sqrt(scale) > tiny]
    if len(live):
        new, turn = _secular(values[live], z[live])
        values[live] = new
        vectors[:, live] = vectors[:, live] @ turn
        order = np.argsort(values, kind="stable")
        values, vectors = values[order], vectors[:, order]
    return values, vectors


def _secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + z z'`` for strictly ascending ``d`` and no zero in ``z``.

    Root i lies between d[i] and d[i+1].  It is sought as its distance from the
    nearer of the two, so that no digits are lost next to a pole.  Each step
    replaces the terms on either side of the root by one pole each and solves
    that quadratic equation; the interval that holds the root guards the step.
    """
    k = len(d)
    square = z * z
    above = np.append(d[1:], d[-1] + square.sum())
    width = above - d
    middle = 1 + (square / (d - (d + width / 2)[:, None])).sum(1)
    near = np.arange(k) + ((middle < 0) & (np.arange(k) < k - 1))
    poles = d - d[near][:, None]  # of every root's equation, seen from its nearer pole
    left, right = d - d[near], above - d[near]
    low, high = np.where(middle < 0, left + width / 2, left), np.where(middle < 0, right, left + width / 2)
    root = (low + high) / 2
    before = np.tri(k, dtype=bool)
    for _ in range(60):
        gap = poles - root[:, None]
        term = square / gap
        slope = term / gap
        value = 1 + term.sum(1)
        low, high = np.where(value < 0, root, low), np.where(value > 0, root, high)
        found = np.abs(value) <= 4 * _EPS * k * (1 + np.abs(term).sum(1))
        rise = (slope * before).sum(1)  # slopes of the poles at and below the root
        to_left, to_right = left - root, right - root
        a = rise * to_left**2
        b = (slope.sum(1) - rise) * to_right**2
        c = value - rise * to_left - (slope.sum(1) - rise) * to_right
        # c + a / (left - x) + b / (right - x) = 0 for x = root + step
        p = c * (to_left + to_right) + a + b
        q = c * to_left * to_right + a * to_right + b * to_left
        under = np.sqrt(np.maximum(p * p - 4 * c * q, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p > 0, 2 * q / (p + under), (p - under) / (2 * c))
        guess = root + step
        inside = (guess >= low) & (guess <= high) & (guess != left) & (guess != right)
        found |= np.abs(step) <= 4 * _EPS * np.abs(root)
        if found.all():
            break
        root = np.where(found, root, np.where(inside, guess, (low + high) / 2))
    gap = poles - root[:, None]  # d[j] - eigenvalue i
    # The vector for which these roots are exact; it makes the eigenvectors orthogonal.
    apart = d[:, None] - d
    np.fill_diagonal(apart, 1)
    exact = np.sqrt(np.abs(np.prod(gap / apart, axis=0))) * np.sign(z)
    turn = (exact / gap).T
    return d[near] + root, turn / np.linalg.norm(turn, axis=0)


# -- on Spark -----------------------------------------------------------------

@dataclass
class Whitening:
    """What whitening needs: the mean, and the components by falling eigenvalue."""

    n: int
    sums: np.ndarray  # of the whole multiples, for each dimension
    eigenvalues: np.ndarray
    components: np.ndarray  # as columns
    identity_error: float  # largest entry of the whitened covariance minus the identity

    @property
    def scaled(self) -> np.ndarray:
        """The components over the root of their eigenvalues; NaN without variance."""
        return self.components / np.sqrt(np.where(self.varies, self.eigenvalues, np.nan))

    @property
    def varies(self) -> np.ndarray:
        return self.eigenvalues > 64 * _EPS * self.eigenvalues.sum()

    @property
    def explained(self) -> list[float]:
        """Share of all variance that each component has."""
        return (self.eigenvalues / (self.eigenvalues.sum() or 1.0)).tolist()


def in_units(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Usable rows as the struct ``row``, beside their vectors in whole multiples."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN is above all numbers
    units = F.transform(column, lambda c: F.floor(c.cast("double") * UNITS))
    return vectors.filter(F.col(column).isNotNull() & finite).select(
        F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"), units.alias("units"))


def _blocks(batch: pa.RecordBatch, column: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row numbers and the matrix of the vectors of each length in ``batch``."""
    lists = batch.column(column)
    sizes = np.diff(lists.offsets.to_numpy())
    flat, first = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[first[rows][:, None] + np.arange(size)]


def _as_batch(slot: int, size: int, sums: np.ndarray, s: Spectrum) -> dict:
    return {"slot": slot, "size": size, "n": s.n, "sums": sums.tolist(), "mean": s.mean.tolist(),
            "eigenvalues": s.values.tolist(), "vectors": s.vectors.ravel().tolist()}


def _decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum for each length of vectors in the partition."""
    from pyspark import TaskContext

    found: dict[int, tuple[np.ndarray, Spectrum]] = {}
    for batch in batches:
        for _, block in _blocks(batch):
            sums, spectrum = found.setdefault(block.shape[1], (np.zeros(block.shape[1], np.int64), Spectrum.empty(block.shape[1])))
            sums += block.sum(0)
            for vector in block.astype(float):
                spectrum.add(vector)
    if found:
        yield pa.RecordBatch.from_pylist([_as_batch(TaskContext.get().partitionId(), size, sums, spectrum)
                                          for size, (sums, spectrum) in found.items()], _SPECTRUM_ARROW)


def _combine(key: tuple, spectra: pd.DataFrame) -> pd.DataFrame:
    """The spectrum of all vectors of a group's spectra."""
    size, slot = key
    sums, total = np.zeros(size, np.int64), Spectrum.empty(size)
    for r in spectra.sort_values("slot").itertuples():
        sums += np.asarray(r.sums, np.int64)
        total.merge(Spectrum(r.n, np.asarray(r.mean), np.asarray(r.eigenvalues), np.asarray(r.vectors).reshape(size, size)))
    return pd.DataFrame([_as_batch(slot, size, sums, total)])


def _projected(fit: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the centred vectors' projections on ``basis``, summed over all partitions."""
    size, width = basis.shape
    i, j = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for _, block in _blocks(batch):
                if block.shape[1] == size:
                    on = (block - mean) @ basis
                    total += on.T @ on
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    out = np.zeros((width, width))
    for r in fit.mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[r.i, r.j] = out[r.j, r.i] = r.value / n
    return out


def learn(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """The components of all distinct vectors; None if there is no usable vector.

    The driver gets one spectrum, whose size depends only on the vectors' length.
    """
    fit = materialize(in_units(vectors, column).select("units").distinct())
    spectra = materialize(fit.mapInArrow(_decompose, SPECTRUM))
    slots = (spectra.agg(F.max("slot")).first()[0] or 0) + 1
    while slots > 1:
        spectra = (spectra.groupBy("size", F.floor(F.col("slot") / FAN_IN).alias("part"))
                   .applyInPandas(_combine, SPECTRUM))
        slots = -(-slots // FAN_IN)
    top = spectra.orderBy(F.desc("n"), F.desc("size")).first()
    if top is None or not top.size:
        return None
    sums = np.array(top.sums, np.int64)
    mean, basis = sums / top.n, np.array(top.vectors).reshape(top.size, top.size)
    values, turn = np.linalg.eigh(_projected(fit, mean, basis, top.n))
    found = Whitening(top.n, sums, np.maximum(values[::-1], 0), basis @ turn[:, ::-1], 0.0)
    kept = found.scaled[:, found.varies]
    if kept.size:
        found.identity_error = float(np.abs(_projected(fit, mean, kept, top.n) - np.eye(kept.shape[1])).max())
    return found


def whiten(vectors: DataFrame, learned: Whitening, components: int | None = None, column: str = "embedding") -> DataFrame:
    """Each usable row as ``row``, beside ``found``: its whitened components and its squared distance from the mean.

    ``deviation`` is the sum of (n x - sum)^2 over the dimensions in whole numbers, NULL beyond 63 bits.
    """
    rows = in_units(vectors, column)
    fields = _parse_datatype_string(WHITENED)
    out = StructType([StructField("row", rows.schema["row"].dataType), StructField("found", fields)])
    n, sums, basis = learned.n, learned.sums, learned.scaled[:, :components]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = to_arrow_type(fields)
        for batch in batches:
            deviation, whitened = [None] * batch.num_rows, [None] * batch.num_rows
            for rows, block in _blocks(batch, 1):
                if block.shape[1] != len(sums):
                    continue
                fits = ((n * block.astype(float) - sums) ** 2).sum(1) < 2.0**62
                exact = ((n * block - sums) ** 2).sum(1)
                on = (block - sums / n) @ basis
                for row, ok, far, values in zip(rows, fits, exact.tolist(), on.tolist(), strict=True):
                    deviation[row] = far if ok else None
                    whitened[row] = [None if x != x else x for x in values]
            arrays = [pa.array(x, f.type) for x, f in zip((deviation, whitened), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.StructArray.from_arrays(arrays, fields=list(kinds))], ["row", "found"])

    return rows.mapInArrow(run, out)
