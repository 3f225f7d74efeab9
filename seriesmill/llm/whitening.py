"""Whitening of embeddings: uncorrelated components of variance one.

Entries become whole numbers on a fixed grid, so sums don't depend on how rows are
dealt to tasks. The covariance of a table (one small square matrix) is split by
spectral divide and conquer: the polar factor of the matrix less a shift, found by
QDWH iterations (QR-based, dynamically weighted Halley), tells the eigenvalues
above the shift from those below; projectors made from it split the space in two,
and each part is split again down to single components. The components go to every
task, which whitens its own rows.

Vectors that are null or hold null or non-finite entries are left out, and so are
those whose length is not the commonest one (of equally common lengths, the
greatest). Repeated rows count as often as they occur. A component without
variance has null values.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_PER_UNIT = 1024
OFFSET = 100_000
FARTHEST = float(2**40)  # steps; entries beyond count as this far
PRECISION = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Rows and sums of a table, all eigenvalues by falling size, and the eigenvectors as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def has_variance(self) -> np.ndarray:
        return self.values > len(self.values) * PRECISION * max(self.values.sum(), 1e-300)

    def transform(self, components: int) -> np.ndarray:
        """Columns that turn a centred row into its first components; NaN for one without variance."""
        scale = np.where(self.has_variance(), self.values, np.nan) ** -0.5
        return (self.vectors * scale)[:, :components]

    def explained(self, components: int) -> list[float]:
        """Each component's share of the whole variance."""
        return np.where(self.has_variance(), self.values / max(self.values.sum(), 1e-300), 0.0)[:components].tolist()


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become 1 or -1."""
    n, x, low = len(a), a / np.linalg.norm(a), PRECISION
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        r = np.sqrt(1 + d)
        first = r + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * r)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(n)]))[0]
        before = x
        x = second / third * x + (first - second / third) / np.sqrt(third) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (first + second * low**2) / (1 + third * low**2))
        if 1 - low < 4 * PRECISION and np.linalg.norm(x - before) < PRECISION ** (1 / 3):
            return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span an invariant subspace, and how many those are."""
    n, diagonal = len(a), np.diag(a)
    centre = diagonal.mean()
    spread = np.linalg.norm(a - centre * np.eye(n)) / np.sqrt(n)
    # The mean lies among the eigenvalues; the other shifts serve where one eigenvalue is too close to it.
    for shift in (np.median(diagonal), centre, *(centre + spread * f for f in (0.1, -0.1, 0.3, -0.3, 0.01, -0.01))):
        sign = polar_factor(a - shift * np.eye(n))
        above = round((n + np.trace(sign)) / 2)
        if 0 < above < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            start = np.random.RandomState(n).standard_normal((n, n))
            up, down = (np.eye(n) + sign) / 2, (np.eye(n) - sign) / 2
            basis = np.linalg.qr(np.hstack([up @ start[:, :above], down @ start[:, above:]]))[0]
            return np.linalg.qr(np.hstack([up @ basis[:, :above], down @ basis[:, above:]]))[0], above
    raise ArithmeticError("no shift separates the eigenvalues")


def _parts(a: np.ndarray, least: float) -> np.ndarray:
    """Eigenvectors of a symmetric matrix; off-diagonal parts up to ``least`` count as zero."""
    if np.linalg.norm(a - np.diag(np.diag(a))) <= least:
        return np.eye(len(a))
    basis, above = _split(a)
    turned = basis.T @ a @ basis
    return np.hstack(
        [
            basis[:, :above] @ _parts(turned[:above, :above], least),
            basis[:, above:] @ _parts(turned[above:, above:], least),
        ]
    )


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues by falling size, and unit eigenvectors as columns."""
    vectors = _parts((a + a.T) / 2, len(a) * PRECISION * np.linalg.norm(a))
    near = vectors.T @ a @ vectors
    # One correction of first order takes out what rounding has left between well separated components.
    values = np.diag(near)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > 1e-7 * np.abs(values).max(initial=0)
    vectors = vectors @ (np.eye(len(a)) + np.where(apart, near, 0) / np.where(apart, gaps, 1))
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def on_grid(vector: Column) -> Column:
    """Entries as whole steps of the grid; null for a vector that is null or has null or non-finite entries."""
    finite = lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False))
    step = lambda e: F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), e.cast("double") * STEPS_PER_UNIT))) + OFFSET
    return F.when(F.forall(vector, finite), F.transform(vector, step))


def gridded(table: DataFrame, vector: str) -> DataFrame:
    """The rows that can be whitened, with their entries on the grid in place of the vector."""
    placed = table.withColumn(vector, on_grid(F.col(vector))).where(F.size(vector) > 0)
    lengths = placed.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
    commonest = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return placed.where(F.size(vector) == (commonest["length"] if commonest else 0))


def _summed(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a small matrix of terms over all batches of rows; each task sends one matrix."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = terms(np.stack(batch.iloc[:, 0].to_list()))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    cells = vectors.mapInPandas(add, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = cells.toPandas()
    if not len(found):
        return np.zeros((0, 0))
    total = np.zeros((found["i"].max() + 1, found["j"].max() + 1), found["value"].dtype)
    total[found["i"], found["j"]] = found["value"]
    return total


def _centre(n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The means as whole numbers and what is left, so that centred rows keep all their digits."""
    return sums // n, (sums % n) / n


def fit(vectors: DataFrame) -> Whitening:
    """Learn from all rows of a table with one column of vectors on the grid."""
    found = _summed(vectors, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None, :], "long")
    if not found.size:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)))
    n, sums = int(found[0, 0]), found[0, 1:]
    whole, rest = _centre(n, sums)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - whole).astype(float)
        return y.T @ y

    return Whitening(n, sums, *eigen(_summed(vectors, products, "double") / n - np.outer(rest, rest)))


def whiten(model: Whitening, components: int) -> Column:
    """A function of vectors on the grid: ``deviation`` and ``whitened``.

    ``deviation`` is the squared distance from the mean times n squared, exact, and
    null where it exceeds a long. ``whitened`` holds the first components.
    """
    whole, rest = _centre(max(1, model.n), model.sums)
    matrix = model.transform(components)

    @F.pandas_udf("deviation long, whitened array<double>")
    def apply(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": pd.array([], "Int64"), "whitened": []})
        x = np.stack(vectors.to_list())
        y = (x - whole) * model.n - model.sums % model.n
        fits = (y.astype(float) ** 2).sum(axis=1) < 2.0**63
        exact = pd.array((np.where(fits[:, None], y, 0) ** 2).sum(axis=1), "Int64")
        exact[~fits] = pd.NA
        values = (x - whole - rest) @ matrix
        return pd.DataFrame({"deviation": exact, "whitened": [[None if np.isnan(v) else v for v in row] for row in values.tolist()]})

    return apply


def identity_error(vectors: DataFrame, model: Whitening, components: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    if not model.n:
        return 0.0
    whole, rest = _centre(model.n, model.sums)
    matrix = model.transform(components)
    matrix = matrix[:, ~np.isnan(matrix).any(axis=0)]

    def products(x: np.ndarray) -> np.ndarray:
        z = (x - whole - rest) @ matrix
        return z.T @ z

    found = _summed(vectors, products, "double") / model.n
    return float(np.abs(found - np.eye(len(found))).max(initial=0.0))
