"""Whitening of embedding vectors by refined eigenvectors of their covariance.

Entries become whole multiples of 1/64, so sums and products over all vectors
are exact and do not depend on how the table is cut into tasks:

1. One pass counts the vectors and sums their entries; a second one sums the
   products of the centred entries.  Tasks send one matrix each.
2. The eigenvectors of the covariance are found in single precision and then
   corrected in extended precision by matrix multiplications alone, after Ogita
   and Aishima.  Each iteration doubles the number of right digits.  Eigenvalues
   too close to be told apart at some point form a cluster, whose own small
   matrix, freed of what its eigenvalues have in common, is solved by itself.
3. Every vector is projected on the leading components and scaled to variance 1.

Vectors that are null, empty or hold null or non-finite entries are left out, as
are those of another length than most.  Repeated rows count each.  An empty
table gives an empty result.  Components without variance, as of few or equal
vectors, have null projections.  ``deviation`` is null where it is over 2**63.
Other columns pass through unread; those named like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 64
ITERATIONS = 30
#: eigenvalues below this share of their sum are rounding errors of zero
NO_VARIANCE = 1e-13


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric ``matrix``, the greatest first, and its unit
    eigenvectors as columns, right to more digits than a double has."""
    a = matrix.astype(np.longdouble)
    a = a / (scale := np.abs(a).max() or np.longdouble(1))
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    before = np.inf
    for _ in range(ITERATIONS):
        x = _clusters_solved(a, x)
        lack, image, values, error = _measured(a, x)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > error
        change = np.where(apart, (image + values * lack) / np.where(apart, gap, 1), lack / 2)
        x = x + x @ change
        size = _norm(change)
        if size < 1e-9 and size >= before / 2:
            break
        before = size
    # close eigenvalues magnify rounding errors, which must not tilt the axes
    x = x + x @ _measured(a, x)[0] / 2
    values = _measured(a, x)[2]
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _norm(m: np.ndarray) -> float:
    return np.sqrt((m * m).sum())


def _measured(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """What the columns of ``x`` lack of being orthonormal, the matrix as seen
    from them, the eigenvalues, and the most that one of these can be off."""
    lack, image = np.eye(len(a), dtype=a.dtype) - x.T @ x, x.T @ a @ x
    values = np.diag(image) / (1 - np.diag(lack))
    error = 2 * (_norm(image - np.diag(np.diag(image))) + np.abs(values).max() * _norm(lack))
    return lack, image, values, error


def _clusters_solved(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``x`` by falling eigenvalue, with the vectors of eigenvalues that can't be
    told apart turned to the eigenvectors of the matrix within their span."""
    _, _, values, error = _measured(a, x)
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    cluster = np.concatenate([[0], np.cumsum(values[:-1] - values[1:] > error)])
    for k in np.flatnonzero(np.bincount(cluster) > 1):
        own = cluster == k
        part, middle = x[:, own], values[own].mean()
        small = part.T @ (a @ part - middle * part)
        small = (small + small.T) / (2 * (np.abs(small).max() or 1))
        x[:, own] = part @ np.linalg.eigh(small.astype(np.float64))[1][:, ::-1].astype(a.dtype)
    return x


@dataclass
class Whitening:
    """What was fitted to ``n`` vectors: per entry the whole number next to its
    mean (``centre``) and the exact sum of what is beyond it (``rest``), the
    eigenvalues, the eigenvectors, and how far the covariance of the whitened
    vectors is from the identity at most."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance; 0 without any."""
        total = float(self.values.sum())
        return [max(0.0, float(v)) / total if total > 0 else 0.0 for v in self.values[: self.vectors.shape[1]]]

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        """Projections of the rows of ``entries`` with variance 1; NaN for
        components without variance."""
        kept = self.vectors.shape[1]
        values = self.values[:kept]
        real = values > NO_VARIANCE * max(float(self.values.sum()), 1e-300)
        scales = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), np.nan)
        centred = (entries - self.centre) - (self.rest / self.n)
        return centred @ (self.vectors * scales).astype(np.float64)

    def deviations(self, entries: np.ndarray) -> list[int | None]:
        """Sums of squares of n times a row less the sum of all rows."""
        far = self.n * (entries - self.centre).astype(np.int64) - self.rest.astype(np.int64)
        about = ((self.n * (entries - self.centre) - self.rest) ** 2).sum(1)
        # whole numbers wrap around, so a sum that fits is right
        return [int(d) if a < 9.2e18 else None for d, a in zip((far * far).sum(1), about)]


def usable(vector: str) -> Column:
    """Whether ``vector`` has entries and all of them are finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of an Arrow list column, a matrix for each length."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        own = column.filter(pa.array(lengths == length))
        yield np.floor(own.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length) * SCALE)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], tuple[int, np.ndarray] | None]) -> dict[int, np.ndarray]:
    """The sum over all vectors of the matrix that ``of`` gives for a block of
    them, with its number.  Rows of the matrices are added up in parallel."""
    schema = "part long, row long, sums array<double>"

    def table(total: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        columns = [[k[0] for k in total], [k[1] for k in total], [v.tolist() for v in total.values()]]
        types = (pa.int64(), pa.int64(), pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "row", "sums"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for block in _matrices(batch.column(0)):
                if (made := of(block)) is not None:
                    found[made[0]] = found.get(made[0], 0) + made[1]
        yield table({(part, i): row for part, m in found.items() for i, row in enumerate(m)})

    def then(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, row, sums in zip(*(batch.column(i).to_pylist() for i in range(3))):
                total[part, row] = total.get((part, row), 0) + np.array(sums)
        yield table(total)

    rows = vectors.mapInArrow(first, schema).repartition("part", "row").mapInArrow(then, schema).collect()
    parts: dict[int, dict[int, list[float]]] = {}
    for r in rows:
        parts.setdefault(r["part"], {})[r["row"]] = r["sums"]
    return {part: np.array([m[i] for i in range(len(m))]) for part, m in parts.items()}


def fitted(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening | None:
    """The whitening for the usable rows of ``vectors``; None without any."""
    column = vectors.where(usable(vector)).select(F.col(vector).cast("array<double>"))
    # the count stands before the sums
    sums = _summed(column, lambda block: (block.shape[1], np.concatenate([[len(block)], block.sum(0)])[None]))
    if not sums:
        return None
    length = max(sums, key=lambda k: (sums[k][0, 0], k))
    n, total = int(sums[length][0, 0]), sums[length][0, 1:]
    centre = np.round(total / n)
    rest = total - n * centre

    def products(block: np.ndarray) -> tuple[int, np.ndarray] | None:
        return (0, (block - centre).T @ (block - centre)) if block.shape[1] == length else None

    mean = rest.astype(np.longdouble) / n
    values, axes = eigen(_summed(column, products)[0].astype(np.longdouble) / n - np.outer(mean, mean))
    model = Whitening(n, centre, rest, values, axes[:, :components])

    def whitened_products(block: np.ndarray) -> tuple[int, np.ndarray] | None:
        if block.shape[1] != length:
            return None
        w = np.column_stack([np.ones(len(block)), np.nan_to_num(model.whitened(block))])
        return 0, w.T @ w

    both = _summed(column, whitened_products)[0] / n
    off = both[1:, 1:] - np.outer(both[0, 1:], both[0, 1:])
    real = np.diag(off) > 0
    model.identity_error = float(np.abs(off - np.diag(real.astype(float))).max())
    return model


def with_whitening(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` that ``model`` can judge, with ``deviation``, the
    vector's squared distance from the mean times n**2, exact, and ``whitened``,
    its value for each component."""
    length = len(model.centre)

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(column: pd.Series) -> pd.DataFrame:
        entries = np.floor(np.stack(column.to_list()).astype(np.float64) * SCALE) if len(column) else np.zeros((0, length))
        values = [[None if v != v else v for v in row] for row in model.whitened(entries).tolist()]
        return pd.DataFrame({"deviation": pd.array(model.deviations(entries), "Int64"), "whitened": values})

    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in ("deviation", "whitened")]
    fit = vectors.where(usable(vector) & (F.size(vector) == length))
    return fit.select(*kept, projected(F.col(vector).cast("array<double>")).alias("_found")).select(*kept, "_found.*")
