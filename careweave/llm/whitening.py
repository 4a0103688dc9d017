"""Whiten embeddings from the singular values of their centred rows.

Tasks reduce blocks of centred rows to triangular factors by QR, and factors
are joined the same way until one is left. Only that small matrix is solved:
Householder reflections make it bidiagonal, the differential qd algorithm
finds its singular values, and twisted factorisations their directions. The
covariance is never formed, so small singular values keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
_FOLDS = 64
_EPS = np.finfo(float).eps
_BLOCK_ROWS = 4096


def upper_bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U'AV for a square A, and V, by Householder reflections."""
    a, size = matrix.astype(float).copy(), len(matrix)
    turned = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if not norm:
            return None
        v = x.copy()
        v[0] += np.copysign(norm, x[0])
        return v / np.linalg.norm(v)

    for k in range(size):
        v = reflector(a[k:, k])
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = reflector(a[k, k + 1 :])
            if v is not None:
                a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
                turned[:, k + 1 :] -= 2 * np.outer(turned[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turned


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; the third list has the pivots."""
    d, new_q, new_e, pivots = q[0] - shift, [], [], []
    for k in range(len(e)):
        pivots.append(d)
        total = d + e[k]
        new_q.append(total)
        ratio = q[k + 1] / total if total else 0.0
        new_e.append(e[k] * ratio)
        d = (d * ratio if total else q[k + 1]) - shift
    pivots.append(d)
    return new_q + [d], new_e, pivots


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling, by the shifted differential qd algorithm."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        while q:
            tiny = _EPS**2 * max(base, max(q))
            if len(q) == 1 or e[-1] <= _EPS * min(_EPS * (base + q[-1]), q[-2]) or e[-1] <= tiny:
                found.append(base + q.pop())
                e = e[:-1]
                continue
            gap = next((k for k in range(len(e)) if e[k] <= tiny), None)
            if gap is not None:
                blocks.append((q[: gap + 1], e[:gap], base))
                q, e = q[gap + 1 :], e[gap + 1 :]
                continue
            q, e, pivots = _qd_step(q, e, 0.0)
            if min(pivots) <= 0:
                continue
            # The pivots are the inverse diagonal of the inverse, so this bound never exceeds the least value.
            shift = (1 - 1e-10) / sum(1 / p for p in pivots)
            moved_q, moved_e, pivots = _qd_step(q, e, shift)
            if min(pivots) > 0 and shift > _EPS * base:
                q, e, base = moved_q, moved_e, base + shift
    return np.sort(np.array(found))[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for one squared singular value."""
    size = len(diagonal)
    q, e, link = diagonal**2, above**2, diagonal[:-1] * above
    least = _EPS**2 * max(value, 1e-300)
    s, p = np.empty(size), np.empty(size)
    down, up = np.empty(size), np.empty(size)
    s[0] = -value
    for k in range(size):
        down[k] = q[k] + s[k] or least
        if k + 1 < size:
            s[k + 1] = e[k] * s[k] / down[k] - value
    p[-1] = q[-1] - value
    for k in range(size - 2, -1, -1):
        up[k + 1] = e[k] + p[k + 1] or least
        p[k] = q[k] * p[k + 1] / up[k + 1] - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(size)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -link[k] / down[k] * z[k + 1]
    for k in range(twist, size - 1):
        z[k + 1] = -link[k] / up[k + 1] * z[k]
    return z / np.linalg.norm(z)


def _directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal right singular vectors, one a column; close values get vectors made orthogonal to each other."""
    size, out = len(diagonal), np.zeros((len(diagonal), len(values)))
    square = np.diag(diagonal**2 + np.append(0, above**2)) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    random = np.random.default_rng(0)
    for k, value in enumerate(values):
        near = out[:, :k][:, values[:k] - value <= 1e-3 * values[0]]
        z = twisted_vector(diagonal, above, value)
        rest = z - near @ (near.T @ z)
        if not np.isfinite(rest).all() or np.linalg.norm(rest) < 0.9:
            rest = random.standard_normal(size)
            moved = square - (value + 4 * _EPS * values[0]) * np.eye(size)
            for _ in range(4):
                rest = np.linalg.solve(moved, rest / np.linalg.norm(rest))
                rest /= np.linalg.norm(rest)
                rest -= near @ (near.T @ rest)
        rest /= np.linalg.norm(rest)
        rest -= near @ (near.T @ rest)
        out[:, k] = rest / np.linalg.norm(rest)
    return out


@dataclass
class Whitening:
    """What whitening needs to know of the fitted rows."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Exact differences in whole numbers, divided once."""
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.values))


def _usable(embeddings: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite entries and the most common length, and that length."""
    finite = F.forall(column, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = embeddings.where(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    length = rows.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return (rows.where(F.size(column) == length["d"]), length["d"]) if length else (rows, 0)


def _whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def _folded(rows: DataFrame, size: int, block: Callable[[np.ndarray], np.ndarray], join: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """One array from all rows: blocks are joined within tasks, then within groups of tasks, then here.

    ``rows`` has only the vectors. At most ``_FOLDS`` arrays reach the driver.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _whole_numbers(batch.column(0), size)
            for at in range(0, len(x), _BLOCK_ROWS):
                own = block(x[at : at + _BLOCK_ROWS])
                total = own if total is None else join([total, own])
        if total is not None:
            fold = TaskContext.get().partitionId() % _FOLDS
            yield pa.RecordBatch.from_arrays([pa.array([fold], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["fold", "part"])

    kind = block(np.zeros((0, size), dtype=np.int64))

    def read(parts: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(part, dtype=kind.dtype).reshape(-1, *kind.shape[1:]) for part in parts]

    def group(table: pa.Table) -> pa.Table:
        total = None
        for part in read(table.column("part").to_pylist()):
            total = part if total is None else join([total, part])
        return pa.table({"part": pa.array([total.tobytes()], pa.binary())})

    parts = rows.mapInArrow(reduce, "fold int, part binary").groupBy("fold").applyInArrow(group, "part binary").collect()
    return join(read([row.part for row in parts]))


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``vectors``, whose only column holds lists of ``size`` finite numbers."""
    add = lambda parts: np.sum(parts, axis=0)
    totals = _folded(vectors, size, lambda x: np.append(x.sum(axis=0), len(x))[None, :], add)[0]
    n, sums = int(totals[-1]), totals[:-1]
    triangular = _folded(
        vectors, size, lambda x: np.linalg.qr((n * x - sums) / n, mode="r"),
        lambda parts: np.linalg.qr(np.concatenate(parts), mode="r"),
    )
    square = np.zeros((size, size))
    square[: len(triangular)] = triangular
    diagonal, above, turned = upper_bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    total = float((square**2).sum())
    kept = values[:components][values[:components] > size * _EPS * total]
    directions = turned @ _directions(diagonal, above, kept)
    return Whitening(n, sums, directions, kept / n, kept / total if total else kept)


def whitened_embeddings(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector along the ``components`` directions in which the vectors vary most, at variance one.

    Entries are first rounded down to 64ths and moved by a million. Returns
    vec_id, component (from 1), n, deviation (the exact sum of squares of
    n times the entry less the sum of its dimension), whitened, explained (the
    component's share of all variance) and identity_error, the largest
    difference between the whitened vectors' covariance and the identity.

    Vectors that are null, empty, of another length than most, or hold null or
    non-finite entries are left out. Repeated rows and ids count and return
    each time. Directions in which nothing varies have no component, so equal
    vectors and an empty table give no rows. Other columns are ignored.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows, size = _usable(embeddings.select("vec_id", F.col(column).alias("vector")), "vector")
    if not size:
        return embeddings.sparkSession.createDataFrame([], schema)
    vectors = rows.select("vector")
    model = fit_whitening(vectors, size, components)

    def moments(x: np.ndarray) -> np.ndarray:
        own = np.column_stack([np.ones(len(x)), model.apply(x)])
        return (own.T @ own)[None, :]

    found = _folded(vectors, size, moments, lambda parts: np.sum(parts, axis=0))[0] / model.n
    means = found[0, 1:]
    error = float(np.abs(found[1:, 1:] - np.outer(means, means) - np.eye(len(means))).max(initial=0))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            x, k = _whole_numbers(batch.column(1), size), len(model.values)
            each = lambda values: np.repeat(values, k)
            own = batch.column(0).take(pa.array(each(np.arange(len(x)))))
            deviation = ((model.n * x - model.sums) ** 2).sum(axis=1)
            columns = [
                own, np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), each(np.full(len(x), model.n)), each(deviation),
                model.apply(x).ravel(), np.tile(model.explained, len(x)), np.full(k * len(x), error),
            ]
            yield pa.RecordBatch.from_arrays([c if c is own else pa.array(c) for c in columns], names=names)

    return rows.mapInArrow(whiten, schema)
