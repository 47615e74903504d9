"""Whitening: turn vectors so that their components are uncorrelated and have variance one.

The covariance matrix is never formed, as that would square the errors.  Each
task reduces its centred rows to a triangular factor by QR, block after block;
factors are merged in a tree, together with the distances of their means.  The
last one is small, whatever the number of rows.  On the driver Householder
reflections make it bidiagonal, the dqds algorithm finds the singular values to
high relative accuracy (Fernando and Parlett, "Accurate singular values and
differential qd algorithms", 1994), and twisted factorisations give their
directions (Dhillon and Parlett, "Multiple representations to compute orthogonal
eigenvectors of symmetric tridiagonal matrices", 2004).

Directions without any variance cannot be whitened and are left out, so equal
rows give no component at all.  Directions with equal variances are any
orthogonal ones.  An empty table gives a model without components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import stored
from quarry.llm.vectors import as_lists, matrix

BLOCK_ROWS = 4096
#: Factors that are merged at a time.
FAN_IN = 16
#: Singular values below this share of the largest are rounding errors.
NEGLIGIBLE = 1e-11
_EPS = float(np.finfo(np.float64).eps)
_TINY = 1e-290


class Whitening(NamedTuple):
    count: int
    origin: np.ndarray  # a point near the mean, subtracted first so that no digits are lost
    sums: np.ndarray  # of all rows less the origin; exact for whole numbers
    directions: np.ndarray  # one column for each component
    variances: np.ndarray  # along the directions, falling
    total_variance: float


class _Factor(NamedTuple):
    count: int
    sums: np.ndarray
    r: np.ndarray


def _merged(parts: list[_Factor]) -> _Factor:
    count, sums = sum(p.count for p in parts), np.sum([p.sums for p in parts], axis=0)
    apart = [np.sqrt(p.count) * (p.sums / p.count - sums / count) for p in parts]
    return _Factor(count, sums, np.linalg.qr(np.vstack([*(p.r for p in parts), *apart]), mode="r"))


def _as_batch(f: _Factor) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([f.count]), as_lists(f.sums[None]), as_lists(f.r.reshape(1, -1))], ["count", "sums", "r"]
    )


def _as_factors(table: pa.Table) -> list[_Factor]:
    columns = (table["count"].to_pylist(), table["sums"].to_pylist(), table["r"].to_pylist())
    return [_Factor(n, np.array(s), np.array(r).reshape(-1, len(s))) for n, s, r in zip(*columns, strict=True)]


def _merged_group(table: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_as_batch(_merged(_as_factors(table)))])


def _factors(batches: Iterator[pa.RecordBatch], origin: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One triangular factor for all rows of a task."""
    so_far: list[_Factor] = []
    for batch in batches:
        rows = matrix(batch.column(0)) - origin if batch.num_rows else np.zeros((0, len(origin)))
        for begin in range(0, len(rows), BLOCK_ROWS):
            block = rows[begin : begin + BLOCK_ROWS]
            own = _Factor(len(block), block.sum(0), np.linalg.qr(block - block.mean(0), mode="r"))
            so_far = [_merged([*so_far, own])]
    for factor in so_far:
        yield _as_batch(factor)


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` to its first axis; zeros if it lies there."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(u)
    return u / length if length > 0 and np.any(x[1:]) else np.zeros_like(x)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, the one above it, and orthogonal ``v``: ``r @ v`` has the same singular values and products as this matrix."""
    n = r.shape[1]
    b, v = np.zeros((n, n)), np.eye(n)
    b[: len(r)] = r
    for k in range(n):
        u = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < n - 2:
            u = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; the squared singular values fall by ``shift``."""
    d, new_q, new_e, steps = q[0] - shift, [], [], []
    for k in range(len(e)):
        steps.append(d)
        new_q.append(d + e[k])
        ratio = q[k + 1] / max(new_q[-1], _TINY)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    steps.append(d)
    return [*new_q, d], new_e, steps


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Those of a bidiagonal matrix, falling, by dqds.

    The unshifted transform also gives the diagonal of the inverse, whose sum
    bounds the smallest value from below: a shift that never goes too far.
    """
    scale = float(max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))) or 1.0
    found, left = [], [(list((diagonal / scale) ** 2), list((above / scale) ** 2), 0.0)]
    while left:
        q, e, shift = left.pop()
        while len(q) > 1:
            split = next((k for k in reversed(range(len(e))) if e[k] <= _EPS**2 * (shift + min(q[k], q[k + 1])) or e[k] < _TINY), None)
            if split is not None:
                left.append((q[: split + 1], e[:split], shift))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            q, e, steps = _qd_step(q, e, 0.0)
            lower = 1 / sum(1 / max(d, _TINY) for d in steps) * (1 - 8 * _EPS)
            moved = _qd_step(q, e, lower)
            if lower > _EPS * shift and min(moved[2]) >= 0:
                q, e, shift = moved[0], moved[1], shift + lower
        found.append(q[0] + shift)
    return np.sort(found)[::-1] * scale**2


def directions_of(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for its squared singular ``values``, one column each.

    The two factorisations of the shifted matrix, from the top and from the
    bottom, meet where the vector is largest.  Vectors of values that nearly agree are
    made orthogonal to each other and improved by inverse iteration.
    """
    n, largest = len(diagonal), float(np.abs(diagonal).max())
    a = np.where(np.abs(diagonal) < _EPS * largest, _EPS * largest, diagonal)
    d, low = a * a, above / a[:-1]
    floor = _EPS**2 * largest**2

    def pivot(x: float) -> float:
        return x if abs(x) > floor else floor

    def from_top(value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        s, plus, factor = np.full(n, -value), np.zeros(n), np.zeros(n - 1)
        for k in range(n - 1):
            plus[k] = pivot(s[k] + d[k])
            factor[k] = d[k] * low[k] / plus[k]
            s[k + 1] = factor[k] * low[k] * s[k] - value
        plus[-1] = pivot(s[-1] + d[-1])
        return s, plus, factor

    def twisted(value: float) -> np.ndarray:
        s, _, down = from_top(value)
        p, up = np.full(n, d[-1] - value), np.zeros(n - 1)
        for k in range(n - 2, -1, -1):
            ratio = d[k] / pivot(d[k] * low[k] ** 2 + p[k + 1])
            up[k] = low[k] * ratio
            p[k] = p[k + 1] * ratio - value
        z, at = np.zeros(n), int(np.argmin(np.abs(s + p + value)))
        z[at] = 1
        for k in range(at - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(at, n - 1):
            z[k + 1] = -up[k] * z[k]
        return z / np.linalg.norm(z)

    def solved(value: float, z: np.ndarray) -> np.ndarray:
        _, plus, factor = from_top(value)
        z = z.copy()
        for k in range(n - 1):
            z[k + 1] -= factor[k] * z[k]
        z /= plus
        for k in range(n - 2, -1, -1):
            z[k] -= factor[k] * z[k + 1]
        return z / np.linalg.norm(z)

    draw, out = np.random.default_rng(seed), np.zeros((n, len(values)))
    for i, value in enumerate(values):
        close = out[:, :i][:, np.abs(values[:i] - value) <= 1e-5 * values[0]]

        def beside(z: np.ndarray, close: np.ndarray = close) -> np.ndarray:
            z = z - close @ (close.T @ z)
            return z - close @ (close.T @ z)

        z = beside(twisted(value))
        for _ in range(10):
            if np.linalg.norm(z) > 0.1:
                break
            start = beside(draw.normal(size=n))
            z = beside(solved(value, beside(solved(value, start / np.linalg.norm(start)))))
        out[:, i] = z / np.linalg.norm(z)
    return out


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """The ``components`` directions of largest variance over all rows of ``vectors``, whose arrays have one length.

    Reads the rows twice at most; store them if they are costly to compute.
    """
    rows = vectors.select(column)
    first = rows.first()
    if first is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    origin = np.array(first[0], dtype=np.float64)
    schema = "count long, sums array<double>, r array<double>"
    factors = stored(rows.mapInArrow(lambda batches: _factors(batches, origin), schema))
    while (number := factors.count()) > FAN_IN:
        groups = -(-number // FAN_IN)
        dealt = factors.groupBy(F.pmod(F.xxhash64("sums", "count"), F.lit(groups)).alias("group"))
        factors = stored(dealt.applyInArrow(_merged_group, schema))
    whole = _merged(_as_factors(factors.toArrow()))
    diagonal, above, v = bidiagonal(whole.r)
    values = squared_singular_values(diagonal, above)
    kept = values[: min(components, int((values > NEGLIGIBLE**2 * values[0]).sum()))]
    found = v @ directions_of(diagonal, above, kept) if len(kept) else np.zeros((len(origin), 0))
    return Whitening(whole.count, origin, whole.sums, found, kept / whole.count, float(values.sum() / whole.count))


def _whitened_rows(model: Whitening, rows: np.ndarray) -> np.ndarray:
    return ((rows - model.origin) - model.sums / model.count) @ (model.directions / np.sqrt(model.variances))


def whitened(model: Whitening, vector: Column) -> Column:
    """The whitened components of an array column."""

    def turned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            rows = matrix(vectors)
            yield as_lists(_whitened_rows(model, rows) if len(rows) else np.zeros((0, len(model.variances))))

    turned.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(turned, "array<double>")(vector)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariances of the whitened rows are from the identity, measured on the rows themselves."""
    size = len(model.variances)
    if not size:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                rows = _whitened_rows(model, matrix(batch.column(0)))
                total += np.vstack([rows.T @ rows, rows.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["place", "value"])

    sums = vectors.select(column).mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    table = np.array([r["value"] for r in sums.orderBy("place").collect()]).reshape(size + 1, size) / model.count
    return float(np.abs(table[:-1] - np.outer(table[-1], table[-1]) - np.eye(size)).max())
