"""Whitening of vectors: leading principal components, scaled to equal variance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fitspark.llm.common import stored

EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a symmetric matrix: diagonal, off-diagonal and the
    orthogonal ``q`` with ``matrix = q @ tridiagonal @ q.T``."""
    a = np.array(matrix, float)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        # Reflect the remaining block on both sides: a - 2vv'a - 2avv' + 4vv'avv'.
        w = a[k + 1 :, k + 1 :] @ v
        w -= (v @ w) * v
        a[k + 1 :, k + 1 :] -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(norm, v[0])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, in falling order.

    Each is bisected by the number of negative terms in the Sturm sequence, which is the
    number of eigenvalues below a value.
    """
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    scale = max(np.abs(low).max(), np.abs(high).max())
    tiny = max(scale * EPSILON**2, np.finfo(float).tiny)
    wanted = len(diagonal) - np.arange(count)  # eigenvalues not above the one looked for
    while True:
        middle = (low + high) / 2
        if not ((high - low > 2 * EPSILON * np.abs(middle) + tiny) & (middle > low) & (middle < high)).any():
            return middle
        term, below = np.ones(count), np.zeros(count, int)
        for entry, squared in zip(diagonal, np.append(0, off**2)):
            term = entry - middle - squared / term
            term = np.where(np.abs(term) < tiny, -tiny, term)
            below += term < 0
        high = np.where(below >= wanted, middle, high)
        low = np.where(below >= wanted, low, middle)


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a symmetric tridiagonal system by elimination with row exchanges. Pivots
    smaller than ``tiny`` are replaced by it, as a nearly singular system is the point."""
    size = len(diagonal)
    d, u, x = diagonal.copy(), np.append(off, 0.0), right.copy()
    second = np.zeros(size)
    for i in range(size - 1):
        below, here, after = off[i], d[i + 1], u[i + 1]
        if abs(below) > abs(d[i]):
            factor = d[i] / below
            d[i], d[i + 1] = below, u[i] - factor * here
            u[i], second[i], u[i + 1] = here, after, -factor * after
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            d[i] = d[i] if abs(d[i]) > tiny else tiny
            factor = below / d[i]
            d[i + 1] -= factor * u[i]
            x[i + 1] -= factor * x[i]
    for i in range(size - 1, -1, -1):
        if i + 1 < size:
            x[i] -= u[i] * x[i + 1]
        if i + 2 < size:
            x[i] -= second[i] * x[i + 2]
        x[i] /= d[i] if abs(d[i]) > tiny else tiny
    return x


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one per column, by inverse iteration.

    Eigenvalues closer than a thousandth of the matrix norm form a cluster; vectors of a
    cluster are made orthogonal to each other in every step.
    """
    random = np.random.default_rng(0)
    norm = np.abs(diagonal).max(initial=0) + 2 * np.abs(off).max(initial=0)
    found = np.zeros((len(diagonal), len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            first = k
        cluster = found[:, first:k]
        # Equal eigenvalues are moved apart a little, so that their systems differ.
        shifted = diagonal - (value - (k - first) * 4 * EPSILON * norm)
        vector = random.standard_normal(len(diagonal))
        for _ in range(5):
            vector = solve_tridiagonal(shifted, off, vector / np.abs(vector).max(), EPSILON * norm)
            for _ in range(2):
                vector = vector - cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues and eigenvectors (columns) of a covariance matrix.

    Components without variance, up to rounding, are left out.
    """
    if not len(covariance) or not np.trace(covariance) > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(covariance)))
    values = values[values > len(covariance) * EPSILON * values[0]]
    return values, q @ eigenvectors(diagonal, off, values)


@dataclass
class Whitening:
    """What a fit learned. ``sums`` has the type of the vectors' entries, so whole numbers
    are summed exactly."""

    n: int  # distinct vectors
    sums: np.ndarray  # their sum in each dimension
    values: np.ndarray  # variance of each component
    vectors: np.ndarray  # unit components, one per column
    variance: float  # variance over all dimensions
    identity_error: float = 0.0  # largest deviation of the whitened covariance from identity

    @property
    def scaled(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vectors hold finite numbers only."""
    v = F.col("vector")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where((F.size(v) > 0) & finite)


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(rows: DataFrame, value: str, of_batch) -> np.ndarray:
    """Sum of ``of_batch(vectors)``, a matrix of fixed size, over all vectors.

    Each task adds up its own rows; the tasks' matrices are added row by row in as many
    tasks as Spark shuffles to, and only their sum reaches the driver.
    """
    import pyarrow as pa

    schema = f"row int, entries array<{value}>"

    def batch_of(total):
        lists = pa.array(list(total), pa.list_(pa.int64() if value == "long" else pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), lists], ["row", "entries"])

    def partial(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = of_batch(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield batch_of(total)

    def combined(batches):
        total = {}
        for batch in batches:
            for row, entries in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if len(batch) else ()):
                total[row] = total[row] + entries if row in total else entries.copy()
        if total:
            part = batch_of(np.array(list(total.values())))
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), part.column(1)], ["row", "entries"])

    sums = rows.select("vector").mapInArrow(partial, schema).repartition("row").mapInArrow(combined, schema)
    return np.array([r["entries"] for r in sums.orderBy("row").collect()])


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn the whitening of ``vector``, counting every distinct vector once.

    All vectors must have the same length. The covariance is taken over vectors from
    which the mean is subtracted first, so a mean far from zero costs no precision. The
    driver holds one matrix of dimensions by dimensions, whatever the number of rows.
    """
    element = vectors.schema["vector"].dataType.elementType.typeName()
    value = "long" if element in ("long", "integer", "short", "byte") else "double"
    distinct = stored(vectors.select(F.col("vector").cast(f"array<{value}>").alias("vector")).distinct(), "vectors")
    sums = _added_up(distinct, value, lambda x: np.append(x.sum(0), len(x))[None])
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums, n = sums[0][:-1], int(sums[0][-1])
    mean = sums / n

    def centred(x):
        x = x - mean
        return x.T @ x

    covariance = _added_up(distinct, "double", centred) / n
    values, found = principal_components(covariance, components)
    model = Whitening(n, sums, values, found, float(np.trace(covariance)))
    if len(values):
        scaled = model.scaled

        def whitened(x):
            x = (x - mean) @ scaled
            return x.T @ x

        model.identity_error = float(np.abs(_added_up(distinct, "double", whitened) / n - np.eye(len(values))).max())
    return model


def apply(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``vector`` and ``whitened``, the vector's place along every component."""
    mean, scaled = model.sums / max(model.n, 1), model.scaled

    def projected(batches):
        import pyarrow as pa

        for batch in batches:
            rows = list((_matrix(batch.column(1)) - mean) @ scaled) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.float64()))], [*batch.schema.names, "whitened"])

    fields = vectors.select("id", "vector")
    return fields.mapInArrow(projected, StructType([*fields.schema, StructField("whitened", ArrayType(DoubleType()))]))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Project vectors on their leading principal components, each with variance one.

    One row per usable vector: ``id``, ``vector``, ``whitened`` (up to ``components``
    numbers, by falling variance), ``explained`` (the share of the variance in each
    component), ``n`` (distinct vectors), ``sums`` (their sum in each dimension) and
    ``identity_error`` (largest entry of the covariance of the whitened distinct vectors
    minus the identity).

    Vectors that are null, empty or hold a null or non-finite entry are left out.
    Repeated rows stay, but count once in the fit. Vectors of different lengths can't be
    compared: each length is a space of its own and is whitened by itself. Where all
    vectors are equal, no component has any variance and the lists are empty.
    """
    vectors = usable(rows, id_col, vector_col)
    widths = [r[0] for r in vectors.select(F.size("vector")).distinct().collect()]
    result = None
    for width in sorted(widths) or [0]:
        of_width = vectors.where(F.size("vector") == width)
        model = fit(of_width, components)
        part = apply(of_width, model).select(
            "id", "vector", "whitened",
            F.lit((model.values / (model.variance or 1)).tolist()).cast("array<double>").alias("explained"),
            F.lit(model.n).cast("long").alias("n"),
            F.lit(model.sums.tolist()).cast(vectors.schema["vector"].dataType).alias("sums"),
            F.lit(model.identity_error).alias("identity_error"),
        )
        result = part if result is None else result.unionAll(part)
    return result
