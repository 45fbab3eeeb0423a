"""Whitening of embeddings by the leading eigenvectors of their covariance.

The covariance is never built.  A Jacobi-Davidson search asks Spark for its
products with a few vectors at a time, and each costs one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import read, written

INNER_STEPS = 3
MORE_PAIRS = 12
MOST_STEPS = 200
GATHERED = 8
# A residual of this many rounding errors of the largest eigenvalue counts as zero.
ROUNDING = 32 * np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id and x, floor(scale * component) of each component, all of one width.

    Rows with a null vector or a null or non-finite component are left out;
    shorter vectors are padded with zeros.
    """
    values = F.transform("embedding", lambda v: v.cast("double"))
    usable = vectors.filter(F.col("embedding").isNotNull()
                            & F.forall(values, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    x = F.transform(values, lambda v: F.floor(v * scale).cast("long"))
    return usable.select("vec_id", F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x))).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The rows of the column x."""
    x = batch.column("x")
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _summed(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `partial` over all rows.

    Each task adds up its own rows and hands on one row of sums; a few tasks add
    those, so that the driver gets GATHERED rows, whatever the table's size.
    Sums travel as text, which keeps doubles and long whole numbers exact.
    """
    def add(batches: Iterator[pa.RecordBatch], read_batch: Callable[[pa.RecordBatch], np.ndarray]):
        total = None
        for batch in batches:
            if len(batch):
                part = read_batch(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([[str(v) for v in total.tolist()]])], ["sums"])

    def own(batch: pa.RecordBatch) -> np.ndarray:
        part = partial(_matrix(batch)).ravel()
        return part if part.dtype == float else part.astype(object)

    def handed(batch: pa.RecordBatch) -> np.ndarray:
        return sum(_numbers(x) for x in batch.column("sums").to_pylist())

    sums = rows.select("x").mapInArrow(lambda b: add(b, own), "sums array<string>")
    few = sums.repartition(GATHERED).mapInArrow(lambda b: add(b, handed), "sums array<string>").collect()
    return sum(_numbers(r["sums"]) for r in few)


def _numbers(texts: list[str]) -> np.ndarray:
    """Whole numbers of any size, or doubles if one of the texts is no whole number."""
    if all(t.lstrip("-").isdigit() for t in texts):
        return np.array([int(t) for t in texts], dtype=object)
    return np.array([float(t) for t in texts])


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """The columns of `new`, one after another, free of all earlier ones; dependent ones are dropped."""
    basis = np.hstack(bases) if bases else np.zeros((len(new), 0))
    start = basis.shape[1]
    for column in new.T:
        for _ in range(3):
            size = np.linalg.norm(column)
            if not size:
                break
            column = column / size
            column = column - basis @ (basis.T @ column)
        size = np.linalg.norm(column)
        if size > 0.5:  # after the last pass a true new direction keeps its length
            basis = np.column_stack([basis, column / size])
    return basis[:, start:]


def corrections(product: Product, values: np.ndarray, vectors: np.ndarray, residuals: np.ndarray,
                fixed: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for (I - QQ')(A - value I)(I - QQ') t = -residual, for all pairs side by side.

    Q holds the fixed and the current vectors.  Each Lanczos step multiplies A
    with one vector per pair in a single pass; the small tridiagonal system then
    gives the t of least residual.
    """
    q = np.hstack([fixed, vectors])

    def projected(w: np.ndarray) -> np.ndarray:
        return w - q @ (q.T @ w)

    right = projected(-residuals)
    sizes = np.linalg.norm(right, axis=0)
    bases = [[r / max(s, np.finfo(float).tiny)] for r, s in zip(right.T, sizes)]
    bands = [np.zeros((steps + 1, steps)) for _ in values]
    open_ = {i for i, s in enumerate(sizes) if s > 0}
    for j in range(steps):
        if not open_:
            break
        on = sorted(open_)
        images = product(np.column_stack([bases[i][j] for i in on]))
        for i, image in zip(on, images.T):
            w = projected(image - values[i] * bases[i][j])
            reach = np.linalg.norm(w)
            for k, b in enumerate(bases[i]):
                part = b @ w
                w = w - part * b
                if k >= j - 1:
                    bands[i][k, j] = part
            again = np.column_stack(bases[i])
            w = w - again @ (again.T @ w)
            size = np.linalg.norm(w)
            if size <= 1e-12 * reach:
                open_.discard(i)
                continue
            bands[i][j + 1, j] = size
            bases[i].append(w / size)
    out = []
    for i, basis in enumerate(bases):
        m = min(len(basis), steps)
        band = bands[i][:m + 1, :m]
        goal = np.zeros(len(band))
        goal[0] = sizes[i]
        out.append(np.column_stack(basis[:m]) @ np.linalg.lstsq(band, goal, rcond=None)[0])
    return np.column_stack(out)


def leading_eigenpairs(product: Product, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric positive semidefinite matrix, falling, with unit eigenvectors.

    Jacobi-Davidson: the pairs wanted are read off the matrix's action on a
    small subspace (Rayleigh-Ritz), which grows by the solutions of their
    correction equations.  A leading pair whose residual is down to rounding
    error is locked; the search ends when all are.
    """
    k = min(k, width)
    locked, values = np.zeros((width, 0)), []
    space = _orthonormal(np.random.default_rng(0).standard_normal((width, min(width, k + MORE_PAIRS))))
    for _ in range(MOST_STEPS):
        images = product(space)
        small = space.T @ images
        theta, s = np.linalg.eigh((small + small.T) / 2)
        theta, s = theta[::-1], s[:, ::-1]
        space, images = space @ s, images @ s
        residuals = images - space * theta
        residuals -= locked @ (locked.T @ residuals)
        largest, done = max([*values, *theta]), 0
        while len(values) < k and done < len(theta) and np.linalg.norm(residuals[:, done]) <= ROUNDING * largest:
            values.append(theta[done])
            done += 1
        locked, space = np.hstack([locked, space[:, :done]]), space[:, done:]
        if len(values) == k:
            break
        # pairs beyond those wanted cost no further pass and keep close ones apart
        near = slice(done, done + k - len(values) + MORE_PAIRS)
        t = corrections(product, theta[near], space[:, :near.stop - done], residuals[:, near], locked, INNER_STEPS)
        space = _orthonormal(np.hstack([space[:, :4 * (k + MORE_PAIRS)], t]), locked)
    else:
        raise ArithmeticError(f"eigenvectors not found in {MOST_STEPS} steps")
    order = np.argsort(values)[::-1]
    return np.array(values)[order], locked[:, order]


def whitened(vectors: DataFrame, k: int = 4, scale: float = 256.0) -> DataFrame:
    """Each vector along the first k components of the covariance, scaled to unit variance.

    Columns: vec_id, component (from 1), n, deviation, whitened, explained,
    identity_error.  Means and covariance are taken over the distinct vectors
    of whole numbers floor(scale * x), n of them with sums S.  `deviation` is the
    exact squared length of n * x - S, `explained` the component's share of the
    variance, `identity_error` how far the whitened vectors' covariance is from
    the identity.

    Vectors that are null or hold null or non-finite components are left out;
    shorter ones count as padded with zeros; repeated rows get a result each but
    count once in the fit.  Directions without variance are no components, so
    fewer than k may come, and none where all vectors are equal.  An empty table gives
    an empty result; other columns are ignored.
    """
    rows = whole_vectors(vectors, scale)
    fit = written(rows.select("x").distinct(), "whitening-fit")
    n = fit.count()
    sums = _summed(fit, lambda x: x.sum(axis=0)) if n else np.array([], dtype=object)
    whole, rest = np.array([divmod(int(v), n) for v in sums], dtype=object).reshape(-1, 2).T
    # x - S/n without losing digits: whole numbers first, then the fraction
    whole, fraction = whole.astype(np.int64), np.array([int(r) / n for r in rest], dtype=float)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - fraction

    def product(w: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ w)
        return _summed(fit, partial).reshape(w.shape) / n

    values, axes = np.zeros(0), np.zeros((len(sums), 0))
    trace = float(_summed(fit, lambda x: (centred(x) ** 2).sum(axis=0)).sum()) / n if n else 0.0
    if trace > 0:
        values, axes = leading_eigenpairs(product, len(sums), k)
        found = values > 1e-12 * trace
        values, axes = values[found], axes[:, found]
    scaled = axes / np.sqrt(values)
    error = 0.0
    if len(values):
        means = _summed(fit, lambda x: (centred(x) @ scaled).sum(axis=0)) / n

        def spread(x: np.ndarray) -> np.ndarray:
            z = centred(x) @ scaled - means
            return z.T @ z

        error = float(np.abs(_summed(fit, spread).reshape(len(values), -1) / n - np.eye(len(values))).max())
    explained = values / trace if trace else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = len(values)
        for batch in batches:
            if not len(batch) or not m:
                continue
            x = _matrix(batch)
            # deviation in whole numbers of any size where 64 bits might not hold it
            reach = n * int(np.abs(x).max()) + max(abs(int(s)) for s in sums)
            small = len(sums) * reach ** 2 < 2 ** 63
            away = n * x - sums.astype(np.int64) if small else n * x.astype(object) - sums
            deviation = [str(v) for v in (away ** 2).sum(axis=1)]
            z = centred(x) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), m))),
                 pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))),
                 pa.array(np.repeat(deviation, m), pa.string()), pa.array(z.ravel()),
                 pa.array(np.tile(explained, len(x)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    out = rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        project, "vec_id long, component int, deviation string, whitened double, explained double")
    return out.select("vec_id", "component", F.lit(n).cast("long").alias("n"),
                      F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", "explained",
                      F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings along their four leading components; deviation as a 64-bit number, null beyond it."""
    return whitened(read(spark, base, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
