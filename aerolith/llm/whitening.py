"""Whiten embeddings: project them on their main directions, each scaled to variance one.

Vectors become integers on a fine grid first, so their number, their sums and their distances
from the mean are exact.  Tasks add up the scatter of their centred vectors; only that square
matrix, whose size depends on the dimensions alone, reaches the planning process.  There a
pivoted Cholesky decomposition turns it into a triangular factor, and one-sided Jacobi rotations
make the factor's columns orthogonal: their squared norms are the eigenvalues of the scatter, and
their directions are the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

GRID, SHIFT = 1024, 100_000
LARGEST = 1 << 31  # entries beyond this size are read as this size
COMPONENTS = 8
_ADDED = ["deviation", "whitened"]


@dataclass(frozen=True)
class Whitening:
    """What whitening takes from the vectors that it is fitted on."""
    count: int
    sums: np.ndarray        # of every dimension, over the grid values
    components: np.ndarray  # one unit vector a row, by falling variance
    variances: np.ndarray   # along each component
    total: float            # variance over all dimensions

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total if self.total else self.variances


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """F with ``F @ F.T`` equal to a symmetric positive semidefinite matrix; largest pivots first.

    Rows keep their places, so F is triangular up to their order.  It has as many columns as the
    matrix has rank.
    """
    rest = np.diag(matrix).astype(float)
    factor = np.zeros((len(rest), len(rest)))
    least = rest.max(initial=0.0) * len(rest) * np.finfo(float).eps
    done = np.zeros(len(rest), bool)
    for k in range(len(rest)):
        pivot = int(np.argmax(np.where(done, -np.inf, rest)))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[done] = 0.0
        column[pivot] = np.sqrt(rest[pivot])
        factor[:, k] = column
        rest = rest - column ** 2
        done[pivot] = True
    return factor


def rotated(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns made orthogonal by rotations of two columns at a time.

    All columns pair up in each step, and after a full cycle of steps each pair has met once.
    """
    width = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((width, len(factor)))
    columns[:factor.shape[1]] = factor.T
    places, half = np.arange(width), width // 2
    small = len(factor) * np.finfo(float).eps
    turned = width > 1
    while turned:
        turned = False
        for _ in range(width - 1):
            one, two = places[:half], places[half:][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            use = np.abs(ab) > small * np.sqrt(aa * bb)
            if use.any():
                turned = True
                ratio = (bb - aa)[use] / (2 * ab[use])
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
                cosine = (1 / np.hypot(1.0, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[one[use]] = cosine * a[use] - sine * b[use]
                columns[two[use]] = sine * a[use] + cosine * b[use]
            places = np.concatenate([places[:1], places[-1:], places[1:-1]])
    return columns[:factor.shape[1]].T


def principal(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors, one a row."""
    columns = rotated(cholesky(scatter))
    norm = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norm, kind="stable")
    order = order[norm[order] > 0]
    return norm[order] ** 2, (columns[:, order] / norm[order]).T


def _grid(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows of a vector column, and their entries on the grid."""
    long = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    rows = np.flatnonzero(long)
    entries = pc.list_flatten(column.take(pa.array(rows))).cast(pa.float64())
    values = pc.fill_null(entries, np.nan).to_numpy(zero_copy_only=False).reshape(len(rows), size)
    sound = np.isfinite(values).all(axis=1)
    near = np.clip(values[sound], -LARGEST, LARGEST)
    return rows[sound], np.floor(GRID * near).astype(np.int64) + SHIFT


def _centred(grid: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times the distance of each entry from the mean, as exact integers."""
    return count * grid - sums


def _total(vectors: DataFrame, add, width: int) -> np.ndarray:
    """Sum over all tasks of the (rows, ``width``) matrix that ``add`` makes of each batch of vectors."""
    def partial(batches):
        total = None
        for batch in batches:
            part = add(batch.column(0))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "entries"])

    summed = (vectors.mapInArrow(partial, "row int, entries array<double>")
              .select("row", F.posexplode("entries").alias("at", "entry"))
              .groupBy("row", "at").agg(F.sum("entry").alias("entry")).toArrow())
    result = np.zeros((width, width))
    result[summed["row"].to_numpy(), summed["at"].to_numpy()] = summed["entry"].to_numpy()
    return result


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the usable vectors of the commonest length (of the longest, if several are)."""
    def partial(batches):
        counts: dict[int, int] = {}
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column(0)
            for size in pc.unique(pc.list_value_length(column)).drop_null().to_pylist():
                _, grid = _grid(column, size)
                if size and len(grid):
                    counts[size] = counts.get(size, 0) + len(grid)
                    sums[size] = sums.get(size, 0) + grid.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64()),
             pa.array(list(sums.values()), pa.list_(pa.int64()))], ["size", "n", "sums"])

    by_place = (vectors.mapInArrow(partial, "size int, n long, sums array<bigint>")
                .select("size", "n", F.posexplode("sums").alias("at", "sum"))
                .groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")))
    best = (by_place.groupBy("size").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "sum"))).alias("sums"))
            .orderBy(F.desc("n"), F.desc("size")).first())
    return (best.n, np.array([s["sum"] for s in best.sums], np.int64)) if best else (0, np.zeros(0, np.int64))


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn means, components and variances from all usable vectors of a table.

    Each entry c counts as ``floor(1024 * c) + 100000``.  Null vectors, those that hold a null or
    an entry that is no finite number, and those of another length than most are left out.
    Directions without any variance are no components, so there can be fewer than asked for.
    """
    column = vectors.select(F.col(vector).cast("array<double>"))
    count, sums = _sums(column)
    width = len(sums)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)

    def scatter(entries):
        centred = _centred(_grid(entries, width)[1], count, sums) / count
        return centred.T @ centred

    covariance = _total(column, scatter, width) / count
    values, directions = principal(covariance)
    return Whitening(count, sums, directions[:components], values[:components], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Usable rows with ``whitened`` (one value for each component) and ``deviation``.

    ``deviation`` is the squared distance from the mean on the grid, times the squared number of
    fitted vectors: an exact integer, null where 64 bits can't hold it.  Input columns of those
    names are replaced.  The same rows are left out as in ``fit``; repeated rows all stay.
    """
    names = [c for c in vectors.columns if c not in _ADDED]
    rows = vectors.select(F.struct(*names).alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    width, scale = len(model.sums), np.sqrt(model.variances)

    def project(batches):
        for batch in batches:
            at, grid = _grid(batch.column("vector"), width) if width else (np.zeros(0, np.int64), np.zeros((0, 0), np.int64))
            if not len(at):
                continue
            centred = _centred(grid, model.count, model.sums)
            whitened = centred / model.count @ model.components.T / scale
            too_large = (centred.astype(float) ** 2).sum(axis=1) > 2.0 ** 62
            deviation = (centred ** 2).sum(axis=1)
            for i in np.flatnonzero(too_large):
                exact = sum(int(x) ** 2 for x in centred[i])
                deviation[i], too_large[i] = (exact, False) if exact < 2 ** 63 else (0, True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(at)), pa.array(deviation, mask=too_large),
                 pa.array(list(whitened), pa.list_(pa.float64()))], ["row", *_ADDED])

    schema = StructType([rows.schema["row"]]).add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    return rows.mapInArrow(project, schema).select(*[F.col("row").getField(c).alias(c) for c in names], *_ADDED)


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    width, scale = len(model.sums), np.sqrt(model.variances)
    if not len(scale):
        return 0.0

    def scatter(entries):
        whitened = _centred(_grid(entries, width)[1], model.count, model.sums) / model.count @ model.components.T / scale
        return whitened.T @ whitened

    covariance = _total(vectors.select(F.col(vector).cast("array<double>")), scatter, len(scale)) / model.count
    return float(np.abs(covariance - np.eye(len(scale))).max())


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector and component: the whitened value, the share of variance, and how exact the whitening is."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = fit(vectors)
    error = identity_error(vectors, model)
    explained = F.array(*[F.lit(float(x)) for x in model.explained]) if len(model.explained) else F.array().cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
