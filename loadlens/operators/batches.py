"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.runtime import ship_package

Batches = Iterator[pa.RecordBatch]


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column with one scalar, list or nested list per first-axis index."""
    column = pa.array(values.ravel())
    for size in values.shape[:0:-1]:
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, size, dtype=np.int32), column
        )
    return column


@cache
def _freeze_worker_gc() -> None:
    """Exempt a worker's loaded modules from the full garbage collection that Spark runs after every task.

    Traversing them takes longer than a short task itself.
    """
    gc.freeze()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Ship this package to the workers and apply ``func`` with ``mapInArrow``, skipping empty batches."""
    ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        _freeze_worker_gc()
        yield from func(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(process_partition, schema)


def map_tasks(
    df: DataFrame,
    partitions: int,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by ``task_no`` and apply ``func`` to each group. The caller must bound the group size.

    Task numbers are assigned to partitions round-robin, which balances a few tasks better than hash partitioning.
    """
    ship_package(df.sparkSession)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        yield from func(pa.Table.from_batches(list(batches)))

    return (
        df.repartitionById(max(partitions, 1), "task_no")
        .groupBy("task_no")
        .applyInArrow(process_group, schema)
    )


def with_computed(
    df: DataFrame,
    name: str,
    func: Callable[[np.ndarray], np.ndarray],
    array_expr: str,
    dtype: str = "array<double>",
) -> DataFrame:
    """Add a column of type ``dtype`` by applying ``func`` to each batch of ``array_expr`` as a matrix."""
    ship_package(df.sparkSession)

    @F.arrow_udf(dtype)
    def compute_batch(vectors: pa.Array) -> pa.Array:
        return to_lists(func(to_matrix(vectors)))

    return df.withColumn(name, compute_batch(F.expr(array_expr)))


def distance_factors(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return factors such that ``left @ right.T`` gives the squared distances between rows of ``x`` and ``y``."""
    a, b = x - y[0], y - y[0]
    left = np.column_stack([a, np.einsum("ij,ij->i", a, a), np.ones(len(a))])
    return left, np.column_stack([-2 * b, np.ones(len(b)), np.einsum("ij,ij->i", b, b)])


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows of ``x`` and ``y`` with one matrix product.

    Rounding error is bounded by :func:`distance_slack`, so identical rows may not give exactly 0.
    """
    left, right = distance_factors(x, y)
    return left @ right.T


def distance_slack(x: np.ndarray, y: np.ndarray) -> float:
    """Return a conservative upper bound on the rounding error of :func:`squared_distances`."""
    value_range = max(x.max(), y.max()) - min(x.min(), y.min())
    return 1e-14 * (x.shape[1] * value_range) ** 2


def row_slices(num_rows: int, num_cols: int, cells: int = 1 << 18) -> Iterator[slice]:
    """Generate row slices that split a matrix into chunks of up to roughly ``cells`` entries."""
    step = max(cells // max(num_cols, 1), 8)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    half_sq_norms = (centres * centres).sum(axis=1) / 2
    chunks = [
        (points[rows] @ centres.T - half_sq_norms).argmax(axis=1)
        for rows in row_slices(len(points), len(centres))
    ]
    return np.concatenate(chunks).astype(np.int32)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum each column of ``values`` by group id, returning one row per group."""
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert scores to probabilities with a numerically stable softmax along ``axis``."""
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axis, keepdims=True)
