"""Spatial join of query points to nearby indexed points, without a cross join.

A k-d tree built from a sample partitions space into cells with similar row counts. Each query is shuffled
only to cells whose bounding box is within its search radius. To handle skew and keep task sizes bounded, cells
with many points are split into shards, and cells with many queries into salted query buckets (lanes).
The sample affects performance, never results.

Both sides have ``group_no`` (only rows in the same group are compared), ``row_id``, ``features`` and ``value``
(a point's payload or a query's search radius).
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.draws import uniform_choice
from loadlens.functions.sql import array_over, number
from loadlens.operators.batches import (
    Batches,
    map_partitions,
    map_tasks,
    row_slices,
    to_lists,
    to_matrix,
)
from loadlens.operators.local_search import min_box_distances
from loadlens.runtime import parallelism

TASK_ROWS = 1 << 18
_CELL_ROWS = (512, 1 << 16)
_CELL_ROWS_PER_ROOT = 16
_MAX_CELLS = 1 << 17
_SAMPLES_PER_CELL = 16
_MIN_SAMPLES = 4096
_MAX_ROUTED_VALUES = 1 << 21
_RANDOM_COLUMNS = ("lot", "salt", "lane_salt")
_RANDOM_RANGE = 1 << 30
_RECORD_SCHEMA = "group_no int, row_id bigint, features array<double>, value double"


class Points(NamedTuple):
    """The rows from one side of the join, sorted by id."""

    ids: np.ndarray
    x: np.ndarray
    values: np.ndarray


# Destinations for the rows of a batch, as parallel arrays of row index, cell and shard.
CellAssignments = tuple[np.ndarray, np.ndarray, np.ndarray]
Route = Callable[[pa.RecordBatch], CellAssignments]
Kernel = Callable[[Points, Points], Iterable[dict]]


def _repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based number of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (counts.cumsum() - counts)[indices]


@dataclass(frozen=True)
class _Cuts:
    """One k-d tree per group, with its root at index ``group_no``. Cells are leaf nodes, where ``left`` is -1."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def from_sample(cls, samples: list[np.ndarray], leaf_size: float) -> "_Cuts":
        """Bisect each group's sample on the highest-variance axis until leaves hold about ``leaf_size`` points."""
        nodes, pending = [], deque(samples)
        while pending:
            x = pending.popleft()
            if len(x) <= 1.4 * leaf_size or not np.ptp(x, axis=0).any():
                nodes.append((0, 0.0, -1))
                continue
            axis = (x - x[0]).std(axis=0).argmax()
            values = x[:, axis]
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((axis, threshold, len(nodes) + len(pending) + 1))
            pending.extend([x[values <= threshold], x[values > threshold]])
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the cell that contains each row."""
        x = to_matrix(batch["features"])
        node = batch["group_no"].to_numpy().astype(int)
        while len(active_rows := np.flatnonzero(self.left[node] >= 0)):
            parent = node[active_rows]
            node[active_rows] = self.left[parent] + (
                x[active_rows, self.axis[parent]] > self.cut[parent]
            )
        return node


@dataclass(frozen=True)
class PartitionLayout:
    """The k-d trees, with each node's bounding box and minimum row id, and each cell's shard count."""

    cuts: _Cuts
    low: np.ndarray
    high: np.ndarray
    lowest_id: np.ndarray
    shards: np.ndarray

    def portions(self, batches: Iterable[pa.RecordBatch]) -> Batches:
        """Slice batches so that routing uses bounded memory, even if every row is routed to every cell."""
        values_per_row = self.shards[self.cuts.left < 0].sum() * self.low.shape[1]
        return (
            batch[rows]
            for batch in batches
            for rows in row_slices(len(batch), values_per_row, _MAX_ROUTED_VALUES)
        )

    def home(self, batch: pa.RecordBatch) -> CellAssignments:
        """Route each row to one shard of the cell that contains it."""
        cell = self.cuts.locate(batch)
        return np.arange(len(cell)), cell, batch["salt"].to_numpy() % self.shards[cell]

    def in_reach(
        self, batch: pa.RecordBatch, share: float = 1.0, lower_ids_only: bool = False
    ) -> CellAssignments:
        """Route each query to every shard of the cells within ``share`` times its search radius.

        With ``lower_ids_only``, skip cells that have no row id lower than the query's.
        """
        x = to_matrix(batch["features"])
        radius = batch["value"].to_numpy()
        ids = batch["row_id"].to_numpy()
        row = np.arange(len(x))
        node = batch["group_no"].to_numpy().astype(int)
        matches = []
        while len(row):
            is_candidate = (
                min_box_distances(x[row], x[row], self.low[node], self.high[node])
                <= share * radius[row]
            )
            if lower_ids_only:
                is_candidate &= self.lowest_id[node] < ids[row]
            is_leaf = self.cuts.left[node] < 0
            matches.append(np.array([row, node])[:, is_candidate & is_leaf])
            row = row[is_candidate & ~is_leaf]
            left = self.cuts.left[node[is_candidate & ~is_leaf]]
            row = np.tile(row, 2)
            node = np.concatenate([left, left + 1])
        row, cell = np.hstack(matches)
        match_index, shard = _repeat_indices(self.shards[cell])
        return row[match_index], cell[match_index], shard

    def beyond_home(self, batch: pa.RecordBatch, share: float = 1.0) -> CellAssignments:
        """Route like :meth:`in_reach`, excluding the shard assigned by :meth:`home`."""
        row, cell, shard = self.in_reach(batch, share)
        _, home_cell, home_shard = self.home(batch)
        is_other_shard = (cell != home_cell[row]) | (shard != home_shard[row])
        return row[is_other_shard], cell[is_other_shard], shard[is_other_shard]


def _prepare_records(df: DataFrame, key: str) -> DataFrame:
    """Select the task input columns and add independent random values for sampling, sharding and query bucketing."""
    return df.selectExpr(
        "int(group_no) AS group_no",
        "row_id",
        "features",
        "double(value) AS value",
        *(
            f"{uniform_choice(_RANDOM_RANGE, name, 'group_no', key)} AS {name}"
            for name in _RANDOM_COLUMNS
        ),
    )


def _assign_to_tasks(
    batch: pa.RecordBatch, rows: np.ndarray, task_no: np.ndarray
) -> pa.RecordBatch:
    replicated = batch.drop_columns(list(_RANDOM_COLUMNS)).take(rows)
    return replicated.append_column("task_no", pa.array(task_no, pa.int32()))


def _build_layout(points: DataFrame, tree: _Cuts, width: int) -> PartitionLayout:
    """Compute each cell's row count and bounding box, then propagate the boxes up to the internal nodes."""

    def compute_cell_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = tree.locate(batch)
            order = cell.argsort()
            cells, starts, row_counts = np.unique(
                cell[order], return_index=True, return_counts=True
            )
            x = to_matrix(batch["features"])[order]
            ids = batch["row_id"].to_numpy()[order]
            low, high = (
                to_lists(ufunc.reduceat(x, starts))
                for ufunc in (np.minimum, np.maximum)
            )
            lowest_id = np.minimum.reduceat(ids, starts)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "rows": row_counts,
                    "id": lowest_id,
                    "low": low,
                    "high": high,
                }
            )

    schema = (
        "cell bigint, rows bigint, id bigint, low array<double>, high array<double>"
    )
    aggregates = (
        "sum(rows)",
        "min(id)",
        array_over("min(low[{i}])", width),
        array_over("max(high[{i}])", width),
    )
    cell_stats_df = (
        map_partitions(points, compute_cell_stats, schema)
        .groupBy("cell")
        .agg(*map(F.expr, aggregates))
    )

    num_nodes = len(tree.left)
    low = np.full((num_nodes, width), np.inf)
    high = np.full((num_nodes, width), -np.inf)
    lowest_id = np.full(num_nodes, np.iinfo(np.int64).max)
    row_counts = np.ones(num_nodes)
    for cell, *aggregates in cell_stats_df.collect():
        row_counts[cell], lowest_id[cell], low[cell], high[cell] = aggregates
    for node in np.flatnonzero(tree.left >= 0)[::-1]:
        children = slice(tree.left[node], tree.left[node] + 2)
        low[node] = low[children].min(0)
        high[node] = high[children].max(0)
        lowest_id[node] = lowest_id[children].min()
    return PartitionLayout(
        tree, low, high, lowest_id, np.ceil(row_counts / TASK_ROWS).astype(int)
    )


@dataclass(frozen=True)
class Tiles:
    """A spatial index made up of the points and their partition layout."""

    points: DataFrame
    key: str
    rows: int
    layout: PartitionLayout

    @classmethod
    def over(
        cls, points: DataFrame, width: int, num_groups: int = 1, key: str = "row_id"
    ) -> "Tiles":
        """Build the index. The points are scanned several times, so materialize them first if costly to compute.

        The ``key`` column must be unique within a group, both in the points and in later queries. The layout
        depends only on the points, so a search that skips cells returns the same results on any cluster.
        """
        row_count = points.count()
        records_df = _prepare_records(points, key)
        rows_per_cell = max(
            np.clip(_CELL_ROWS_PER_ROOT * math.sqrt(row_count), *_CELL_ROWS),
            row_count / _MAX_CELLS,
        )
        sample_fraction = min(
            max(_SAMPLES_PER_CELL / rows_per_cell, _MIN_SAMPLES / max(row_count, 1)), 1
        )
        sample = (
            records_df.filter(f"lot < {number(sample_fraction * _RANDOM_RANGE)}")
            .select("group_no", "lot", "features")
            .toArrow()
        )
        sample = sample.sort_by("lot")
        x = to_matrix(sample["features"]) if sample.num_rows else np.zeros((0, width))
        tree = _Cuts.from_sample(
            [
                x[sample["group_no"].to_numpy() == group_no]
                for group_no in range(num_groups)
            ],
            sample_fraction * rows_per_cell,
        )
        return cls(records_df, key, row_count, _build_layout(records_df, tree, width))

    def _lanes(self, queries: DataFrame, max_queries: int, route: Route) -> np.ndarray:
        """Return the number of query buckets per cell. Skips the counting pass if all queries fit in one task."""
        layout = self.layout

        def count_queries_per_cell(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in layout.portions(batches):
                cells, counts = np.unique(route(batch)[1], return_counts=True)
                yield pa.record_batch({"cell": cells, "rows": counts})

        query_counts = np.ones(len(layout.shards))
        if max_queries > TASK_ROWS:
            counts_df = map_partitions(
                queries, count_queries_per_cell, "cell bigint, rows bigint"
            )
            for cell, count in counts_df.groupBy("cell").sum("rows").collect():
                query_counts[cell] = count
        return np.ceil(query_counts / layout.shards / TASK_ROWS).astype(int)

    def meet(
        self,
        queries: DataFrame,
        max_queries: int,
        route: Route,
        kernel: Kernel,
        schema: str,
    ) -> DataFrame:
        """Run ``kernel(queries, points)`` on each shard selected by ``route`` and append ``group_no`` to its output.

        ``max_queries`` is an upper bound on the number of queries.
        """
        layout = self.layout
        query_records_df = _prepare_records(queries, self.key)
        bucket_counts = self._lanes(query_records_df, max_queries, route)
        task_counts = np.where(layout.cuts.left < 0, layout.shards * bucket_counts, 0)
        task_offsets = task_counts.cumsum() - task_counts

        def route_to_tasks(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in layout.portions(batches):
                is_query = batch["is_query"].to_numpy(zero_copy_only=False)
                if len(point_batch := batch.filter(~is_query)):
                    _, cell, shard = layout.home(point_batch)
                    row, bucket = _repeat_indices(bucket_counts[cell])
                    yield _assign_to_tasks(
                        point_batch,
                        row,
                        (task_offsets[cell] + shard * bucket_counts[cell])[row]
                        + bucket,
                    )
                if len(query_batch := batch.filter(is_query)):
                    row, cell, shard = route(query_batch)
                    bucket = (
                        query_batch["lane_salt"].to_numpy()[row] % bucket_counts[cell]
                    )
                    yield _assign_to_tasks(
                        query_batch,
                        row,
                        task_offsets[cell] + shard * bucket_counts[cell] + bucket,
                    )

        def run_kernel(table: pa.Table) -> Iterator[pa.RecordBatch]:
            table = table.sort_by("row_id")
            is_query = table["is_query"].to_numpy()
            group_no = table["group_no"][0]
            columns = (
                table["row_id"].to_numpy(),
                to_matrix(table["features"]),
                table["value"].to_numpy(),
            )
            if is_query.any() and not is_query.all():
                for result in kernel(
                    *(
                        Points(*(column[mask] for column in columns))
                        for mask in (is_query, ~is_query)
                    )
                ):
                    batch = pa.record_batch(result)
                    yield batch.append_column(
                        "group_no", pa.repeat(group_no, batch.num_rows)
                    )

        combined_df = self.points.selectExpr("false AS is_query", "*").union(
            query_records_df.selectExpr("true AS is_query", "*")
        )
        routed_df = map_partitions(
            combined_df,
            route_to_tasks,
            f"is_query boolean, {_RECORD_SCHEMA}, task_no int",
        )
        num_partitions = min(
            int(task_counts.sum()),
            max(parallelism(queries), math.ceil((self.rows + max_queries) / TASK_ROWS)),
        )
        return map_tasks(
            routed_df, num_partitions, run_kernel, f"{schema}, group_no int"
        )
