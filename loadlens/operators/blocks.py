"""Rows packed into matrix blocks, for iterative algorithms that scan the same data many times.

Packing costs one shuffle. Each later pass reads whole matrices, reduces each to a small summary such as
a gradient or a histogram, and merges the summaries. Only summaries are collected to the driver.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, starmap
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loadlens.functions.draws import uniform_choice
from loadlens.operators.batches import Batches, map_partitions, map_tasks, to_matrix
from loadlens.runtime import materialize, parallelism

_SMALL_BLOCK_ROWS = 4_096
_FULL_BLOCK_ROWS = 32_768
_BLOCKS_PER_WAVE = 8
_BLOCKS_PER_PARTITION = 32
_MERGE_FAN_IN = 16
_SUMMARY_SCHEMA = "source_no int, summary binary"


class Block(NamedTuple):
    """Rows as matrices. A packed block is a random subset sorted by id. ``weights`` has one column per fit."""

    number: int
    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray | None
    weights: np.ndarray | None

    def training(self, fit_no: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the training rows for fit ``fit_no``."""
        indices = np.flatnonzero(self.weights[:, fit_no] > 0)
        return indices, self.weights[indices, fit_no].astype(float)


Summarise = Callable[[Block], Any]
Merge = Callable[[Any, Any], Any]


def merge_with(combine: Merge) -> Merge:
    """Build a merge function that applies ``combine`` recursively to lists and dicts of matching structure."""

    def merge(left: Any, right: Any) -> Any:
        if isinstance(left, dict):
            return {key: merge(value, right[key]) for key, value in left.items()}
        if isinstance(left, list | tuple):
            return [merge(*pair) for pair in zip(left, right, strict=True)]
        return combine(left, right)

    return merge


add = merge_with(lambda left, right: left + right)


def summarise_in_slices(summarise: Summarise) -> Summarise:
    """Wrap ``summarise`` to sum over small row slices, for intermediate matrices much wider than the features."""

    def summarise_slices(block: Block) -> Any:
        slices = (
            slice(start, start + _SMALL_BLOCK_ROWS)
            for start in range(0, len(block.ids), _SMALL_BLOCK_ROWS)
        )
        return reduce(
            add,
            (
                summarise(Block(block.number, *(column[rows] for column in block[1:])))
                for rows in slices
            ),
        )

    return summarise_slices


def _block_count(rows: int, full_rows: int) -> int:
    """Choose the number of blocks from row counts alone, so that fit results do not depend on cluster size."""
    full_waves = math.ceil(rows / (full_rows * _BLOCKS_PER_WAVE))
    return max(
        min(math.ceil(rows / _SMALL_BLOCK_ROWS), full_waves * _BLOCKS_PER_WAVE), 2
    )


def as_block(number: int, rows: pa.Table | pa.RecordBatch) -> Block:
    """Build a block from the Arrow columns ``row_id``, ``features`` and optionally ``label`` and ``uses``."""
    return Block(
        number,
        rows["row_id"].to_numpy(),
        to_matrix(rows["features"]),
        rows["label"].to_numpy() if "label" in rows.column_names else None,
        to_matrix(rows["uses"]) if "uses" in rows.column_names else None,
    )


def _pack(table: pa.Table) -> Iterator[pa.RecordBatch]:
    block = as_block(table["task_no"][0].as_py(), table.sort_by("row_id"))
    yield pa.record_batch({"block": [pickle.dumps(block)]})


def _unpack(batches: Batches) -> Iterator[Block]:
    return (
        pickle.loads(pickled.as_buffer())
        for batch in batches
        for pickled in batch["block"]
    )


def _summary_row(source_no: int, summary: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"source_no": np.int32([source_no]), "summary": [pickle.dumps(summary)]}
    )


def _merged(summaries: pa.Table, merge: Merge) -> Any:
    merge_order = np.argsort(summaries["source_no"].to_numpy())
    return reduce(
        merge, (pickle.loads(summaries["summary"][i].as_buffer()) for i in merge_order)
    )


def _reduce(
    df: DataFrame,
    partitions: int,
    read: Callable[[Batches], Iterator[Block]],
    summarise: Summarise,
    merge: Merge,
) -> Any:
    """Summarise each partition's blocks, then tree-reduce the partition summaries in a deterministic order."""

    def summarise_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        blocks = read(batches)
        if first_block := next(blocks, None):
            summary = reduce(merge, map(summarise, blocks), summarise(first_block))
            yield _summary_row(TaskContext.get().partitionId(), summary)

    def merge_group(table: pa.Table) -> Iterator[pa.RecordBatch]:
        yield _summary_row(table["task_no"][0].as_py(), _merged(table, merge))

    summaries = map_partitions(df, summarise_partition, _SUMMARY_SCHEMA)
    while partitions > _MERGE_FAN_IN:
        partitions = math.ceil(partitions / _MERGE_FAN_IN)
        grouped = summaries.selectExpr(
            "*", f"int(source_no div {_MERGE_FAN_IN}) AS task_no"
        )
        summaries = map_tasks(grouped, partitions, merge_group, _SUMMARY_SCHEMA)
    return _merged(summaries.toArrow(), merge)


def reduce_rows(df: DataFrame, summarise: Summarise, merge: Merge = add) -> Any:
    """Reduce a non-empty DataFrame in one pass, one block per batch, without shuffling or materializing its rows."""
    return _reduce(
        df,
        df.rdd.getNumPartitions(),
        lambda batches: starmap(as_block, enumerate(batches)),
        summarise,
        merge,
    )


@dataclass(frozen=True)
class Blocks:
    """A table materialized in shared storage as blocks of bounded size."""

    packed: DataFrame
    partitions: int
    rows: int
    bundle: int = 0

    @classmethod
    def pack(
        cls, df: DataFrame, rows: int | None = None, full_rows: int | None = None
    ) -> "Blocks":
        """Pack rows with a unique ``row_id``, ``features`` and optionally ``label`` and ``uses`` into blocks.

        ``full_rows`` overrides the default target block size, beyond which more blocks are created.
        """
        rows = df.count() if rows is None else rows
        num_blocks = _block_count(rows, full_rows or _FULL_BLOCK_ROWS)
        # Align partitions with the core count: a single extra task would double the duration of every pass.
        cores = parallelism(df)
        partitions = min(
            num_blocks, cores * math.ceil(num_blocks / (cores * _BLOCKS_PER_PARTITION))
        )
        assigned = df.selectExpr(
            "*", f"{uniform_choice(num_blocks, 'block', 'row_id')} AS task_no"
        )
        return cls(
            materialize(map_tasks(assigned, partitions, _pack, "block binary")),
            partitions,
            rows,
        )

    def flat_map(
        self, func: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and flatten the results into a DataFrame."""
        return map_partitions(
            self.packed,
            lambda batches: (
                result for block in _unpack(batches) for result in func(block)
            ),
            schema,
        )

    def flat_map_joined(
        self, func: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Like :meth:`flat_map`, but concatenate each partition's blocks first. Requires labelled blocks."""

        def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            if columns := list(zip(*_unpack(batches))):
                yield from func(Block(columns[0][0], *map(np.concatenate, columns[1:])))

        return map_partitions(self.packed, process_partition, schema)

    def converted(
        self,
        convert: Callable[[Any], Any],
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "Blocks":
        """Apply ``convert`` to each block and store the results, which later passes read in place of the blocks."""

        def convert_block(block: Any) -> list[pa.RecordBatch]:
            return [pa.record_batch({"block": [pickle.dumps(convert(block))]})]

        return replace(self, packed=store(self.flat_map(convert_block, "block binary")))

    def in_bundles(self, size: int) -> "Blocks":
        """Return a copy whose :meth:`reduce` summarises tuples of up to ``size`` blocks from the same partition."""
        return replace(self, bundle=size)

    def reduce(self, summarise: Summarise, merge: Merge = add) -> Any:
        """Summarise every block and merge the summaries in a single pass."""
        if not self.rows:
            raise ValueError("There are no rows to fit on.")
        size = self.bundle
        read = (lambda batches: batched(_unpack(batches), size)) if size else _unpack
        return _reduce(self.packed, self.partitions, read, summarise, merge)
