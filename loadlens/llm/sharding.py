"""Size-balanced sharding that never splits a group, using minimax contiguous partitioning.

Groups are sorted by hash and assigned cumulative offsets. A binary search finds the smallest capacity at which
greedy packing needs no more than the requested number of shards, and boundaries are chosen for that capacity.
The offset table stays in Spark. The driver only looks up the group at the end of each shard, fetching small pages
around those offsets.
"""

import math
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.frames import named, pack, text_or_empty, unpack, with_start_offset
from loadlens.runtime import materialize_table, parallelism

ROW_OVERHEAD = 16
PAGE_GROUPS = 16_384
_PREFETCH_SHARDS = 64
_CACHED_EDGES = 8_000_000


def stored_size(text_col: str = "text") -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text length plus a fixed overhead."""
    return F.octet_length(text_or_empty(text_col)).cast("long") + ROW_OVERHEAD


def _format_long_literals(values: Sequence[int]) -> str:
    return ", ".join(f"{value}L" for value in values)


class _GroupOffsets:
    """Cumulative offsets of the groups with a positive size, as a table of ``key``, ``start`` and ``size``."""

    def __init__(self, groups: DataFrame):
        groups = groups.filter("size > 0").select("key", "size")
        stats = groups.selectExpr(
            "count(*)", "nvl(sum(size), 0)", "nvl(min(size), 1)", "nvl(max(size), 0)"
        )
        self.count, self.total, min_size, self.largest = stats.first()
        self.table = materialize_table(
            with_start_offset(groups, F.col("size"), F.lit(self.count))
        )
        self._page_size = (
            PAGE_GROUPS * min_size
        )  # At most PAGE_GROUPS + 1 groups can overlap a page of this size.
        self._pages: dict[int, array] = {}

    def group_at(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the start and end of the group containing ``offset``, prefetching at intervals of ``stride``."""
        page = offset // self._page_size
        if page not in self._pages:
            prefetch_pages = (
                (offset + step * stride) // self._page_size
                for step in range(_PREFETCH_SHARDS)
            )
            self._read(
                {
                    neighbour
                    for centre in prefetch_pages
                    for neighbour in (centre - 1, centre, centre + 1)
                }
            )
        boundaries = self._pages[page]
        end_idx = bisect_right(boundaries, offset)
        return boundaries[end_idx - 1], boundaries[end_idx]

    def _read(self, pages: set[int]) -> None:
        if sum(map(len, self._pages.values())) > _CACHED_EDGES:
            self._pages.clear()
        missing_pages = _format_long_literals(sorted(pages - self._pages.keys()))
        first_page = f"(start div {self._page_size})"
        last_page = f"((start + size - 1) div {self._page_size})"
        page_expr = f"explode(filter(array({missing_pages}), page -> {first_page} <= page AND page <= {last_page})) AS page"
        page_groups = self.table.filter(
            f"{first_page} IN ({missing_pages}) OR {first_page} < {last_page}"
        ).selectExpr("start", "size", page_expr)
        boundaries = F.expr(
            "array_append(sort_array(collect_list(start)), max(start + size))"
        )
        self._pages.update(
            (page, array("q", offsets))
            for page, offsets in page_groups.groupBy("page").agg(boundaries).collect()
        )


def _fits_in_shards(offsets: _GroupOffsets, shards: int, capacity: int) -> bool:
    """Return whether greedy packing fits all groups into ``shards`` shards of the given capacity."""
    assigned_size = 0
    for remaining_shards in range(shards, 0, -1):
        if offsets.total - assigned_size <= capacity:
            return True
        if offsets.total - assigned_size > remaining_shards * capacity:
            break
        assigned_size = offsets.group_at(assigned_size + capacity, capacity)[0]
    return False


def _find_min_capacity(offsets: _GroupOffsets, shards: int) -> int:
    """Find the minimum capacity by exponential search, which limits page reads, followed by binary search."""
    low = max(-(-offsets.total // shards), offsets.largest)
    high = low
    step = 4 * offsets.total // offsets.count
    while not _fits_in_shards(offsets, shards, high):
        low, high, step = high + 1, high + step, 2 * step
    return low + bisect_left(
        range(low, high),
        True,
        key=lambda capacity: _fits_in_shards(offsets, shards, capacity),
    )


def _find_shard_boundaries(
    offsets: _GroupOffsets, shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard after the first, balancing sizes within the capacity limit.

    Filling every shard to capacity would leave the last ones empty whenever one large group sets the capacity.
    """
    min_starts = [offsets.total]
    for _ in range(shards - 1):
        overflow = min_starts[-1] - capacity
        min_starts.append(
            offsets.group_at(overflow - 1, -capacity)[1] if overflow > 0 else 0
        )
    oversized = offsets.table.filter(
        F.col("size") > offsets.total // shards
    ).collect()  # Fewer rows than shards.

    boundaries, assigned_size = [], 0
    for remaining_shards in range(shards, 1, -1):
        remaining_oversized = [
            group["size"] for group in oversized if group["start"] >= assigned_size
        ]
        target_size = (offsets.total - assigned_size - sum(remaining_oversized)) // max(
            remaining_shards - len(remaining_oversized), 1
        )
        target_end = min(assigned_size + min(target_size, capacity), offsets.total - 1)
        start, end = offsets.group_at(target_end, target_size)
        include_group = start == assigned_size or (
            end - target_end < target_end - start and end - assigned_size <= capacity
        )
        assigned_size = max(
            end if include_group else start, min_starts[remaining_shards - 1]
        )
        if assigned_size == offsets.total:
            break
        boundaries.append(assigned_size)
    return boundaries


def _find_boundary_keys(groups: DataFrame, shards: int) -> list[int]:
    """Return the first group key of each shard after the first."""
    offsets = _GroupOffsets(groups)
    boundaries = (
        _find_shard_boundaries(offsets, shards, _find_min_capacity(offsets, shards))
        if offsets.count
        else []
    )
    return sorted(
        group["key"]
        for group in offsets.table.filter(F.col("start").isin(boundaries)).collect()
    )


def _lookup_shard(key: Column, boundary_keys: Sequence[int]) -> Column:
    """Return the shard index by binary search: the number of sorted boundary keys that are at most ``key``."""
    if not boundary_keys:
        return F.lit(0)
    keys = F.expr(f"array({_format_long_literals(boundary_keys)})")
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(boundary_keys).bit_length()))]
    )

    def advance(idx: Column, step: Column) -> Column:
        return F.when(F.get(keys, idx + step - 1) <= key, idx + step).otherwise(idx)

    return F.aggregate(steps, F.lit(0), advance)


def assign_shards(
    rows: DataFrame, shards: int, size: Column, group: Column, id_col: str = "doc_id"
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's zero-based position within its shard.

    Rows with equal ``group`` values share a shard, and the largest shard is as small as the group order allows.
    Slots are ordered by a hash of the id, which shuffles each shard and spreads a large group over many tasks.

    A null or negative size counts as 0, and null is treated as a regular group. Rows with null or duplicate ids each
    get a slot. With too few groups the last shards stay empty, and empty input returns no rows. The input is
    scanned three times, so materialize it first if it is expensive to compute.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    packed_df = pack(
        rows,
        size=F.greatest(size.cast("long"), F.lit(0)),
        group_key=F.xxhash64(group),
        key=F.xxhash64(named(id_col), group),
    )
    totals = [F.sum("size").alias("size"), F.count("*").alias("rows")]
    groups = materialize_table(
        packed_df.groupBy(F.col("group_key").alias("key")).agg(*totals)
    )
    rows_per_shard = math.ceil((groups.agg(F.sum("rows")).first()[0] or 0) / shards)
    sharded_df = packed_df.select(
        "row",
        "key",
        _lookup_shard(F.col("group_key"), _find_boundary_keys(groups, shards)).alias(
            "shard"
        ),
    )
    indexed_df = with_start_offset(
        sharded_df, F.lit(1), F.lit(rows_per_shard), by=["shard"]
    )
    return unpack(indexed_df.withColumnRenamed("start", "slot"), "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> None:
    """Write documents as Parquet, partitioned into ``shard=N`` directories. Identical texts share a shard.

    Tasks write equal numbers of rows, so a shard skewed by a heavily duplicated text spans several files. Reading
    the files in name order returns the rows in slot order.
    """
    sharded_df = assign_shards(
        docs, shards, stored_size(text_col), text_or_empty(text_col), id_col
    )
    partitioned_df = sharded_df.repartitionByRange(
        max(shards, parallelism(docs)), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
