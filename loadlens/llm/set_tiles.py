"""Pairwise comparison of the shingle sets in each cell (candidate bucket), using tiles of bounded size.

A cell that exceeds the tile size is hash-partitioned into blocks, and each pair of blocks forms a tile. Members
already known to be connected are marked ``settled``. They go into separate blocks that are never compared with each
other, so the cost of a near-duplicate cluster is its size times the number of other members, not its size squared.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.shingles import JaccardSimilarity, overlap_bounds, overlaps
from loadlens.operators.batches import Batches, map_partitions
from loadlens.operators.components import connected_components, union_pairs
from loadlens.operators.joins import join_group_stats
from loadlens.runtime import create_empty_df, materialize_table, parallelism

TILE_SIDE = 512
TILE_SIDE_BYTES = 4 << 20
CROWDED_BLOCKS = 3
LINKS_SCHEMA = "one long, other long, links long"

_BYTES_PER_TASK = 32 << 20
_SPANNING_ROUNDS = 3
_TRIAL_CELLS = 2
_TRIAL_SHUFFLES = 2
_TRIAL_GROUPS_PER_BLOCK = 4
_TILE_KEY = ["cell", "row_block", "column_block"]


class ComparisonMode(Enum):
    """What a comparison computes. ``CANDIDATES`` needs signatures as payloads; other modes need sorted shingles."""

    CANDIDATES = auto()
    CLASSES = auto()
    COUNTS = auto()


def _find_spanning_pairs(
    is_similar: Callable, num_sets: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the indices of a subset of the similar pairs that yields the same connected components.

    As in Boruvka's algorithm, each component tests one or two pairs per round. Pairs that end up in the same
    component are skipped, and any remaining after the last round are all tested.
    """
    roots = np.arange(num_sets)
    pending = np.arange(len(left))
    matches = []
    for _ in range(_SPANNING_ROUNDS):
        selected = np.full((2, num_sets), -1)
        selected[0, roots[left[pending]]] = selected[1, roots[right[pending]]] = pending
        tested = np.unique(selected[selected >= 0])
        matches.append(tested[is_similar(left[tested], right[tested])])
        roots = union_pairs(roots, left[matches[-1]], right[matches[-1]])
        pending = np.delete(pending, np.searchsorted(pending, tested))
        pending = pending[roots[left[pending]] != roots[right[pending]]]
    return np.concatenate(
        [*matches, pending[is_similar(left[pending], right[pending])]]
    )


def _link_tile(
    likeness: JaccardSimilarity,
    goal: ComparisonMode,
    tile_key: tuple,
    members: list[tuple],
) -> Iterator[tuple[int, int, int]]:
    """Yield the node, component root and similar-document count of each set that has a match in the tile."""
    _, row_block, column_block = tile_key
    *metadata, payloads = list(zip(*members, strict=True))[len(tile_key) :]
    blocks, at_home, nodes, copies, sizes = map(np.array, metadata)
    rows = np.flatnonzero(blocks == row_block)
    columns = np.flatnonzero(blocks == column_block)
    if len(members) < 2 or not (len(rows) and len(columns) and at_home.any()):
        return
    arrays = [np.frombuffer(payload, np.uint64) for payload in payloads]
    bitmaps = (
        arrays
        if goal is ComparisonMode.CANDIDATES
        else [likeness.bitmap(shingles, fineness=4) for shingles in arrays]
    )
    is_candidate = likeness.reached(
        overlap_bounds(bitmaps, sizes, rows, columns),
        sizes[rows, None] + sizes[columns],
    )
    is_candidate &= at_home[rows, None] | at_home[columns]
    row_idx, col_idx = np.nonzero(
        is_candidate & (rows[:, None] < columns)
        if row_block == column_block
        else is_candidate
    )
    left, right = rows[row_idx], columns[col_idx]

    def is_similar(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        return likeness.reached(
            overlaps(arrays, left_idx, right_idx), sizes[left_idx] + sizes[right_idx]
        )

    if goal is not ComparisonMode.CANDIDATES:
        verify_all = goal is ComparisonMode.COUNTS or len(left) <= len(nodes)
        matches = (
            is_similar(left, right)
            if verify_all
            else _find_spanning_pairs(is_similar, len(nodes), left, right)
        )
        left, right = left[matches], right[matches]
    if len(left):
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = union_pairs(np.arange(len(nodes)), left, right)
        yield from np.column_stack([nodes, nodes[roots], link_counts.astype(np.int64)])[
            link_counts > 0
        ].tolist()


def _link_tiles(
    likeness: JaccardSimilarity, goal: ComparisonMode, batches: Batches
) -> Iterator[pa.RecordBatch]:
    columns = (
        [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
        for batch in batches
    )
    tiles = groupby(
        (member for batch in columns for member in zip(*batch, strict=True)),
        itemgetter(0, 1, 2),
    )
    links = (
        link
        for tile_key, members in tiles
        for link in _link_tile(likeness, goal, tile_key, list(members))
    )
    for chunk in batched(links, 1 << 14):
        yield pa.record_batch(list(np.array(chunk).T), ["one", "other", "links"])


def label_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every linked ``node``."""
    edges = (
        links.filter("one != other")
        .selectExpr("0 AS group_no", "one", "other")
        .distinct()
    )
    return connected_components(edges).drop("group_no")


@dataclass(frozen=True)
class _TileLayout:
    """Materialized ``members``, plus ``counted``, which adds each cell's ``blocks`` and ``open_blocks`` counts.

    ``shuffled_bytes`` is an upper bound on the total tile size. ``crowded_bytes`` is the part due to skewed cells.
    """

    members: DataFrame
    counted: DataFrame
    shuffled_bytes: float
    crowded_bytes: float


@dataclass(frozen=True)
class SetTiles:
    """Similarity self-join over members: rows of ``cell``, ``tag``, ``n_shingles``, ``at_home`` and optional ``node``.

    Two members of a cell are compared if at least one has ``at_home`` set. ``load`` returns ``tag``, ``n_shingles``,
    ``node``, ``copies`` and ``payload`` for at least the given members. In each output row, ``one`` is connected to
    ``other`` and similar to ``links`` documents. These counts sum to the node's full total only in ``COUNTS`` mode.
    """

    likeness: JaccardSimilarity
    goal: ComparisonMode
    load: Callable[[DataFrame], DataFrame]

    def compare(self, members: DataFrame) -> DataFrame:
        """Return the links between members, skipping pairs where both have the required ``settled`` column set."""
        return self._link(self._lay_out(members))

    def connect(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return enough links to recover all components. ``sets`` maps ``tag`` and ``n_shingles`` to ``node``.

        A trial pass compares skewed cells in small random groups, which is enough to connect a dense cluster. The
        largest component of each such cell is then marked settled, and all remaining pairs are compared.
        """
        layout = self._lay_out(members.withColumn("settled", F.lit(False)))
        if not layout.crowded_bytes:
            return self._link(layout)
        is_skewed = F.col("blocks") > CROWDED_BLOCKS
        skewed_df = layout.counted.filter(is_skewed)
        regular_df = layout.counted.filter(~is_skewed)
        trial_bytes = (layout.shuffled_bytes - layout.crowded_bytes) * _TRIAL_SHUFFLES
        trial_layout = replace(
            layout,
            counted=self._trial_hands(skewed_df).union(regular_df),
            shuffled_bytes=trial_bytes,
        )
        trial_links = materialize_table(self._link(trial_layout))

        labeled_sets = sets.select("tag", "n_shingles", "node").join(
            label_components(trial_links), "node", "left"
        )
        components = labeled_sets.selectExpr(
            "tag", "n_shingles", "node", "nvl(component, node) AS part"
        )
        labeled_members = (
            skewed_df.select("cell", "tag", "n_shingles", "at_home")
            .join(components, ["tag", "n_shingles"])
            .distinct()
        )
        return trial_links.union(
            self.compare(self._settle_largest(materialize_table(labeled_members)))
        )

    @staticmethod
    def _trial_hands(skewed_df: DataFrame) -> DataFrame:
        """Hash each set into trial groups in its first few cells, with several seeds. Similar sets tend to share these cells.

        A trial group is a fraction of a block, so it is treated as a single tile without computing its size.
        """
        ranked = skewed_df.withColumn(
            "place", F.row_number().over(Window.partitionBy("tag").orderBy("cell"))
        )
        replicated = ranked.filter(f"place <= {_TRIAL_CELLS}").selectExpr(
            "*", f"explode(sequence(1, {_TRIAL_SHUFFLES})) deal"
        )
        group_expr = f"xxhash64(cell, deal, pmod(xxhash64(cell, deal, tag), blocks * {_TRIAL_GROUPS_PER_BLOCK}))"
        cell_cols = {
            "cell": F.expr(group_expr),
            "at_home": F.lit(True),
            "blocks": F.lit(1),
            "open_blocks": F.lit(1),
        }
        return replicated.withColumns(cell_cols).select(*skewed_df.columns)

    @staticmethod
    def _settle_largest(labeled_members: DataFrame) -> DataFrame:
        """Return the members of cells with multiple components, marking each cell's largest component as settled."""
        sizes = labeled_members.groupBy("cell", "part").agg(F.count("*").alias("size"))
        largest = F.max(F.struct("size", "part")).alias("largest")
        unresolved_cells = (
            sizes.groupBy("cell")
            .agg(largest, F.sum("size").alias("sets"))
            .filter("largest.size < sets")
        )
        unresolved_members = join_group_stats(
            labeled_members, unresolved_cells, ["cell"], "sets", spread_by="tag"
        )
        return unresolved_members.withColumn(
            "settled", F.expr("part = largest.part")
        ).drop("part", "largest", "sets")

    def _lay_out(self, members: DataFrame) -> _TileLayout:
        members = materialize_table(members)
        payload_bytes = F.col("n_shingles") * (
            0.5 if self.goal is ComparisonMode.CANDIDATES else 8
        )
        reserved_bytes = F.greatest(payload_bytes, F.lit(TILE_SIDE_BYTES / TILE_SIDE))
        settled = F.col("settled")

        def sum_if(value: Column, condition: Column) -> Column:
            return F.sum(F.when(condition, value).otherwise(0))

        def count_blocks(condition: Column) -> Column:
            return F.least(
                F.ceil(sum_if(reserved_bytes, condition) / TILE_SIDE_BYTES),
                F.count_if(condition),
            ).cast("int")

        open_blocks = count_blocks(~settled)
        blocks = count_blocks(~settled) + count_blocks(settled)
        volume = (
            sum_if(payload_bytes + 64, ~settled) * blocks
            + sum_if(payload_bytes + 64, settled) * open_blocks
        )
        cell_stats = members.groupBy("cell").agg(
            F.count("*").alias("sets"),
            blocks.alias("blocks"),
            open_blocks.alias("open_blocks"),
            volume.alias("volume"),
        )
        split_cells = materialize_table(cell_stats.filter("blocks > 1"))
        volumes = split_cells.select("volume", "blocks").union(
            members.filter(~settled).select(payload_bytes + 64, F.lit(1))
        )
        sums = F.sum("volume"), sum_if(
            F.col("volume"), F.col("blocks") > CROWDED_BLOCKS
        )
        joined = join_group_stats(
            members,
            split_cells.drop("volume"),
            ["cell"],
            "sets",
            spread_by="tag",
            how="left",
        )
        defaults = {
            "blocks": F.expr("nvl(blocks, 1)"),
            "open_blocks": F.expr("nvl(open_blocks, int(NOT settled))"),
        }
        return _TileLayout(
            members,
            joined.withColumns(defaults),
            *volumes.agg(*map(F.zeroifnull, sums)).first(),
        )

    def _link(self, layout: _TileLayout) -> DataFrame:
        if not layout.shuffled_bytes:
            return create_empty_df(layout.members.sparkSession, LINKS_SCHEMA)
        # Within a cell, open (unsettled) blocks are numbered before settled blocks.
        join_keys = [
            name
            for name in ("tag", "n_shingles", "node")
            if name in layout.members.columns
        ]
        loaded = layout.counted.filter("open_blocks > 0").join(
            self.load(layout.members), join_keys
        )
        paired = loaded.selectExpr(
            "*",
            "int(if(settled, open_blocks + pmod(tag, blocks - open_blocks), pmod(tag, open_blocks))) AS block",
            "explode(sequence(0, if(settled, open_blocks, blocks) - 1)) AS partner",
        )
        tile_cols = {
            "row_block": F.least("block", "partner"),
            "column_block": F.greatest("block", "partner"),
        }
        tiled = paired.withColumns(tile_cols).select(
            *_TILE_KEY, "block", "at_home", "node", "copies", "n_shingles", "payload"
        )
        num_partitions = max(
            2 * parallelism(tiled), math.ceil(layout.shuffled_bytes / _BYTES_PER_TASK)
        )
        sorted_df = tiled.repartition(num_partitions, *_TILE_KEY).sortWithinPartitions(
            *_TILE_KEY
        )
        return map_partitions(
            sorted_df, partial(_link_tiles, self.likeness, self.goal), LINKS_SCHEMA
        )
