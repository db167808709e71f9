"""Approximate a table with a fixed number of weighted centroids."""

from typing import NamedTuple

import numpy as np

from loadlens.operators.batches import sum_by_group
from loadlens.operators.blocks import Block, Blocks

_MAX_BUFFERED_SUMMARIES = 8


class Summary(NamedTuple):
    """The centroid, row count and minimum row id of each group of nearby rows."""

    centres: np.ndarray
    weights: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of_rows(cls, block: Block) -> "Summary":
        """Create a summary with one group per row."""
        return cls(block.x, np.ones(len(block.x)), block.ids)

    def pool(self, group_ids: np.ndarray, num_groups: int) -> "Summary":
        """Merge groups into ``num_groups`` larger ones. Identical centroids merge without rounding error."""
        group_ids = group_ids.astype(np.intp, copy=False)
        member_indices = np.full(num_groups, -1)
        member_indices[group_ids] = np.arange(len(group_ids))
        origins = np.zeros((num_groups, self.centres.shape[1]))
        origins[member_indices >= 0] = self.centres[member_indices[member_indices >= 0]]
        weights = np.bincount(group_ids, self.weights, num_groups)
        offset_sums = np.empty_like(origins)
        for offset_sum, values, origin in zip(offset_sums.T, self.centres.T, origins.T):
            offset_sum[:] = np.bincount(
                group_ids, (values - origin.take(group_ids)) * self.weights, num_groups
            )
        first_ids = np.full(num_groups, np.iinfo(np.int64).max)
        # Copy the ids: NumPy takes a much slower path here for an unpickled array.
        np.minimum.at(first_ids, group_ids, self.first_ids.astype(np.int64))
        return Summary(
            origins + offset_sums / np.maximum(weights, 1)[:, None], weights, first_ids
        )

    def join(self, other: "Summary") -> "Summary":
        """Concatenate the groups of both summaries."""
        return Summary(*map(np.concatenate, zip(self, other)))

    def take(self, selection: np.ndarray) -> "Summary":
        """Select groups by index array or boolean mask."""
        return Summary(*(field[selection] for field in self))

    def condense(self, max_groups: int) -> "Summary":
        """Reduce to ``max_groups`` groups, or one per distinct centroid, by bisecting the most dispersed groups."""
        group_ids = np.zeros(len(self.weights), int)
        num_groups = 1
        while True:
            merged = self.pool(group_ids, num_groups)
            offsets = self.centres - merged.centres[group_ids]
            sum_squares = sum_by_group(
                group_ids, offsets * offsets * self.weights[:, None], num_groups
            )
            above_mean = (
                offsets[
                    np.arange(len(group_ids)), sum_squares.argmax(axis=1)[group_ids]
                ]
                > 0
            )
            splittable = np.flatnonzero(
                np.bincount(group_ids, above_mean, num_groups)
                % np.bincount(group_ids, minlength=num_groups)
            )
            to_split = splittable[np.argsort(-sum_squares.sum(axis=1)[splittable])][
                : min(max_groups - num_groups, num_groups // 2 + 1)
            ]
            if not len(to_split):
                return merged
            new_group_ids = np.arange(num_groups)
            new_group_ids[to_split] = num_groups + np.arange(len(to_split))
            group_ids = np.where(above_mean, new_group_ids[group_ids], group_ids)
            num_groups = num_groups + len(to_split)


def summarise(blocks: Blocks, max_groups: int) -> Summary:
    """Reduce all rows to at most ``max_groups`` groups in one pass, condensing block summaries as they merge."""

    def merge_summaries(left: Summary, right: Summary) -> Summary:
        combined = left.join(right)
        return (
            combined.condense(_MAX_BUFFERED_SUMMARIES * max_groups // 2)
            if len(combined.weights) > _MAX_BUFFERED_SUMMARIES * max_groups
            else combined
        )

    return blocks.reduce(
        lambda block: Summary.of_rows(block).condense(max_groups), merge_summaries
    ).condense(max_groups)
