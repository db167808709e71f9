"""Mean shift clustering around the modes of a Gaussian kernel density estimate.

Nearby rows converge to the same mode, so one seed represents each micro-cluster of rows. Seeds are first
shifted on the micro-cluster density, which needs no pass over the data, and then refined on the full dataset.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from loadlens.clustering.kmeans import nearest_centre
from loadlens.functions.sql import array, number, quote
from loadlens.operators.batches import row_slices, squared_distances
from loadlens.operators.blocks import Blocks
from loadlens.operators.summary import Summary, summarise

MAX_SEEDS = 2048


def _kernel_sums(
    positions: np.ndarray, micro_clusters: Summary, bandwidth: float
) -> np.ndarray:
    """Return each position's kernel-weighted sum of micro-cluster centres, with the total weight as the last column."""
    moments = (
        np.column_stack([micro_clusters.centres, np.ones(len(micro_clusters.weights))])
        * micro_clusters.weights[:, None]
    )
    sums = []
    for rows in row_slices(len(positions), len(moments)):
        exponents = squared_distances(positions[rows], micro_clusters.centres) / (
            -2 * bandwidth**2
        )
        sums.append(np.exp(np.maximum(exponents, -600)) @ moments)
    return np.concatenate(sums)


def _shift_seeds(
    seeds: Summary, kernel_sums_fn: Callable, tolerance: float, max_iterations: int
) -> Summary:
    """Shift each seed to its local mean until convergence, merging seeds that land in the same grid cell."""
    active = np.ones(len(seeds.weights), bool)
    for _ in range(max_iterations):
        positions = seeds.centres.copy()
        sums = kernel_sums_fn(seeds.centres[active])
        positions[active] = sums[:, :-1] / sums[:, -1:]
        moved = np.linalg.norm(positions - seeds.centres, axis=1) >= tolerance
        cells, cell_indices = np.unique(
            np.floor(positions / (10 * tolerance)), axis=0, return_inverse=True
        )
        seeds = seeds._replace(centres=positions).pool(cell_indices, len(cells))
        active = np.bincount(cell_indices, moved) > 0
        if not active.any():
            break
    return seeds


def find_modes(
    blocks: Blocks,
    bandwidth: float = 1.0,
    min_fraction: float = 0.05,
    tolerance: float = 1e-3,
    max_iterations: int = 300,
) -> np.ndarray:
    """Return the modes that attract at least ``min_fraction`` of the rows, ordered by their smallest row id.

    Converged seeds closer than the bandwidth are merged into one mode at their weighted mean.
    """
    if not blocks.rows:
        return np.zeros((0, 0))

    def compute_exact_kernel_sums(positions: np.ndarray) -> np.ndarray:
        return blocks.reduce(
            lambda block: _kernel_sums(positions, Summary.of_rows(block), bandwidth)
        )

    micro_clusters = summarise(blocks, MAX_SEEDS)
    seeds = _shift_seeds(
        micro_clusters,
        lambda positions: _kernel_sums(positions, micro_clusters, bandwidth),
        tolerance,
        max_iterations,
    )
    seeds = _shift_seeds(seeds, compute_exact_kernel_sums, tolerance, max_iterations)

    modes = []
    unassigned = np.ones(len(seeds.weights), bool)
    while unassigned.any():
        anchor_idx = np.flatnonzero(unassigned)[seeds.first_ids[unassigned].argmin()]
        is_neighbour = (
            np.linalg.norm(seeds.centres - seeds.centres[anchor_idx], axis=1)
            < bandwidth
        )
        unassigned &= ~is_neighbour
        if seeds.weights @ is_neighbour >= min_fraction * blocks.rows:
            modes.append(
                np.average(seeds.centres, axis=0, weights=seeds.weights * is_neighbour)
            )
    return np.array(modes)


def assign_modes(
    points_df: DataFrame, modes: np.ndarray, output_col: str = "cluster_no"
) -> DataFrame:
    """Add the index of each row's nearest mode and its coordinates as ``centre``; -1 and null if there are no modes."""
    if not len(modes):
        return points_df.selectExpr(
            "*", f"-1 AS {quote(output_col)}", "cast(NULL AS array<double>) AS centre"
        )
    centres = array(array(map(number, mode)) for mode in modes)
    labelled_df = points_df.selectExpr(
        "*", f"{nearest_centre(modes)} AS {quote(output_col)}"
    )
    return labelled_df.selectExpr("*", f"{centres}[{quote(output_col)}] AS centre")
