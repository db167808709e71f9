"""Exact nearest-neighbour and radius joins under Euclidean distance.

Inputs have ``row_id`` and a ``features`` array. An optional zero-based ``group_no`` restricts matches to
rows in the same group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.sql import number
from loadlens.operators.batches import distance_slack, squared_distances, with_computed
from loadlens.operators.local_search import (
    NeighbourIndex,
    kth_smallest_upper_bound,
    find_pairs_within_radius,
)
from loadlens.operators.tiles import Points, Tiles
from loadlens.runtime import materialize

_NEIGHBOURS_SCHEMA = (
    "neighbours array<struct<distance: double, neighbour_id: bigint, label: double>>"
)
_SEARCH_RANGE = 60.0
_SEARCH_STEPS = 64


def _select_search_columns(df: DataFrame, value_expr: str) -> DataFrame:
    group_expr = "group_no" if "group_no" in df.columns else "0 AS group_no"
    return df.selectExpr(group_expr, "row_id", "features", f"{value_expr} AS value")


def _find_local_neighbours(
    k: int, at_home: bool, queries: Points, points: Points, close_enough: float = 0.0
) -> Iterator[dict]:
    """Yield each query's ``k`` nearest points within its search radius.

    In the query's own cell (``at_home``), the radius is first estimated from nearby points.
    """
    index = NeighbourIndex(points.x)
    for rows in index.query_chunks(queries.x):
        x, radii = queries.x[rows], queries.values[rows]
        if at_home and len(seed_idx := index.around(x, max(4 * k, 2 * len(rows)))) >= k:
            seeds = points.x[seed_idx]
            radii = np.sqrt(
                np.abs(kth_smallest_upper_bound(squared_distances(seeds, x), k))
                + distance_slack(seeds, x)
            )
            candidates = index.candidates(
                x, np.where(stop_early := radii < close_enough, 0.0, radii)
            )
            candidates = (
                np.union1d(candidates, seed_idx) if stop_early.any() else candidates
            )
        else:
            candidates = index.candidates(x, radii)
        if not len(candidates):
            continue
        query_idx, point_idx, distances = map(
            np.concatenate,
            zip(*find_pairs_within_radius(x, points.x[candidates], radii, k)),
        )
        counts = np.bincount(query_idx, minlength=len(rows))
        order = np.lexsort((distances, query_idx.astype(np.int16)))
        top_k = order[
            np.arange(len(order)) - (counts.cumsum() - counts)[query_idx[order]] < k
        ]
        entries = pa.StructArray.from_arrays(
            [
                distances[top_k],
                points.ids[candidates[point_idx[top_k]]],
                points.values[candidates[point_idx[top_k]]],
            ],
            ["distance", "neighbour_id", "label"],
        )
        neighbours = pa.ListArray.from_arrays(
            np.append(0, np.minimum(counts, k).cumsum()).astype(np.int32), entries
        )
        yield {
            "row_id": queries.ids[rows][counts > 0],
            "neighbours": neighbours.filter(counts > 0),
        }


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    width: int,
    k: int,
    num_groups: int = 1,
    thoroughness: float = 1.0,
    close_enough: float = 0.0,
) -> DataFrame:
    """Return an array of each query's ``k`` nearest points with their ``label``, ordered by distance and id.

    Each query searches its own cell first, then any cells that could contain a closer point. A
    ``thoroughness`` below 1 skips cells beyond that fraction of the search radius, which avoids most of the
    second shuffle at a small cost in recall. Queries in a group with no points are dropped.

    A query stops early once it has found ``k`` points closer than ``close_enough``.
    """
    duplicate_rank = "row_number() OVER (PARTITION BY hash(group_no, features), group_no, features ORDER BY row_id) AS copy_no"
    labelled_df = _select_search_columns(
        points, "label" if "label" in points.columns else "0D"
    )
    # Only the k lowest ids among identical points can be selected, so cap duplicates at k to bound their cost.
    tiles = Tiles.over(
        materialize(
            labelled_df.selectExpr("*", duplicate_rank).filter(f"copy_no <= {k}")
        ),
        width,
        num_groups,
    )

    query_df = _select_search_columns(queries, number(float("inf")))
    num_queries = query_df.count()
    schema = f"row_id bigint, {_NEIGHBOURS_SCHEMA}"
    search_own_cell = partial(
        _find_local_neighbours, k, True, close_enough=close_enough
    )
    own_cell_df = tiles.meet(
        query_df, num_queries, tiles.layout.home, search_own_cell, schema
    )
    radius_expr = f"coalesce(get(neighbours, {k - 1}).distance, value)"
    # Force a sort-merge join: Spark estimates the neighbour lists' size from the source points and would broadcast them.
    joined_df = query_df.join(own_cell_df.hint("merge"), ["group_no", "row_id"], "left")
    own_cell_df = materialize(joined_df.withColumn("value", F.expr(radius_expr)))
    route_to_other_cells = partial(tiles.layout.beyond_home, share=thoroughness)
    pending_df = own_cell_df.filter(f"value >= {number(close_enough)}")
    other_cells_df = tiles.meet(
        pending_df,
        num_queries,
        route_to_other_cells,
        partial(_find_local_neighbours, k, False),
        schema,
    )
    return (
        own_cell_df.select(*other_cells_df.columns)
        .filter("neighbours IS NOT NULL")
        .union(other_cells_df)
        .groupBy("group_no", "row_id")
        .agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k}) AS neighbours"
            )
        )
    )


def explode_neighbours(neighbours_df: DataFrame) -> DataFrame:
    """Explode :func:`nearest_neighbours` output into one row per query and neighbour, ranked from 1 in ``place``."""
    return neighbours_df.selectExpr(
        "row_id", "posexplode(neighbours) AS (at, pair)"
    ).selectExpr("row_id", "at + 1 AS place", "pair.neighbour_id", "pair.distance")


def _find_local_pairs_within_radius(queries: Points, points: Points) -> Iterator[dict]:
    index = NeighbourIndex(points.x)
    for rows in index.query_chunks(queries.x):
        candidates = index.candidates(queries.x[rows], queries.values[rows])
        for query_idx, point_idx, distances in find_pairs_within_radius(
            queries.x[rows], points.x[candidates], queries.values[rows]
        ):
            yield {
                "row_id": queries.ids[rows[query_idx]],
                "neighbour_id": points.ids[candidates[point_idx]],
                "distance": distances,
            }


def radius_self_join(points: DataFrame, width: int, radius: float) -> DataFrame:
    """Return all ordered pairs of points at most ``radius`` apart, including self-pairs."""
    search_df = materialize(_select_search_columns(points, number(radius)))
    tiles = Tiles.over(search_df, width)
    schema = "row_id bigint, neighbour_id bigint, distance double"
    return tiles.meet(
        search_df,
        tiles.rows,
        tiles.layout.in_reach,
        _find_local_pairs_within_radius,
        schema,
    ).drop("group_no")


def calibrated_probabilities(
    squared_dists: np.ndarray, perplexity: float
) -> np.ndarray:
    """Return row probabilities proportional to ``exp(-beta * squared_dists)``, tuning ``beta`` to the perplexity.

    If the perplexity is unattainable, the search converges to the closer limit: a uniform distribution, or
    all mass on the nearest neighbours.
    """
    if squared_dists.shape[1] <= perplexity:
        return np.full(squared_dists.shape, 1 / squared_dists.shape[1])
    shifted_dists = squared_dists - squared_dists.min(axis=1, keepdims=True)
    log_beta = -np.log(shifted_dists.mean(axis=1) + 1e-300)
    low = log_beta - _SEARCH_RANGE
    high = np.minimum(log_beta + _SEARCH_RANGE, 700)
    probabilities = np.empty_like(shifted_dists)
    rows = np.arange(len(shifted_dists))
    for _ in range(_SEARCH_STEPS):
        current_log_beta = log_beta[rows]
        energy = np.minimum(
            np.exp(current_log_beta)[:, None] * shifted_dists[rows], 700
        )
        weights = np.exp(-energy) * (energy < 700)
        probabilities[rows] = p = weights / weights.sum(axis=1, keepdims=True)
        mean = (p * energy).sum(axis=1)
        entropy_diff = mean - np.log(p.max(axis=1) * perplexity)
        low[rows] = np.where(entropy_diff > 0, current_log_beta, low[rows])
        high[rows] = np.where(entropy_diff > 0, high[rows], current_log_beta)
        # d(entropy)/d(log beta) = -Var(energy). Fall back to bisection when a Newton step leaves the bracket.
        newton = current_log_beta + entropy_diff / np.maximum(
            (p * energy**2).sum(axis=1) - mean**2, 1e-100
        )
        log_beta[rows] = np.where(
            (low[rows] < newton) & (newton < high[rows]),
            newton,
            (low[rows] + high[rows]) / 2,
        )
        if not len(rows := rows[np.abs(entropy_diff) > 1e-13]):
            break
    return probabilities


def symmetric_affinities(
    points: DataFrame, width: int, perplexity: float = 30
) -> DataFrame:
    """Compute t-SNE joint probabilities over each point's ``3 * perplexity`` nearest neighbours, excluding itself."""
    k = int(3 * perplexity)
    num_points = points.count()
    neighbours_df = nearest_neighbours(points, points, width, k + 1).selectExpr(
        "row_id",
        f"slice(filter(neighbours, pair -> pair.neighbour_id != row_id), 1, {k}) AS others",
    )
    calibrated_df = with_computed(
        neighbours_df.filter(str(num_points > 1)),
        "shares",
        lambda d: calibrated_probabilities(d * d, perplexity),
        "others.distance",
    )
    return (
        calibrated_df.selectExpr(
            "row_id AS one",
            "inline(arrays_zip(others.neighbour_id, shares)) AS (other, share)",
        )
        .groupBy(
            F.expr("least(one, other) AS row_id"),
            F.expr("greatest(one, other) AS neighbour_id"),
        )
        .agg(F.expr(f"sum(share) / {2 * max(num_points, 1)} AS affinity"))
    )
