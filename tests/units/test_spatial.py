import re

import numpy as np
import pandas as pd
import pytest
from loadlens.operators import components, neighbours, tiles
from loadlens.runtime import materialize
from tests import plain
from tests.support import assert_close, make_points_df


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the cell and task row limits so that a small input is split into many partitions."""
    monkeypatch.setattr(tiles, "_CELL_ROWS", (40, 40))
    monkeypatch.setattr(tiles, "TASK_ROWS", 30)


@pytest.fixture(scope="module")
def awkward():
    """Return edge-case points: one-third duplicates, a grid with tied distances, a Gaussian cluster and an outlier."""
    rng = np.random.default_rng(0)
    parts = [
        np.full((200, 3), 0.5),
        rng.integers(5, size=(200, 3)) / 4,
        rng.normal(3, 0.6, (199, 3)),
        [[1e6, 0, 0]],
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize("k", [4, 70])
def test_nearest_neighbours_match_brute_force(spark, awkward, tiny_tasks, k):
    points_df = make_points_df(spark, awkward)
    result_pdf = neighbours.explode_neighbours(
        neighbours.nearest_neighbours(points_df, points_df, 3, k)
    ).toPandas()
    assert list(result_pdf.sort_values(["row_id", "place"]).neighbour_id) == list(
        plain.neighbours(awkward, awkward, k).ravel()
    )


def test_nearest_neighbours_returns_all_points_when_fewer_than_k(spark):
    result_df = neighbours.nearest_neighbours(
        make_points_df(spark, [[0, 0]]), make_points_df(spark, [[3, 4], [0, 0]]), 2, k=5
    )
    assert sorted(map(tuple, neighbours.explode_neighbours(result_df).collect())) == [
        (0, 1, 1, 0.0),
        (0, 2, 0, 5.0),
    ]


def test_neighbour_lists_are_never_broadcast(spark, awkward, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(neighbours, "materialize", explain_and_materialize)
    affinities_df = explain_and_materialize(
        neighbours.symmetric_affinities(make_points_df(spark, awkward), 3)
    )
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert_close(affinities_df.toPandas().affinity.sum(), 0.5)


def test_radius_join_includes_the_boundary(spark, awkward, tiny_tasks):
    result_pdf = (
        neighbours.radius_self_join(make_points_df(spark, awkward), 3, 0.25)
        .toPandas()
        .sort_values(["row_id", "neighbour_id"])
    )
    assert (
        result_pdf[["row_id", "neighbour_id"]].values.tolist()
        == np.argwhere(plain.pairwise_distances(awkward, awkward) <= 0.25).tolist()
    )


def test_calibrated_probabilities_match_closest_achievable_perplexity():
    distinct_distances = np.linspace(0, 9, 90)
    tied_distances = np.repeat([0.0, 1.0], 45)
    probabilities = neighbours.calibrated_probabilities(
        np.array([distinct_distances, tied_distances]), 30
    )
    assert_close(-probabilities[0] @ np.log(probabilities[0]), np.log(30))
    assert_close(np.diff(np.log(probabilities[0]), 2), 0)
    assert_close(probabilities[1], np.repeat([1 / 45, 0], 45))
    assert_close(
        neighbours.calibrated_probabilities(distinct_distances[None, :20], 30), 1 / 20
    )


def test_connected_components_contracts_chains_above_local_edge_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LOCAL_EDGES", 150)
    chains = np.random.default_rng(2).permutation(450).reshape(3, 150)
    edges_pdf = pd.DataFrame(
        {
            "group_no": np.int32(0),
            "one": chains[:, :-1].ravel(),
            "other": chains[:, 1:].ravel(),
        }
    )
    result_pdf = components.connected_components(
        spark.createDataFrame(edges_pdf, "group_no int, one bigint, other bigint")
    ).toPandas()
    assert sorted(result_pdf.groupby("component").node.agg(sorted)) == sorted(
        np.sort(chains).tolist()
    )


def test_approximate_neighbours_do_not_depend_on_parallelism(spark, monkeypatch):
    points_df = make_points_df(spark, np.random.default_rng(6).normal(size=(5000, 5)))
    results = []
    for cores in (1, 12):
        monkeypatch.setattr(tiles, "parallelism", lambda _, cores=cores: cores)
        nearest_df = neighbours.nearest_neighbours(
            points_df.where("row_id < 500"), points_df, 5, 5, thoroughness=0.2
        )
        results.append(sorted(neighbours.explode_neighbours(nearest_df).collect()))
    assert results[0] == results[1]


def test_duplicate_points_are_split_across_tasks_of_bounded_size(spark, tiny_tasks):
    skewed_df = spark.range(600).selectExpr(
        "0 AS group_no",
        "0L AS row_id",
        "id",
        "array(1D, 1D) AS features",
        "0D AS value",
    )
    tile_index = tiles.Tiles.over(skewed_df, 2, key="id")

    def count_rows(queries, points):
        yield {"queries": [len(queries.ids)], "points": [len(points.ids)]}

    task_sizes_pdf = tile_index.meet(
        skewed_df,
        600,
        tile_index.layout.in_reach,
        count_rows,
        "queries bigint, points bigint",
    ).toPandas()
    assert (task_sizes_pdf.queries * task_sizes_pdf.points).sum() == 600 * 600
    assert (
        max(task_sizes_pdf.queries.max(), task_sizes_pdf.points.max())
        < 2 * tiles.TASK_ROWS
    )
