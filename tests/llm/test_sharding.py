import random
from functools import cache

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadlens.llm import sharding
from loadlens.llm.frames import text_or_empty
from loadlens.llm.sharding import assign_shards, stored_size, write_shards
from loadlens.runtime import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)


def optimal_max_shard_size(sizes, num_shards):
    @cache
    def min_max_size(start, remaining):
        if remaining == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_max_size(end, remaining - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return min_max_size(0, num_shards)


def run_sharding(spark, rows, num_shards):
    df = create_local_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, name long, size long",
    )
    sharded_df = assign_shards(df, num_shards, F.col("size"), F.col("name"))
    return (
        sharded_df.withColumn("order", F.xxhash64("name"))
        .toPandas()
        .sort_values("order")
    )


def assert_contiguous_slots(result):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard", observed=True).slot
    )


@pytest.mark.parametrize(
    ("shards", "page_groups"), [(1, 16_384), (5, 40), (12, 16_384)]
)
def test_max_shard_size_matches_optimal_contiguous_partition(
    spark, monkeypatch, shards, page_groups
):
    monkeypatch.setattr(sharding, "PAGE_GROUPS", page_groups)
    rng = random.Random(shards)
    result = run_sharding(
        spark,
        [(rng.randrange(90), int(rng.lognormvariate(3, 1.2)) + 1) for _ in range(150)],
        shards,
    )
    groups = result.groupby("order").agg(
        size=("size", "sum"), shards=("shard", "nunique")
    )
    assert result.shard.is_monotonic_increasing and set(groups.shards) == {1}
    assert result.groupby("shard")["size"].sum().max() == optimal_max_shard_size(
        tuple(groups["size"]), shards
    )
    assert set(result.shard) == set(range(shards))
    assert_contiguous_slots(result)


def test_skewed_key_leaves_other_shards_balanced(spark):
    result = run_sharding(spark, [(max(i - 300, 0), 10) for i in range(900)], 8)
    *other_sizes, max_size = sorted(result.groupby("shard")["size"].sum())
    assert (
        max_size == 3010 and len(other_sizes) == 7 and max(other_sizes) < 1.5 * 5990 / 7
    )
    assert_contiguous_slots(result)


def test_assigns_rows_with_null_or_non_positive_size(spark):
    result = run_sharding(spark, [(1, None), (2, 0), (None, -4)], 3)
    assert list(result.shard) == [0, 0, 0] and sorted(result.slot) == [0, 1, 2]


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, edge_case_rows()), str(tmp_path / "shards"), 20)
    result = pd.read_parquet(tmp_path / "shards")
    assert len(result) == len(edge_case_rows())
    assert set(result.groupby(result.text.fillna("")).shard.nunique()) == {1}
    assert all(
        list(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard", observed=True).slot
    )


def test_skewed_shard_is_written_by_multiple_tasks(spark, tmp_path):
    rows = [(doc_id, "common" if doc_id % 2 else str(doc_id)) for doc_id in range(400)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 8)
    files = [pd.read_parquet(path) for path in sorted(tmp_path.rglob("part-*.parquet"))]
    assert sum(map(len, files)) == 400 and max(map(len, files)) < 100
    hot_key_rows = pd.read_parquet(tmp_path / "shards").query("text == 'common'")
    assert (
        hot_key_rows.shard.nunique() == 1 and hot_key_rows.slot.is_monotonic_increasing
    )


def test_handles_extra_columns_and_empty_input(spark):
    def shard_rows(rows):
        return assign_shards(
            with_conflicting_columns(documents(spark, rows)),
            2,
            stored_size(),
            text_or_empty("text"),
        )

    assert_passed_through(shard_rows([(1, "a"), (2, "b")]), "shard", "slot")
    assert shard_rows([]).count() == 0
