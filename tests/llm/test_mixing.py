import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadlens.llm import mixing
from loadlens.llm.mixing import (
    hypergeometric,
    mix_sources,
    repeating_weights,
    split_quotas,
    weights_by_name,
)
from loadlens.runtime import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.llm.plain import allocate_capped_targets
from tests.support import assert_close

WEIGHTS = {"web": 1, "books": 3, "code": 2, "rare": 6}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = (
        ["web"] * 700
        + ["books"] * 150
        + ["code"] * 250
        + ["rare"] * 20
        + ["unwanted"] * 30
    )
    return [
        (doc_id, generate_text(rng, rng.randint(1, 40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return mix_sources(documents(spark, corpus), weights_by_name(WEIGHTS), min_shards=5)


@pytest.mark.parametrize(
    ("marked", "pool", "draws"), [(7, 20, 9), (18, 20, 15), (300, 1000, 400), (5, 5, 3)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, pool, draws):
    samples_df = spark.range(10_000).selectExpr(
        hypergeometric(f"{marked}L", f"{pool}L", f"{draws}L", "id") + " AS n"
    )
    frequencies = np.bincount(samples_df.toPandas().n, minlength=draws + 1) / 10_000
    combinations = [
        math.comb(marked, n) * math.comb(pool - marked, draws - n)
        for n in range(draws + 1)
    ]
    assert_close(
        frequencies.cumsum(),
        np.cumsum([count / sum(combinations) for count in combinations]),
        atol=0.02,
    )


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_split_quotas_preserves_totals_and_balances_shards(spark, shards):
    quotas = {0: 5000, 1: 1, 4: 2200, 5: 37}
    df = create_local_df(spark, quotas.items(), "source_no int, quota long")
    counts = (
        split_quotas(df, shards)
        .toPandas()
        .pivot(index="shard", columns="source_no", values="blocks")
        .fillna(0)
    )
    assert dict(counts.sum()) == quotas and list(counts.index) == list(range(shards))
    assert np.ptp(counts.sum(axis=1)) <= 1
    if shards > 100:
        shard_size, fraction = 7238 / shards, 5000 / 7238
        assert_close(counts[0].var(), shard_size * fraction * (1 - fraction), rtol=0.25)


def test_sources_reach_redistributed_targets(mix, corpus):
    sizes = (
        pd.Series(
            [len(text.split()) for _, text, *_ in corpus], [row[3] for row in corpus]
        )
        .groupby(level=0)
        .sum()
    )
    expected = allocate_capped_targets(dict(sizes), WEIGHTS | {"unwanted": 0})
    assert expected["rare"] == 3 * sizes.rare and expected["books"] == 3 * sizes.books
    assert dict(mix.targets.select("source", "target").collect()) == pytest.approx(
        expected
    )

    rows = mix.rows.toPandas()
    word_counts = rows.text.str.split().str.len().groupby(rows.source).sum()
    assert dict(word_counts) == pytest.approx(
        {source: expected[source] for source in WEIGHTS}, abs=3
    )
    assert not rows.duplicated(["doc_id", "pass_no"]).any()
    assert all(
        np.ptp(doc_ids.value_counts()) <= 1
        for _, doc_ids in rows.groupby("source").doc_id
    )


def test_shards_are_shuffled_and_match_overall_source_distribution(mix):
    rows = mix.rows.toPandas().sort_values(["shard", "slot"])
    overall = rows.source.value_counts(normalize=True).sort_index()
    assert set(rows.shard) == set(range(5))
    for _, shard in rows.groupby("shard"):
        assert list(shard.slot) == list(range(len(shard)))
        assert_close(
            shard.source.value_counts(normalize=True).sort_index(), overall, atol=0.13
        )
        assert abs(shard.slot.corr(shard.doc_id)) < 0.25


def test_mix_is_independent_of_row_order_partitioning_and_join_strategy(
    spark, mix, corpus, monkeypatch
):
    monkeypatch.setattr(mixing, "BROADCAST_BLOCKS", 0)
    rerun = mix_sources(
        documents(spark, corpus[::-1], partitions=2),
        weights_by_name(WEIGHTS),
        min_shards=5,
    )
    assert collect_sorted(rerun.rows, "doc_id", "shard", "slot") == collect_sorted(
        mix.rows, "doc_id", "shard", "slot"
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    mix = mix_sources(
        with_conflicting_columns(documents(spark, edge_case_rows())),
        repeating_weights([5, 2, 1]),
        min_shards=2,
    )
    assert dict(mix.targets.select("source", "weight").collect()) == {
        "Web": 5,
        "books": 2,
        "web": 1,
        None: 5,
    }
    doc_counts = dict(mix.rows.groupBy("doc_id").count().collect())
    assert (doc_counts[4], doc_counts[5], doc_counts[6], doc_counts[7]) == (1, 3, 6, 6)
    assert_passed_through(mix.rows, "shard", "slot", "pass_no")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    assert mix_sources(documents(spark, rows), F.lit(1), min_shards=2).rows.count() == 0


def test_raises_on_too_many_sources(spark, corpus, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="more than 4 sources"):
        mix_sources(documents(spark, corpus), F.lit(1))
