import numpy as np
import pandas as pd
import pytest

from loadlens.models.expansions import KernelMap
from loadlens.models.linear import LinearModel
from loadlens.operators import blocks
from loadlens.operators.blocks import Blocks
from tests.support import assert_close, make_points_df


@pytest.mark.parametrize(("rows", "tasks"), [(80, 2), (800, 3), (1600, 6)])
def test_partition_count_aligns_with_parallelism(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr(blocks, "_SMALL_BLOCK_ROWS", 50)
    monkeypatch.setattr(blocks, "_BLOCKS_PER_PARTITION", 4)
    monkeypatch.setattr(blocks, "parallelism", lambda _: 3)
    packed = Blocks.pack(make_points_df(spark, np.ones((rows, 2))), full_rows=100)
    assert packed.partitions == packed.packed.rdd.getNumPartitions() == tasks
    assert packed.reduce(lambda block: len(block.ids)) == rows


def test_kernel_model_scoring_expands_features_in_small_batches(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 2))
    coefficients = rng.normal(size=(2, 3, 17))
    kernel = KernelMap(x[:16], 0.5)

    def expand(batch):
        assert len(batch) <= 512
        return kernel(batch)

    df = spark.createDataFrame(
        pd.DataFrame(x, columns=["a", "b"]).reset_index()
    ).repartition(1)
    scored = (
        LinearModel(coefficients, expand)
        .score(df, ["a", "b"], "outputs", fit_no=1)
        .collect()
    )
    expected = coefficients[1, :, 0] + kernel(x) @ coefficients[1, :, 1:].T
    assert_close([row.outputs for row in sorted(scored)], expected[:, :, None])
