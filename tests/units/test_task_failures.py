"""Test that results are unchanged when Spark tasks fail partway through and are retried."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from loadlens.operators.splitting import random_split, stratified_holdout


@pytest.mark.parametrize(
    "operator", [random_split, lambda df: stratified_holdout(df, "y")]
)
def test_splits_are_deterministic_across_task_retries(spark, operator):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().partitionId() == 1
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("a failure made up for this test")

    rng = np.random.default_rng(0)
    input_pdf = pd.DataFrame(
        {
            "row_id": np.arange(400),
            "x": rng.normal(size=400),
            "y": rng.integers(3, size=400),
        }
    )
    baseline_df = spark.createDataFrame(input_pdf).repartition(3)
    flaky_df = baseline_df.mapInArrow(fail_once, baseline_df.schema)
    assert sorted(operator(flaky_df).collect()) == sorted(
        operator(baseline_df).collect()
    )
