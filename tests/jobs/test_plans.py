"""Check the jobs' physical plans for scalability regressions."""

import re

import pytest

from loadlens.plans import evaluation, preparation


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job):
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [preparation.three_way_split, preparation.bootstrap_replicates]
)
def test_split_and_resample_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.roc_auc,
        preparation.assign_folds,
    ],
)
def test_ordered_jobs_avoid_python_udfs_and_partition_row_number_by_range(plan_of, job):
    plan = plan_of(job)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plan
    )
    assert "_range" in plan
    single_partition_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: SinglePartition", plan
    )
    assert len(single_partition_inputs) == plan.count("SinglePartition")
    assert all(
        "_part#" in columns for columns in single_partition_inputs
    ), "only per-range totals may meet in one task"
    assert all(
        "_range" in window
        for window in re.findall(
            r"row_number\(\) windowspecdefinition\((.*?) ASC", plan
        )
    )
