import shutil

import pandas as pd
import pytest
from loadlens.operators import classification_metrics, regression_metrics
from loadlens.plans import quiz
from loadlens.runtime import create_local_df
from tests.support import assert_close, run_reference_sql, read_output

REGRESSION_SCHEMA = (
    "model_name string, split_name string, actual double, predicted double"
)


def test_regression_metrics_for_known_and_constant_values(spark):
    pairs = {
        "known": [(3, 2.5), (-0.5, 0), (2, 2), (7, 8), (None, 1), (1, float("nan"))],
        "perfect": [(0.1, 0.1)] * 3,
        "shifted": [(0, 1), (0, 1)],
    }
    df = create_local_df(
        spark,
        [(name, "test", *pair) for name, rows in pairs.items() for pair in rows],
        REGRESSION_SCHEMA,
    )
    known, perfect, shifted = (
        regression_metrics.regression_metrics(df).orderBy("model_name").collect()
    )
    assert_close(
        known[1:-1],
        [4, 0.948608, 0.922912, 0.612372, 0.5, 32.738095, 0.957173],
        rtol=1e-6,
    )
    assert (perfect.r2, perfect.overfit_gap) == (1, None)
    assert (
        shifted.r2,
        shifted.adjusted_r2,
        shifted.mape_pct,
        shifted.explained_variance,
    ) == (0, None, None, 1)


def test_classification_metrics_for_single_class_and_tied_probabilities(spark):
    rows = [
        ("one", 1, 1, [0.0, 1.0]),
        ("tied", 0, 0, [0.5]),
        ("tied", 1, 0, [0.5, 0.5]),
        ("tied", 7, 0, [0.5, 0.5]),
    ]
    df = create_local_df(
        spark,
        rows,
        "model_name string, actual int, predicted int, probabilities array<double>",
    )
    single_class = (
        classification_metrics.classification_scores(df)
        .where("model_name = 'one'")
        .first()
    )
    assert (single_class.accuracy, single_class.mcc, single_class.kappa) == (1, 0, None)
    auc_df = classification_metrics.roc_auc_scores(df).orderBy("model_name", "class_no")
    assert [(row.auc, row.weighted_auc) for row in auc_df.collect()] == [
        (None, None),
        (0.5, 0.75),
        (1, 0.75),
    ]


def test_incremental_grading_appends_only_new_sittings(
    spark, data_dir, table, tmp_path
):
    shutil.copyfile(f"{data_dir}/quiz_key.parquet", tmp_path / "quiz_key.parquet")
    responses = table("quiz_responses")
    output_dir = tmp_path / "out"
    responses[: len(responses) // 2].to_parquet(tmp_path / "quiz_responses.parquet")
    for input_dir in (str(tmp_path), data_dir):
        quiz.grade_quiz_sittings(spark, input_dir, str(output_dir))

    expected = (
        run_reference_sql("grade_quiz_sittings", data_dir)
        .to_pandas()
        .sort_values(["reg_no", "started_at"])
    )
    master = read_output(output_dir / "master.csv").sort_values(
        ["reg_no", "started_at"]
    )
    assert list(master.score) == list(expected.score)
    section_scores = master.filter(like="section ").map(
        lambda score_text: int(score_text.split("/")[0])
    )
    assert list(section_scores.sum(axis=1)) == list(expected.score)
    students = read_output(output_dir / "students").sort_values("reg_no")
    assert list(pd.to_datetime(students.started_at)) == list(
        expected.groupby("reg_no").started_at.max()
    )
