from dataclasses import replace
from fractions import Fraction
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from loadlens.models import rule_tree, validation
from loadlens.models.examples import Examples
from loadlens.models.linear import fit_linear, fit_polynomial
from loadlens.models.mllib import fit_mllib
from loadlens.operators import blocks
from loadlens.operators.blocks import Block, Blocks
from tests.support import assert_close, assert_same_rows, make_points_df

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(1200, 3)), columns=FEATURES).reset_index(
        names="row_id"
    )
    return pdf.assign(y=np.sin(2 * pdf.a) + pdf.b * pdf.c + rng.normal(0, 0.1, 1200))


def outputs(model, rows):
    return model.outputs(model.prepare(rows[FEATURES].to_numpy()), 0)


def scores(model, spark, rows):
    scored = (
        model.score(spark.createDataFrame(rows), FEATURES, "outputs")
        .toArrow()
        .sort_by("row_id")
    )
    return np.array(scored["outputs"].to_pylist()).swapaxes(0, 1)


def test_tree_reduce_merges_partial_aggregates(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "_SMALL_BLOCK_ROWS", 20)
    monkeypatch.setattr(blocks, "_FULL_BLOCK_ROWS", 40)
    monkeypatch.setattr(blocks, "_BLOCKS_PER_PARTITION", 4)
    monkeypatch.setattr(blocks, "_MERGE_FAN_IN", 2)
    totals, count = Blocks.pack(make_points_df(spark, rows[FEATURES])).reduce(
        lambda block: [block.x.sum(axis=0), 1]
    )
    assert count == 32
    assert_close(totals, rows[FEATURES].sum())


def make_large_examples(classify):
    """Build in-process training data for three fits that use all, half and none of the rows."""
    rng = np.random.default_rng(1)
    ids = np.arange(20_001)
    x = rng.normal(size=(20_001, 3))
    y = np.sin(2 * x[:, 0]) + x[:, 1] * x[:, 2] + rng.normal(0, 0.3, len(x))
    train_masks = np.column_stack([ids >= 0, ids < 10_000, ids < 0]).astype(np.int8)
    block = Block(
        0,
        ids,
        x,
        np.digitize(y, [-0.5, 0.5]).astype(float) if classify else y,
        train_masks,
    )
    class_counts = train_masks.T @ (
        np.eye(3)[block.y.astype(int)] if classify else np.ones((len(x), 1))
    )
    stub_blocks = SimpleNamespace(reduce=lambda map_fn, merge=None: map_fn(block))
    sizes = {
        "training_rows": len(x),
        "width": 3,
        "fits": 3,
        "class_count": 3 * classify,
    }
    return (
        SimpleNamespace(blocks=stub_blocks, class_weights=class_counts, **sizes),
        block,
    )


@pytest.mark.parametrize(("learner", "label"), [(fit_polynomial, "y")])
def test_linear_models_are_scored_without_python_udfs(
    spark, rows, capsys, learner, label
):
    df = spark.createDataFrame(rows.assign(band=np.sign(rows.y.round())))
    model = learner(Examples.of(df, FEATURES, label, classify=label == "band"))
    assert_close(scores(model, spark, rows), outputs(model, rows))
    model.score(df.repartition(2), FEATURES, "outputs").explain()
    assert "Python" not in capsys.readouterr().out


def test_collinear_features_get_minimum_norm_coefficients(spark, rows):
    collinear = rows.assign(b=rows.a, c=0.0, y=4 * rows.a + 1)
    assert_close(
        fit_linear(
            Examples.of(spark.createDataFrame(collinear), FEATURES, "y")
        ).coefficients[0, 0],
        [1, 2, 2, 0],
    )


def test_validation_supports_mllib_estimators(spark, rows):
    learners = {
        "own": fit_linear,
        "mllib": partial(fit_mllib, estimator=LinearRegression()),
    }
    curves = validation.learning_curves(
        spark.createDataFrame(rows),
        FEATURES,
        "y",
        learners,
        [Fraction(1, 2)],
        "mae",
        folds=2,
    )
    builtin_metrics, mllib_metrics = curves.drop("model_name").collect()
    assert_close(builtin_metrics, mllib_metrics)


def test_rule_tree_is_unchanged_when_nodes_exceed_task_size_limit(
    spark, rows, monkeypatch
):
    categorical = pd.DataFrame(
        {name: rows[name].round(1).astype(str) for name in "ab"}
    ).assign(y=np.where(rows.y > 1, "p", "q"))
    df = spark.createDataFrame(
        categorical.assign(y=np.where(rows.a < 0, "pure", categorical.y))
    )
    expected = rule_tree.grow_rule_tree(df, ["a", "b"], "y").drop("counts").toArrow()
    monkeypatch.setattr(rule_tree, "SUBTREE_COMBINATIONS", 370)
    assert_same_rows(
        rule_tree.grow_rule_tree(df, ["a", "b"], "y").drop("counts").toArrow(), expected
    )
