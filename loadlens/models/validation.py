"""Model comparison, cross-validation, learning and validation curves, and bias-variance decomposition.

``NamedLearners`` maps model names to learners. A learner with several settings is keyed by a tuple of names.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.sql import array, case, number, quote, text
from loadlens.models.examples import TEST, VALIDATION, Examples, Fit, Learner, Predictor
from loadlens.models.linear import LeastSquares, least_squares_problems, stack_factors
from loadlens.operators.classification_metrics import classification_scores
from loadlens.operators.joins import union_by_name
from loadlens.operators.ordering import with_ordered_stats
from loadlens.operators.regression_metrics import regression_scores
from loadlens.operators.selection import KEY
from loadlens.operators.splitting import bootstrap_counts_expr, assign_sequential_folds
from loadlens.runtime import run_concurrently, materialize, create_local_df

NamedLearners = Mapping[str | tuple[str, ...], Learner]
FOLDS = 5


def get_model_names(key: str | tuple[str, ...]) -> tuple[str, ...]:
    """Return the model names in a ``NamedLearners`` key as a tuple."""
    return (key,) if isinstance(key, str) else key


def fit_all(examples: Examples, learners: NamedLearners) -> list[Predictor]:
    """Fit all learners concurrently."""
    return run_concurrently(
        examples.rows.sparkSession,
        *(partial(learner, examples) for learner in learners.values()),
    )


def predict_all(
    examples: Examples, learners: NamedLearners, probabilities: bool = False
) -> DataFrame:
    """Fit all learners concurrently and union their predictions, adding ``model_name`` and ``split_name``.

    A single name applies to all of its learner's settings. The result is empty if there are no training rows.
    """
    split_expr = case(
        [("use > 0", "'train'"), (f"use = {VALIDATION}", "'validation'")], "'test'"
    )

    def fit_predict(names: str | tuple[str, ...], learner: Learner) -> DataFrame:
        name_expr = (
            text(names)
            if isinstance(names, str)
            else f"{array(map(text, names))}[setting_no]"
        )
        predictions_df = (
            learner(examples).predict(examples, probabilities)
            if examples.training_rows
            else examples.no_predictions()
        )
        return predictions_df.selectExpr(
            f"{name_expr} AS model_name", f"{split_expr} AS split_name", "*"
        ).drop("use")

    return union_by_name(
        run_concurrently(
            examples.rows.sparkSession,
            *(partial(fit_predict, *entry) for entry in learners.items()),
        )
    )


def fold_fits(folds: int = FOLDS, predict_training: bool = True) -> list[Fit]:
    """Return one fit per ``fold_no``, validated on that fold and trained on the others."""
    return [
        Fit(f"fold_no != {i}", f"fold_no = {i}", predict_training=predict_training)
        for i in range(folds)
    ]


def folded_examples(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classify: bool = False,
    folds: int = FOLDS,
    predict_training: bool = True,
) -> Examples:
    """Build cross-validation examples with sequential folds, stratified by label for classification."""
    folds_df = assign_sequential_folds(df, folds, stratify=label if classify else None)
    return Examples.of(
        folds_df, features, label, fold_fits(folds, predict_training), classify
    )


def fit_scores(examples: Examples, learners: NamedLearners) -> DataFrame:
    """Compute all regression or classification metrics per model, setting, fit and split."""
    score_fn = (
        classification_scores if examples.classes is not None else regression_scores
    )
    return score_fn(
        predict_all(examples, learners),
        ["model_name", "setting_no", "fit_no", "split_name"],
    )


def cross_validation(
    examples: Examples, learners: NamedLearners, metric: str
) -> DataFrame:
    """Return each model's per-fold scores, with the mean and population standard deviation of ``metric``."""
    window = "OVER (PARTITION BY model_name, setting_no)"
    return (
        fit_scores(examples, learners)
        .filter("split_name = 'validation'")
        .withColumnRenamed("fit_no", "fold_no")
        .selectExpr(
            "*",
            f"avg({quote(metric)}) {window} AS cv_mean",
            f"stddev_pop({quote(metric)}) {window} AS cv_std",
        )
    )


def _aggregate_over_folds(
    scores_df: DataFrame, metric: str, step_expr: str
) -> DataFrame:
    agg_exprs = (
        f"{agg_fn}(if(split_name = '{split}', {quote(metric)}, NULL)) AS {split}_{suffix}"
        for split in ("train", "validation")
        for agg_fn, suffix in (("avg", metric), ("stddev_pop", "std"))
    )
    return scores_df.groupBy("model_name", F.expr(f"int({step_expr}) AS step_no")).agg(
        *map(F.expr, agg_exprs)
    )


def validation_curve(
    examples: Examples, learners: NamedLearners, metric: str = "rmse"
) -> DataFrame:
    """Aggregate the training and validation ``metric`` across folds, with one ``step_no`` per setting."""
    return _aggregate_over_folds(fit_scores(examples, learners), metric, "setting_no")


def learning_curves(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    learners: NamedLearners,
    train_fractions: Sequence[Fraction],
    metric: str,
    classify: bool = False,
    equal_sizes: bool = True,
    folds: int = FOLDS,
) -> DataFrame:
    """Compute the training and validation ``metric`` using each leading fraction of a fold's training rows.

    With ``equal_sizes``, all folds use the first fold's training size, which is reported in ``train_rows``.
    All sizes and folds share the same passes over the data. The result is empty with fewer rows than folds.
    """
    flag_cols = [f"in_fold_{i}" for i in range(folds)]
    folds_df = assign_sequential_folds(df, folds, stratify=label if classify else None)
    flagged_df = materialize(
        folds_df.selectExpr(
            "*", *(f"int(fold_no = {i}) AS {flag}" for i, flag in enumerate(flag_cols))
        )
    )
    num_rows, *fold_sizes = flagged_df.selectExpr(
        "count(*)", *(f"count_if({flag} = 1)" for flag in flag_cols)
    ).first()

    max_train_sizes = [
        num_rows - (fold_sizes[0] if equal_sizes else fold_size)
        for fold_size in fold_sizes
    ]
    train_sizes = [
        [max(int(fraction * max_size), 1) for max_size in max_train_sizes]
        for fraction in train_fractions
    ]
    # Fits are ordered by step, then fold. Training rows are selected by their rank outside the validation fold.
    ranks_expr = array(f"position - {flag}_running" for flag in flag_cols)
    ranked_df = (
        with_ordered_stats(flagged_df, [KEY], sums=flag_cols)
        .filter(str(num_rows >= folds))
        .selectExpr("*", f"{ranks_expr} AS ranks")
    )
    sizes_expr = array(f"{size}L" for step_sizes in train_sizes for size in step_sizes)
    use_expr = f"if(fold_no = fit_no % {folds}, {VALIDATION}, int(ranks[fit_no % {folds}] < size))"
    uses_expr = f"transform({sizes_expr}, (size, fit_no) -> {use_expr})"
    examples = Examples.with_uses(
        ranked_df,
        features,
        label,
        uses_expr,
        [True] * (folds * len(train_fractions)),
        classify,
    )
    scores_df = fit_scores(examples, learners)
    train_rows_expr = array(f"{step_sizes[0]}L" for step_sizes in train_sizes)
    return _aggregate_over_folds(scores_df, metric, f"fit_no div {folds}").selectExpr(
        "*", f"{train_rows_expr}[step_no] AS train_rows"
    )


def diagnose_fit(
    train_error: str,
    validation_error: str,
    high_error: float = 0.3,
    small_gap: float = 0.05,
    large_gap: float = 0.15,
) -> str:
    """Return a SQL expression labelling a model underfit (high error on both sets), overfit (large gap) or good."""
    gap_expr = f"abs({validation_error} - {train_error})"
    is_underfit = (
        f"{train_error} > {number(high_error)} AND {gap_expr} < {number(small_gap)}"
    )
    return case(
        [
            (is_underfit, "'underfit'"),
            (f"{gap_expr} > {number(large_gap)}", "'overfit'"),
        ],
        "'good'",
    )


def ridge_curve(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    alphas: Sequence[float],
    folds: int = FOLDS,
) -> DataFrame:
    """Compute cross-validated RMSE for each ridge penalty from per-fold QR factors built in a single pass."""
    single_fold_fits = [Fit(f"fold_no = {i}") for i in range(folds)]
    examples = Examples.of(
        assign_sequential_folds(df, folds), features, label, single_fold_fits
    )
    curve = []
    if examples.training_rows >= folds:
        fold_problems = least_squares_problems(examples)
        train_problems = [
            LeastSquares(
                stack_factors(*(p.factor for p in fold_problems if p is not held_out))
            )
            for held_out in fold_problems
        ]
        for step_no, alpha in enumerate(alphas):
            solutions = [problem.ridge(alpha) for problem in train_problems]
            train_rmse = [
                problem.rmse(solution)
                for problem, solution in zip(train_problems, solutions)
            ]
            val_rmse = [
                problem.rmse(solution)
                for problem, solution in zip(fold_problems, solutions)
            ]
            curve.append(
                (
                    step_no,
                    alpha,
                    np.mean(train_rmse),
                    np.std(train_rmse),
                    np.mean(val_rmse),
                    np.std(val_rmse),
                )
            )
    metrics_schema = "train_rmse double, train_std double, validation_rmse double, validation_std double"
    return create_local_df(
        df.sparkSession, curve, f"step_no int, alpha double, {metrics_schema}"
    )


def bias_and_variance(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    learners: NamedLearners,
    is_test: str,
    replicates: int = 80,
) -> DataFrame:
    """Decompose each model's test error by refitting it on bootstrap resamples of the training rows.

    ``bias_squared`` is measured against noisy targets, so it already includes the noise. ``expected_mse``
    is therefore the expected test error, while ``total`` adds the noise estimate on top.
    """
    uses_expr = f"if({is_test}, array_repeat({TEST}, {replicates}), {bootstrap_counts_expr(replicates)})"
    examples = Examples.with_uses(
        df, features, label, uses_expr, predict_training=[False] * replicates
    )
    agg_exprs = (
        "count(*) AS test_rows",
        "avg(error * error) AS bias_squared",
        "avg(spread) AS prediction_variance",
        "greatest(var_pop(error) - avg(spread), 0D) AS noise",
    )
    return (
        predict_all(examples, learners)
        .groupBy("model_name", "row_id")
        .agg(
            F.expr("avg(actual - predicted) AS error"),
            F.expr("var_pop(predicted) AS spread"),
        )
        .groupBy("model_name")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            "bias_squared + prediction_variance + noise AS total",
            "bias_squared + prediction_variance AS expected_mse",
        )
    )
