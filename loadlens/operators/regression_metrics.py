"""Regression metrics from a long-format table of ``model_name``, ``split_name``, ``actual`` and ``predicted``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numeric import all_finite, normal_density, snap_to_zero
from loadlens.operators.distributions import histogram
from loadlens.operators.ranking import splits_side_by_side


def _with_errors(predictions: DataFrame) -> DataFrame:
    return predictions.filter(all_finite(["actual", "predicted"])).selectExpr(
        "*", "actual - predicted AS error"
    )


def regression_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute error metrics per group over rows where ``actual`` and ``predicted`` are both finite.

    R2 and explained variance are null where the actuals are constant.
    """
    variance_expr = "if(min(actual) < max(actual), var_pop(actual), NULL)"
    agg_exprs = (
        "count(*) AS row_count",
        f"1 - try_divide(avg(error * error), {variance_expr}) AS r2",
        "avg(error * error) AS mse",
        "sqrt(avg(error * error)) AS rmse",
        "avg(abs(error)) AS mae",
        "100 * avg(abs(try_divide(error, actual))) AS mape_pct",
        f"1 - try_divide(var_pop(error), {variance_expr}) AS explained_variance",
        "max(error) - min(error) AS error_range",
    )
    return _with_errors(predictions).groupBy(*by).agg(*map(F.expr, agg_exprs))


def regression_metrics(predictions: DataFrame, num_features: int = 1) -> DataFrame:
    """Return each model's test metrics and its overfitting gap (training R2 minus test R2).

    When the actuals are constant, R2 is 1 for perfect predictions and 0 otherwise; explained variance is 1
    if the errors are also constant. ``num_features`` is used to compute adjusted R2.
    """
    scores_df = regression_scores(
        predictions.filter("split_name IN ('train', 'test')"),
        ["model_name", "split_name"],
    )
    train_r2, test_r2 = (
        f"coalesce({split}.r2, double({split}.mae = 0))" for split in ("train", "test")
    )
    residual_dof = f"(test.row_count - {num_features + 1})"
    metric_exprs = {
        "r2": test_r2,
        "adjusted_r2": f"if({residual_dof} > 0, 1 - (1 - {test_r2}) * (test.row_count - 1) / {residual_dof}, NULL)",
        **{name: f"test.{name}" for name in ("rmse", "mae", "mape_pct")},
        "explained_variance": "coalesce(test.explained_variance, double(test.error_range = 0))",
        "overfit_gap": f"{train_r2} - {test_r2}",
    }
    return (
        splits_side_by_side(scores_df)
        .filter("test IS NOT NULL")
        .selectExpr(
            "model_name",
            "test.row_count AS test_rows",
            *(
                f"{snap_to_zero(expr, 1e-12)} AS {name}"
                for name, expr in metric_exprs.items()
            ),
        )
    )


def compute_residuals(predictions: DataFrame) -> DataFrame:
    """Return each model's residuals (actual minus predicted) in a ``value`` column."""
    return _with_errors(predictions).selectExpr("model_name", "error AS value")


def residual_histograms(predictions: DataFrame, bins: int = 40) -> DataFrame:
    """Return each model's residual histogram with a fitted normal density."""
    residuals_df = compute_residuals(predictions)
    agg_exprs = ("avg(value) AS residual_mean", "stddev_pop(value) AS residual_std")
    density_expr = snap_to_zero(
        normal_density("centre", "residual_mean", "residual_std"), 1e-100
    )
    return (
        histogram(residuals_df, ["model_name"], bins)
        .selectExpr("*", "(lower_edge + upper_edge) / 2 AS centre")
        .join(
            residuals_df.groupBy("model_name").agg(*map(F.expr, agg_exprs)),
            "model_name",
        )
        .selectExpr(
            "model_name",
            "bin_no",
            "centre",
            "row_count",
            "density",
            f"if(residual_std > 0, {density_expr}, NULL) AS normal_density",
            "residual_mean",
            "residual_std",
        )
    )


def regression_losses(predictions: DataFrame) -> DataFrame:
    """Return each row's squared error and Huber loss (delta = 1) as ``loss_name`` and ``loss``."""
    huber_expr = "if(abs(error) <= 1, error * error / 2, abs(error) - 0.5D)"
    return _with_errors(predictions).selectExpr(
        "model_name",
        "split_name",
        f"stack(2, 'squared_error', error * error, 'huber', {huber_expr}) AS (loss_name, loss)",
    )
