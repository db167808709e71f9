"""Classifier metrics from a long-format table of ``model_name``, ``actual``, ``predicted`` and ``probabilities``.

One scan computes the confusion matrices of all models; every score except ROC AUC is derived from them.
For those scores, an optional ``copies`` column gives each row's frequency weight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numeric import clip, is_finite, snap_to_zero
from loadlens.operators.joins import join_group_stats
from loadlens.operators.ordering import with_ordered_stats
from loadlens.runtime import materialize

_MODEL_KEY = ("model_name",)
_MIN_PROBABILITY = 1e-12


def _confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    valid_df = predictions.filter("actual IS NOT NULL AND predicted IS NOT NULL")
    weight_expr = "copies" if "copies" in predictions.columns else "1"
    return valid_df.groupBy(*by, "actual", "predicted").agg(
        F.expr(f"sum({weight_expr}) AS count")
    )


def _class_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class in ``actual`` or ``predicted``."""
    count_aggs = (
        "sum(if(actual = class, count, 0)) AS actuals",
        "sum(if(predicted = class, count, 0)) AS predictions",
        "sum(if(actual = predicted, count, 0)) AS hits",
    )
    return (
        _confusion_counts(predictions, by)
        .selectExpr("*", "explode(array_distinct(array(actual, predicted))) AS class")
        .groupBy(*by, "class")
        .agg(*map(F.expr, count_aggs))
        .selectExpr(
            "*",
            "coalesce(try_divide(hits, predictions), 0D) AS class_precision",
            "coalesce(try_divide(hits, actuals), 0D) AS class_recall",
            "2 * hits / (actuals + predictions) AS f1",
        )
    )


def classification_scores(
    predictions: DataFrame, by: Sequence[str] = _MODEL_KEY
) -> DataFrame:
    """Compute accuracy, support-weighted scores, Matthews correlation and Cohen's kappa per group."""
    n = "double(sum(actuals))"
    chance_agreement = "sum(double(actuals) * predictions)"
    covariance = f"(sum(hits) * {n} - {chance_agreement})"
    variance_product = (
        f"({n} * {n} - sum(pow(predictions, 2))) * ({n} * {n} - sum(pow(actuals, 2)))"
    )
    metrics = {
        "accuracy": f"sum(hits) / {n}",
        "balanced_accuracy": "avg(if(actuals > 0, class_recall, NULL))",
        "weighted_precision": f"sum(actuals * class_precision) / {n}",
        "weighted_recall": f"sum(actuals * class_recall) / {n}",
        "weighted_f1": f"sum(actuals * f1) / {n}",
        "mcc": f"coalesce(try_divide({covariance}, sqrt({variance_product})), 0D)",
        "kappa": f"try_divide({covariance}, {n} * {n} - {chance_agreement})",
    }
    aggs = [
        "sum(actuals) AS row_count",
        *(f"{snap_to_zero(expr, 1e-12)} AS {name}" for name, expr in metrics.items()),
    ]
    return _class_scores(predictions, by).groupBy(*by).agg(*map(F.expr, aggs))


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute :func:`classification_scores` for each model on its test split."""
    return classification_scores(
        predictions.filter("split_name = 'test'")
    ).withColumnRenamed("row_count", "test_rows")


def fold_accuracies(predictions: DataFrame) -> DataFrame:
    """Return the fold count and the accuracy mean and standard deviation for each model with a ``cv`` split."""
    held_out = predictions.filter("split_name = 'cv' AND fold_no IS NOT NULL")
    aggs = (
        "int(count(*)) AS folds",
        "avg(accuracy) AS cv_mean",
        "stddev_pop(accuracy) AS cv_std",
    )
    return (
        classification_scores(held_out, ["model_name", "fold_no"])
        .groupBy("model_name")
        .agg(*map(F.expr, aggs))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return each model's confusion matrix, including zero cells, as counts and percentages of the true class."""
    counts = _confusion_counts(predictions, _MODEL_KEY)
    cells = (
        counts.groupBy("model_name")
        .agg(
            F.expr(
                "array_union(collect_set(actual), collect_set(predicted)) AS classes"
            )
        )
        .selectExpr("*", "explode(classes) AS actual")
        .selectExpr("model_name", "actual", "explode(classes) AS predicted")
    )
    return cells.join(counts, ["model_name", "actual", "predicted"], "left").selectExpr(
        *cells.columns,
        "coalesce(count, 0) AS row_count",
        "100D * coalesce(count, 0) / sum(count) OVER (PARTITION BY model_name, actual) AS actual_pct",
    )


def per_class_report(predictions: DataFrame) -> DataFrame:
    """Report precision, recall and F1 per class, plus ``macro`` and ``weighted`` average rows."""
    stack_expr = "stack(3, 0, string(class), 1L, 1, 'macro', 1L, 2, 'weighted', actuals) AS (kind, class_name, weight)"
    mean_aggs = (
        f"sum(weight * {name}) / sum(weight) AS {name}"
        for name in ("class_precision", "class_recall", "f1")
    )
    return (
        _class_scores(predictions, _MODEL_KEY)
        .selectExpr("*", stack_expr)
        .groupBy("model_name", "kind", "class_name")
        .agg(F.expr("sum(actuals) AS support"), *map(F.expr, mean_aggs))
        .drop("kind")
    )


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    """Keep rows whose probabilities are all finite and include an entry for the actual class."""
    return predictions.filter(
        f"actual >= 0 AND actual < size(probabilities) AND forall(probabilities, p -> {is_finite('p')})"
    )


def roc_auc_scores(predictions: DataFrame) -> DataFrame:
    """Compute exact one-vs-rest ROC AUC per model and class, and its support-weighted mean.

    Rows are counted per distinct score, and a cumulative count gives the number of negatives ranked
    below each positive. Ties count as half.
    """
    valid_df = _filter_valid_scores(predictions)
    counts = valid_df.groupBy("model_name", F.expr("actual AS class_no")).count()
    classes = counts.selectExpr(
        "model_name",
        "class_no",
        "sum(count) OVER (PARTITION BY model_name) AS model_rows",
    )
    score_counts = materialize(
        join_group_stats(
            valid_df,
            classes,
            ["model_name"],
            "model_rows",
            spread_by="probabilities, spark_partition_id()",
        )
        .groupBy(
            "model_name",
            "class_no",
            F.expr("coalesce(get(probabilities, class_no), 0D) AS score"),
        )
        .agg(
            F.expr("count_if(actual = class_no) AS hits"),
            F.expr("count_if(actual != class_no) AS others"),
        )
    )
    aggs = (
        "sum(hits) AS positives",
        "sum(others) AS negatives",
        "try_divide(sum(hits * (others_running - others / 2)), double(sum(hits)) * sum(others)) AS auc",
    )
    model_window = "OVER (PARTITION BY model_name)"
    return (
        with_ordered_stats(
            score_counts, ["score"], ["model_name", "class_no"], sums=["others"]
        )
        .groupBy("model_name", "class_no")
        .agg(*map(F.expr, aggs))
        .selectExpr(
            "*",
            f"sum(auc * positives) {model_window} / sum(positives) {model_window} AS weighted_auc",
        )
    )


def full_classification_metrics(predictions: DataFrame) -> DataFrame:
    """Return each model's test metrics, with weighted ROC AUC and cross-validation scores where available."""
    auc_scores = roc_auc_scores(predictions.filter("split_name = 'test'"))
    return (
        classification_metrics(predictions)
        .join(
            auc_scores.groupBy("model_name").agg(F.expr("max(weighted_auc) AS auc")),
            "model_name",
            "left",
        )
        .join(fold_accuracies(predictions), "model_name", "left")
    )


def classification_losses(predictions: DataFrame) -> DataFrame:
    """Return per-row cross-entropy, plus binary cross-entropy for two classes, as ``loss_name`` and ``loss``."""
    p_actual = clip("get(probabilities, actual)", _MIN_PROBABILITY, 1)
    p_positive = clip("get(probabilities, 1)", _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    binary_loss = f"if(size(probabilities) = 2, 0 - ln(if(actual = 1, {p_positive}, 1 - {p_positive})), NULL)"
    losses = f"stack(2, 'cross_entropy', 0 - ln({p_actual}), 'binary_cross_entropy', {binary_loss}) AS (loss_name, loss)"
    return (
        _filter_valid_scores(predictions)
        .selectExpr("model_name", "split_name", losses)
        .filter("loss IS NOT NULL")
    )
