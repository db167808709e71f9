"""Jobs that evaluate and rank models, clusterings and agents from their logged outputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.clustering.dbscan import NOISE
from loadlens.clustering.quality import Clusterings
from loadlens.clustering.segments import cluster_outlines, segment_summary
from loadlens.functions.numeric import is_finite_vector
from loadlens.operators import agent_logs
from loadlens.operators import classification_metrics as classifiers
from loadlens.operators import regression_metrics as regressors
from loadlens.operators.distributions import box_stats
from loadlens.operators.policies import with_lift
from loadlens.operators.ranking import (
    REGRESSION_WEIGHTS,
    Stage,
    best_first,
    leaderboard,
    nested_report,
    weighted_ranking,
    with_place,
)
from loadlens.runtime import materialize
from loadlens.sources.outputs import Outputs, round_doubles
from loadlens.sources.tables import read_table

_POINT_DIMENSIONS = 4


def _read_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regression_predictions")


def _read_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_predictions")


def _filter_test_split(predictions: DataFrame) -> DataFrame:
    return predictions.filter("split_name = 'test'")


def _read_clustered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_table(spark, data_dir, "clustered_points")
    return points.filter(
        f"cluster_no IS NOT NULL AND {is_finite_vector('features', _POINT_DIMENSIONS)}"
    )


def regression_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every logged regression model on its test predictions. Writes ``metrics.csv``, highest R2 first."""
    metrics = materialize(
        regressors.regression_metrics(_read_regression_predictions(spark, data_dir))
    )
    report = round_doubles(best_first(metrics, "r2"), 4, mape_pct=2)
    Outputs.at(spark, output_dir, "regression_metrics_report").write(
        {"metrics.csv": report}
    )
    return metrics


def classification_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every logged classifier on its test predictions.

    Writes ``metrics.csv``, highest accuracy first, which also includes ROC AUC and cross-validation scores.
    """
    metrics = materialize(
        classifiers.full_classification_metrics(
            _read_class_predictions(spark, data_dir)
        )
    )
    report = round_doubles(best_first(metrics, "accuracy"), 4)
    Outputs.at(spark, output_dir, "classification_metrics_report").write(
        {"metrics.csv": report}
    )
    return metrics.drop("auc", "folds", "cv_mean", "cv_std")


def clustering_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every logged clustering. Writes ``metrics.csv``, and ``skipped.csv`` for those with too few clusters."""
    scores = materialize(
        Clusterings(_read_clustered_points(spark, data_dir), _POINT_DIMENSIONS)
        .scores()
        .drop("noise_rows")
    )
    metrics = scores.filter("silhouette IS NOT NULL")
    Outputs.at(spark, output_dir, "clustering_metrics_report").write(
        {
            "metrics.csv": round_doubles(
                best_first(metrics, "silhouette", "algorithm_name"), 4
            ),
            "skipped.csv": scores.filter("silhouette IS NULL").select(
                "algorithm_name", "clusters"
            ),
        }
    )
    return metrics


def policy_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report training and evaluation metrics for every logged run of a scaling agent. Writes ``metrics.csv``."""
    logs = (
        read_table(spark, data_dir, name) for name in ("agent_steps", "training_logs")
    )
    metrics = materialize(agent_logs.run_report(*logs))
    Outputs.at(spark, output_dir, "policy_metrics_report").write(
        {"metrics.csv": round_doubles(metrics, 3, sla_pct=2)}
    )
    return metrics


def compare_agents(
    spark: SparkSession, data_dir: str, baseline: str = "random"
) -> DataFrame:
    """Compare logged agents across all runs by reward, action distribution, SLA breaches and lift over a baseline."""
    agent_metrics = agent_logs.evaluation_summary(
        read_table(spark, data_dir, "agent_steps"), ["agent"]
    )
    return with_lift(agent_metrics, baseline, name="agent")


def _rank_regressors(
    predictions: DataFrame, weights: Mapping[str, float] = REGRESSION_WEIGHTS
) -> DataFrame:
    return weighted_ranking(regressors.regression_metrics(predictions), weights)


def _rank_classifiers(predictions: DataFrame) -> DataFrame:
    scores = classifiers.classification_metrics(predictions).select(
        "model_name", "accuracy", "weighted_f1"
    )
    return with_place(scores, "round(weighted_f1, 4)")


def rank_regressors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] = REGRESSION_WEIGHTS,
) -> DataFrame:
    """Rank logged regression models by a weighted score of their normalised test metrics. Writes ``ranking.csv``."""
    ranking = materialize(
        _rank_regressors(_read_regression_predictions(spark, data_dir), weights)
    )
    Outputs.at(spark, output_dir, "rank_regressors").write({"ranking.csv": ranking})
    return ranking


def rank_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank logged classifiers by weighted F1 and include their cross-validation scores. Writes ``ranking.csv``."""
    predictions = _read_class_predictions(spark, data_dir)
    ranking = materialize(
        _rank_classifiers(predictions)
        .join(classifiers.fold_accuracies(predictions), "model_name", "left")
        .selectExpr(
            "model_name",
            "accuracy",
            "weighted_f1",
            "nvl(folds, 0) AS folds",
            "cv_mean",
            "cv_std",
            "place",
            "place <= 6 AS in_top_six",
        )
    )
    Outputs.at(spark, output_dir, "rank_classifiers").write(
        {"ranking.csv": round_doubles(best_first(ranking, "-place"), 4)}
    )
    return ranking


def _unsupervised_stages(
    spark: SparkSession, data_dir: str, decimals: int
) -> dict[str, Stage]:
    """Build the clustering and policy stages, each ranked by its primary metric rounded to ``decimals`` places."""
    clustering_metrics = (
        Clusterings(_read_clustered_points(spark, data_dir), _POINT_DIMENSIONS)
        .scores()
        .filter("silhouette IS NOT NULL")
    )
    agent_metrics = agent_logs.evaluation_summary(
        read_table(spark, data_dir, "agent_steps"), ["agent"]
    )
    return {
        "clustering": Stage.ranked_by(
            clustering_metrics,
            "algorithm_name",
            ["silhouette", "davies_bouldin"],
            decimals,
        ),
        "policy": Stage.ranked_by(
            agent_metrics, "agent", ["mean_reward", "sla_pct"], decimals
        ),
    }


def stage_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    more_stages: Mapping[str, Stage] | None = None,
) -> DataFrame:
    """List each stage's best model with its stage-specific metrics. Writes ``leaderboard.csv``."""
    stages = {
        "regression": Stage(
            _rank_regressors(_read_regression_predictions(spark, data_dir)),
            "model_name",
            ["r2", "rmse"],
        ),
        "classification": Stage(
            _rank_classifiers(_read_class_predictions(spark, data_dir)),
            "model_name",
            ["accuracy", "weighted_f1"],
        ),
        **_unsupervised_stages(spark, data_dir, decimals=9),
        **(more_stages or {}),
    }
    leaderboard_df = materialize(leaderboard(stages))
    Outputs.at(spark, output_dir, "stage_leaderboard").write(
        {"leaderboard.csv": leaderboard_df.coalesce(1)}
    )
    return leaderboard_df


def master_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the best result of every stage in a single row. Writes ``report.json`` with every model's metrics.

    Each stage is ranked by its primary metric only, so the best models can differ from the leaderboard's.
    """
    regression = regressors.regression_metrics(
        _read_regression_predictions(spark, data_dir)
    )
    classification = classifiers.classification_metrics(
        _read_class_predictions(spark, data_dir)
    )
    stages = {
        "regression": Stage.ranked_by(regression, "model_name", ["r2", "rmse"]),
        "classification": Stage.ranked_by(
            classification, "model_name", ["accuracy", "weighted_f1"]
        ),
        **_unsupervised_stages(spark, data_dir, decimals=4),
    }
    report = materialize(nested_report(stages))
    Outputs.at(spark, output_dir, "master_report").write({"report.json": report})
    best_model_aliases = (
        "regression_model",
        "classification_model",
        "clustering_algorithm",
        "agent",
    )
    select_exprs = []
    for alias, (stage_name, stage) in zip(best_model_aliases, stages.items()):
        select_exprs += [
            f"{stage_name}.best.{stage.name} AS {alias}",
            *(f"{stage_name}.best.{metric}" for metric in stage.headline),
        ]
    return report.selectExpr(*select_exprs)


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged regressor's test residual histogram and a fitted normal curve."""
    return regressors.residual_histograms(
        _filter_test_split(_read_regression_predictions(spark, data_dir))
    )


def residual_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each logged regressor's test residuals."""
    return box_stats(
        regressors.compute_residuals(
            _filter_test_split(_read_regression_predictions(spark, data_dir))
        ),
        ["model_name"],
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each logged classifier's test confusion matrix, as counts and as percentages of the true class."""
    return classifiers.confusion_matrix(
        _filter_test_split(_read_class_predictions(spark, data_dir))
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each logged classifier, with macro and weighted averages."""
    return classifiers.per_class_report(
        _filter_test_split(_read_class_predictions(spark, data_dir))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged classifier's exact one-vs-rest ROC AUC, per class and as a weighted average."""
    return classifiers.roc_auc_scores(
        _filter_test_split(_read_class_predictions(spark, data_dir))
    )


def loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each loss function for every logged model and split."""
    losses = regressors.regression_losses(
        _read_regression_predictions(spark, data_dir)
    ).union(classifiers.classification_losses(_read_class_predictions(spark, data_dir)))
    aggregates = (F.expr("count(*) AS row_count"), F.expr("avg(loss) AS mean_loss"))
    return losses.groupBy("model_name", "split_name", "loss_name").agg(*aggregates)


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of every logged cluster. The cost is quadratic in the number of points."""
    clusterings = Clusterings(
        _read_clustered_points(spark, data_dir).filter(f"cluster_no != {NOISE}"),
        _POINT_DIMENSIONS,
    )
    return clusterings.exact_silhouettes().withColumn(
        "cluster_no", F.expr("int(cluster_no)")
    )


def cluster_ellipses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged cluster's centroid, spread and orientation in two dimensions."""
    return cluster_outlines(_read_clustered_points(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each logged cluster by its size and each feature's raw and min-max scaled mean."""
    summary = segment_summary(
        _read_clustered_points(spark, data_dir), _POINT_DIMENSIONS, key="point_id"
    ).filter(f"cluster_no != {NOISE}")
    return summary.selectExpr(
        "*", "posexplode(means) AS (feature_no, mean)"
    ).selectExpr(
        "algorithm_name",
        "cluster_no",
        "feature_no",
        "points",
        "share_pct",
        "noise_pct",
        "mean",
        "stds[feature_no] AS std",
        "scaled_means[feature_no] AS scaled_mean",
    )
