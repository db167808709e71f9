import numpy as np
import pytest

from loadlens.plans import evaluation, quiz
from tests import plain
from tests.support import assert_close, run_reference_sql, matrix, runs_job


@pytest.fixture(scope="module")
def clusterings(table):
    """Return the feature matrix and cluster labels for each algorithm."""
    points = table("clustered_points").dropna()
    points = points[points.features.map(lambda x: len(x) == 4 and np.isfinite(x).all())]
    return {
        name: (matrix(group.features), group.cluster_no.to_numpy())
        for name, group in points.groupby("algorithm_name")
    }


@pytest.fixture(scope="module")
def silhouettes(clusterings):
    multi_cluster = {
        name: data for name, data in clusterings.items() if len(set(data[1]) - {-1}) > 1
    }
    return {
        name: plain.silhouettes(*data).mean() for name, data in multi_cluster.items()
    }


@pytest.fixture(scope="module")
def agent_rewards(data_dir):
    by_agent = (
        run_reference_sql("policy_metrics_report", data_dir)
        .to_pandas()
        .groupby("agent")
    )
    return {
        name: np.average(group.mean_reward, weights=group.eval_episodes)
        for name, group in by_agent
    }


def best_of(scores):
    return max(sorted(scores), key=scores.get)


@runs_job(evaluation.stage_leaderboard)
def test_leaderboard_selects_top_model_per_stage(
    result, data_dir, silhouettes, agent_rewards
):
    actual = result.by("stage").set_index("stage")
    for stage, job, metrics in (
        ("regression", "rank_regressors", ["r2", "rmse"]),
        ("classification", "rank_classifiers", ["accuracy", "weighted_f1"]),
    ):
        top_model = (
            run_reference_sql(job, data_dir).to_pandas().set_index("place").loc[1]
        )
        assert actual.best_model[stage] == top_model.model_name
        assert_close(actual.loc[stage, metrics], top_model[metrics])
    assert (actual.best_model.clustering, actual.best_model.policy) == (
        best_of(silhouettes),
        best_of(agent_rewards),
    )
    assert_close(actual.mean_reward.policy, max(agent_rewards.values()))
    assert list(actual.notna().sum(axis=1)) == [4] * 4


@runs_job(evaluation.master_report)
def test_master_report_includes_best_models_and_ranked_records(
    result, data_dir, silhouettes, agent_rewards
):
    (actual,), (report,) = result.table.to_pylist(), result.written("report.json")
    r2 = dict(
        run_reference_sql("regression_metrics_report", data_dir)
        .to_pandas()
        .set_index("model_name")
        .r2.round(4)
    )
    assert [
        actual["regression_model"],
        actual["clustering_algorithm"],
        actual["agent"],
    ] == [*map(best_of, (r2, silhouettes, agent_rewards))]
    assert [
        record["model_name"] for record in report["regression"]["records"]
    ] == sorted(r2, key=lambda n: (-r2[n], n))
    assert report["classification"]["best"]["accuracy"] == actual["accuracy"]


@runs_job(evaluation.clustering_metrics_report)
def test_clustering_metrics(result, clusterings, silhouettes):
    actual = result.by("algorithm_name")
    assert list(actual.algorithm_name) == sorted(silhouettes)
    assert set(result.written("skipped.csv").algorithm_name) == set(clusterings) - set(
        silhouettes
    )
    for row in actual.itertuples():
        x, labels = clusterings[row.algorithm_name]
        assert_close(
            [row.points, row.clusters, row.noise_pct],
            [len(x), len(set(labels) - {-1}), 100 * np.mean(labels == -1)],
        )
        assert_close(row.silhouette, silhouettes[row.algorithm_name], atol=0.005)
        assert_close(
            [row.davies_bouldin, row.calinski_harabasz],
            plain.cluster_indices(x, labels),
        )


@runs_job(evaluation.silhouette_by_cluster)
def test_exact_silhouettes(result, clusterings, silhouettes):
    actual = result.by("algorithm_name", "cluster_no")
    assert set(actual.algorithm_name) == set(silhouettes)
    for name, group in actual.groupby("algorithm_name"):
        x, labels = (array[clusterings[name][1] != -1] for array in clusterings[name])
        scores = plain.silhouettes(x, labels)
        by_cluster = ((label, scores[labels == label]) for label in np.unique(labels))
        assert_close(
            group.iloc[:, 1:],
            [
                (label, len(s), s.mean(), s.min(), np.sum(s < -1e-9))
                for label, s in by_cluster
            ],
        )


@runs_job(evaluation.cluster_ellipses)
def test_ellipses_match_cluster_covariance(result, clusterings):
    actual = result.by("algorithm_name", "cluster_no")
    assert len(actual) == sum(
        len(set(labels) - {-1}) for _, labels in clusterings.values()
    )
    for row in actual.itertuples():
        x, labels = clusterings[row.algorithm_name]
        cluster_points = x[labels == row.cluster_no, :2]
        phi = np.radians(row.angle)
        axes = np.array([[np.cos(phi), -np.sin(phi)], [np.sin(phi), np.cos(phi)]]) * [
            row.width / 2,
            row.height / 2,
        ]
        assert 0 <= row.angle < 180 and row.width >= row.height
        assert_close([row.centre_x, row.centre_y], cluster_points.mean(axis=0))
        assert_close(axes @ axes.T, np.cov(cluster_points.T, bias=True))


@runs_job(evaluation.classification_metrics_report)
def test_classification_report_file_is_sorted_and_includes_cv_and_auc(result, data_dir):
    report = result.written("metrics.csv").set_index("model_name")
    expected_auc = (
        run_reference_sql("roc_auc", data_dir)
        .to_pandas()
        .groupby("model_name")
        .weighted_auc.max()
    )
    assert report.accuracy.is_monotonic_decreasing and report.cv_mean.notna().any()
    assert_close(report.auc, expected_auc.reindex(report.index), atol=5e-5)


@runs_job(quiz.validate_responses)
def test_responses_are_normalised(result, table):
    question_ids = set(table("quiz_key").question_id)

    def normalise(row):
        reg_no, name, letter = (
            value and value.strip()
            for value in (row.reg_no, row.full_name, row.typed_letter)
        )
        reg_no = reg_no and reg_no.upper()
        name = name and name.title()
        letter = letter and letter.upper()
        failures = {
            "bad_reg_no": len(reg_no or "") < 5,
            "bad_name": len((name or "").split()) < 2,
            "unknown_question": row.question_id not in question_ids,
            "bad_letter": letter not in list("ABCD"),
        }
        safe_id = reg_no and reg_no.translate(str.maketrans("/\\ ", "___"))
        return (
            row.response_id,
            reg_no,
            safe_id,
            name,
            letter,
            next(filter(failures.get, failures), None),
        )

    responses = table("quiz_responses").sort_values("response_id").itertuples()
    assert list(result.by("response_id").itertuples(index=False, name=None)) == list(
        map(normalise, responses)
    )
