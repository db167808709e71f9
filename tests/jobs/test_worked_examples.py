"""Test jobs on small inputs against hand-computed results. All data, including names, is synthetic."""

import hashlib
import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadlens.columns import STATE_MEASURES
from loadlens.plans import evaluation, preparation, quiz
from loadlens.streaming import live_tables, readings
from tests.support import runs_job

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)
CALM = [0.1] * 6
SLOW = [0.1, 0.1, 0.1, 0.1, 0.9, 0.1]
BUSY = [0.9] + [0.1] * 5


def make_reading(row_id, vm_id, cpu, time, power=100.0):
    return (
        row_id,
        vm_id,
        f"2025-03-03 10:00:0{row_id}",
        cpu,
        50.0,
        5.0,
        power,
        120.0,
        time,
        0.5,
        "io",
        "low",
        "done",
    )


def make_quiz_attempt(first_id, reg_no, started_at, letters):
    return [
        (first_id + i, reg_no, "Made Up", started_at, i + 1, letter)
        for i, letter in enumerate(letters)
    ]


# After min-max scaling, CPU is [0, 0.125, 0.5, 1], time is [1, ~0.5, ~0.33, 0], and power is [0, 0.5, 1, 0].
READINGS = [
    make_reading(1, "a", 10.0, 120.0),
    make_reading(2, "a", 20.0, 60.0, power=150.0),
    make_reading(3, None, 50.0, 40.0, power=200.0),
    make_reading(4, "a", 90.0, 1.0),
]
TABLES = {
    "vm_telemetry": READINGS,
    "workload_samples": [
        (row[0], *row[3:7], *row[8:10], 0.0, "Low") for row in READINGS
    ],
    "regression_predictions": [
        *(
            (i, "m", "test", 10.0, predicted)
            for i, predicted in enumerate([10.0, 9.5, 6.0, math.nan])
        ),
        (4, "m", "train", 1.0, 2.0),
    ],
    "class_predictions": [
        (0, "m", "test", None, 0, 0, [0.5, 0.5]),
        (1, "m", "test", None, 0, 0, None),
        (2, "m", "test", None, 0, 2, None),
        (3, "m", "test", None, 1, 0, [0.75, 0.25]),
        (4, "m", "test", None, None, 0, None),
        *(
            (5, "m", "cv", fold_no, 1, predicted, None)
            for fold_no, predicted in [(0, 1), (1, 1), (1, 0)]
        ),
        (0, "M", "test", None, 1, 1, None),
    ],
    "clustered_points": [
        (i, "k", [x, 0.0, 0.0, 0.0], cluster_no)
        for i, (x, cluster_no) in enumerate(
            [(1.0, 0), (3.0, 0), (6.0, 1), (11.0, -1), (99.0, None)]
        )
    ],
    "agent_steps": [
        (1, "dqn", "train", 0, 1, CALM, 0, 0.0, CALM, False),
        (1, "dqn", "train", 0, 2, [0.19] * 6, 0, 0.0, CALM, False),
        (1, "dqn", "train", 10, 1, CALM, 0, 0.0, CALM, False),
        (1, "dqn", "train", 10, 2, BUSY, 0, 0.0, CALM, False),
        *[(1, "dqn", "eval", 0, 1, CALM, 0, 1.0, SLOW, False)] * 2,
        (1, "dqn", "eval", 0, 2, CALM, -1, 1.0, CALM, True),
        (1, "dqn", "eval", 1, 1, CALM, 2, 3.0, CALM, False),
        (1, "dqn", "eval", 1, 3, CALM, None, 1.0, CALM, True),
        (2, "random", "eval", 0, 1, CALM, 3, -2.0, CALM, False),
        (2, "random", "eval", 0, 2, CALM, 1, math.nan, SLOW, False),
    ],
    "training_logs": [
        (1, 0, "reward", 1.0),
        *[(1, 1, "reward", 4.0)] * 2,
        (1, 2, "reward", None),
        (1, 0, "loss", 9.0),
    ],
    "quiz_key": [
        (
            question_id,
            section,
            "salt",
            hashlib.sha256(f"salt{letter}".encode()).hexdigest(),
        )
        for question_id, section, letter in zip(
            (1, 2, 3, 4), ("one", "one", "two", "two"), "ABCD"
        )
    ],
    "quiz_responses": [
        *make_quiz_attempt(10, " abc12", TUESDAY, ["a", "B ", "C", "A"]),
        *make_quiz_attempt(20, "ABC12", MONDAY, "ABCD"),
        *make_quiz_attempt(30, "ABC12", TUESDAY, "DDDD"),
        *make_quiz_attempt(40, "XYZ99", MONDAY, "ABCE"),
    ],
}
STEP_COLUMNS = "run_id agent phase episode_no step_no this_state action_no reward next_state done".split()
SAMPLE_COLUMNS = ["row_id", *STATE_MEASURES, "resource_utilisation", "workload_class"]


@pytest.fixture(scope="module")
def data_dir(data_dir, tmp_path_factory):
    """Write ``TABLES`` to a temporary directory using the sample tables' schemas, and return its path."""
    tmp_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        columns = {"agent_steps": STEP_COLUMNS, "workload_samples": SAMPLE_COLUMNS}.get(
            name, schema.names
        )
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_dir / f"{name}.parquet"
        )
    return str(tmp_dir)


def assert_rows(result, columns, expected, predicate=lambda row: True):
    """Assert that the given columns of the rows matching ``predicate`` equal ``expected``, which must be sorted."""
    actual = sorted(
        [row[name] for name in columns.split()]
        for row in result.table.to_pylist()
        if predicate(row)
    )
    assert actual == [
        [pytest.approx(x) if isinstance(x, float | int | list) else x for x in row]
        for row in expected
    ]


@runs_job(preparation.load_level_summary)
def test_load_levels(result):
    expected = [
        ("Critical", 1, 120, 100),
        ("Low", 2, (1 + 2) / 2, 125),
        ("Medium", 1, 3, 200),
    ]
    assert_rows(result, "cpu_load_level row_count mean_throughput mean_power", expected)


@runs_job(preparation.log_skewed_features)
def test_only_throughput_is_skewed(result):
    # Throughputs 1, 2, 3 and 120 have mean 31.5, and second and third central moments 2611.25 and 153990.
    skewness = 153990 / 2611.25**1.5 * math.sqrt(4 * 3) / 2
    expected = [
        (row_id, "log_throughput", math.log(1 + x), skewness)
        for row_id, x in enumerate([1, 2, 3, 120], 1)
    ]
    assert_rows(result, "row_id feature log_value skewness", expected)


@runs_job(evaluation.compare_agents)
def test_action_distribution_excludes_unknown_actions(result):
    expected = [
        ("dqn", 3, [50, 0, 50, 0], 25, False, 250),
        ("random", -2, [0, 0, 0, 100], 0, True, 0),
    ]
    assert_rows(
        result, "agent mean_reward action_pcts sla_pct meets_sla lift_pct", expected
    )


@runs_job(evaluation.policy_metrics_report)
def test_policy_metrics_report(result):
    columns = "run_id train_episodes best_train_reward last_100_mean eval_episodes std_reward min_reward max_reward"
    assert_rows(
        result, columns, [(1, 2, 4, 2.5, 2, 1, 2, 4), (2, 0, None, None, 1, 0, -2, -2)]
    )


@runs_job(evaluation.rank_classifiers)
def test_classifier_ranking(result):
    expected = [
        ("M", 1, 1, 0, None, None, 1),
        ("m", 0.5, 3 / 4 * 2 / 3, 2, 0.75, 0.25, 2),
    ]
    assert_rows(
        result, "model_name accuracy weighted_f1 folds cv_mean cv_std place", expected
    )


@runs_job(evaluation.residual_profile)
def test_residual_histogram(result):
    # Residuals 0, 0.5 and 4 have mean 1.5 and variance 19/6. The bin width is 0.1.
    def normal_pdf(x):
        return math.exp(-((x - 1.5) ** 2) / (19 / 3)) / math.sqrt(math.pi * 19 / 3)

    expected = [
        (bin_no, x, 1, 10 / 3, normal_pdf(x))
        for bin_no, x in [(0, 0.05), (5, 0.55), (39, 3.95)]
    ]
    assert_rows(
        result,
        "bin_no centre row_count density normal_density",
        expected,
        lambda row: row["row_count"],
    )
    assert result.table.num_rows == 40


@runs_job(evaluation.confusion_matrices)
def test_confusion_matrix(result):
    cells = [
        (2, 200 / 3),
        (0, 0),
        (1, 100 / 3),
        (1, 100),
        (0, 0),
        (0, 0),
        (0, None),
        (0, None),
        (0, None),
    ]
    expected = [
        ("M", 1, 1, 1, 100),
        *(("m", *divmod(i, 3), *cell) for i, cell in enumerate(cells)),
    ]
    assert_rows(result, "model_name actual predicted row_count actual_pct", expected)


@runs_job(evaluation.class_report)
def test_class_report(result):
    scores = [
        ("0", 3, 2 / 3),
        ("1", 1, 0),
        ("2", 0, 0),
        ("macro", 4, 2 / 9),
        ("weighted", 4, 0.5),
    ]
    expected = [(name, support, score, score, score) for name, support, score in scores]
    columns = "class_name support class_precision class_recall f1"
    assert_rows(result, columns, expected, lambda row: row["model_name"] == "m")


@runs_job(evaluation.loss_report)
def test_losses(result):
    expected = [
        ("test", "binary_cross_entropy", 2, math.log(2 * 4) / 2),
        ("test", "cross_entropy", 2, math.log(2 * 4) / 2),
        ("test", "huber", 3, (0.125 + 3.5) / 3),
        ("test", "squared_error", 3, (0.25 + 16) / 3),
        ("train", "huber", 1, 0.5),
        ("train", "squared_error", 1, 1),
    ]
    assert_rows(result, "split_name loss_name row_count mean_loss", expected)


@runs_job(evaluation.segment_profiles)
def test_segment_profiles(result):
    expected = [
        (0, 2, 200 / 3, 25, 2, math.sqrt(2), 0.1),
        (1, 1, 100 / 3, 25, 6, None, 0.5),
    ]
    columns = "cluster_no points share_pct noise_pct mean std scaled_mean"
    assert_rows(result, columns, expected, lambda row: row["feature_no"] == 0)


@runs_job(quiz.grade_quiz_sittings)
def test_grades_first_answers_of_completed_attempts(result):
    expected = [
        ("ABC12", MONDAY, 4, 100, "A", "None"),
        ("ABC12", TUESDAY, 3, 75, "B", "Q4"),
    ]
    assert_rows(
        result, "reg_no started_at score percentage grade wrong_questions", expected
    )


@runs_job(quiz.section_scores)
def test_section_scores(result):
    expected = [("one", 2, 2, "PASS"), ("two", 1, 2, "OK")]
    assert_rows(
        result,
        "section_name correct total verdict",
        expected,
        lambda row: row["started_at"] == TUESDAY,
    )


@runs_job(readings.stream_episodes)
def test_running_rewards(result):
    expected = [
        (1, "a", 1, 0.4),
        (2, "a", 2, 2.3),
        (3, "unknown_id", 1, 1.7),
        (4, "a", 3, 4.2),
    ]
    assert_rows(result, "row_id vm_id step_no running_reward", expected)


@runs_job(live_tables.stream_episode_totals)
def test_episode_totals(result):
    expected = [(1, 0, 2, 2, 1, True), (1, 1, 2, 4, 0, False), (2, 0, 2, -2, 1, False)]
    assert_rows(
        result,
        "run_id episode_no step_count total_reward sla_breaches is_complete",
        expected,
    )


@runs_job(live_tables.stream_latest_results)
def test_latest_results(result):
    assert_rows(
        result,
        "reg_no sittings started_at score grade",
        [("ABC12", 2, TUESDAY, 3, "B")],
    )
