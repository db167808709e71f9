"""Summaries of the steps and training metrics logged by scaling agents. Records may be late or duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.columns import STATE_MEASURES
from loadlens.functions.numeric import (
    finite_or_null,
    is_finite,
    is_finite_vector,
    snap_to_zero,
)
from loadlens.functions.rewards import ACTIONS, logged_sla_breach, logged_state_id
from loadlens.functions.sql import array
from loadlens.operators.ordering import (
    cumulative_sum,
    with_ordered_stats,
    rolling_means,
    tail_summary,
)
from loadlens.runtime import materialize

STEP_KEY = ("run_id", "episode_no", "step_no")

# Window sizes in episodes: the reward rolling mean, other metrics' rolling means, and the report's trailing mean.
REWARD_WINDOW = 30
METRIC_WINDOW = 20
RECENT_EPISODES = 100


def _is_complete_state(state: str) -> str:
    """Build a SQL predicate checking that a logged state has a finite value for every state measure."""
    return is_finite_vector(state, len(STATE_MEASURES))


def _filter_valid_training_steps(steps: DataFrame) -> DataFrame:
    """Keep training steps with two complete states, a known action and a finite reward. Does not deduplicate."""
    return steps.filter(
        f"phase = 'train' AND action_no BETWEEN 0 AND {len(ACTIONS) - 1} AND {is_finite('reward')}"
        f" AND {_is_complete_state('this_state')} AND {_is_complete_state('next_state')}"
    )


def discrete_training_steps(steps: DataFrame) -> DataFrame:
    """Return deduplicated valid training steps, with states encoded as ``state_id`` and ``next_state_id``."""
    state_ids = (
        f"{logged_state_id('this_state')} AS state_id",
        f"{logged_state_id('next_state')} AS next_state_id",
    )
    return (
        _filter_valid_training_steps(steps)
        .selectExpr(*STEP_KEY, *state_ids, "action_no", "reward", "done")
        .distinct()
    )


def continuous_training_steps(steps: DataFrame) -> DataFrame:
    """Return deduplicated valid training steps, adding ``row_id`` and ``rewards`` (NaN for actions not taken)."""
    rewards = array(
        f"if(action_no = {i}, reward, double('NaN'))" for i in range(len(ACTIONS))
    )
    row_id = f"xxhash64({', '.join(STEP_KEY)})"
    return (
        _filter_valid_training_steps(steps)
        .distinct()
        .selectExpr("*", f"{row_id} AS row_id", f"{rewards} AS rewards")
    )


def evaluation_states(steps: DataFrame) -> DataFrame:
    """Return the deduplicated step key and ``this_state`` of evaluation steps with a complete state."""
    return (
        steps.filter(f"phase = 'eval' AND {_is_complete_state('this_state')}")
        .select(*STEP_KEY, "this_state")
        .distinct()
    )


def evaluation_steps(steps: DataFrame) -> DataFrame:
    """Deduplicate evaluation steps, nulling non-finite rewards and adding ``sla_breach``. Supports streaming."""
    outcome_exprs = (
        f"{finite_or_null('reward')} AS reward",
        f"{logged_sla_breach('next_state')} AS sla_breach",
    )
    eval_steps = steps.filter("phase = 'eval'").selectExpr(
        *STEP_KEY, "agent", "action_no", "done", *outcome_exprs
    )
    return (
        eval_steps.dropDuplicates(STEP_KEY)
        if steps.isStreaming
        else eval_steps.distinct()
    )


def evaluation_summary(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate episode rewards, SLA breach rate and action distribution by ``agent``, ``run_id`` or both.

    Only steps with a finite reward count. The distribution covers known actions and holds nulls if there are none.
    """
    episode_aggs = (
        "sum(reward) AS reward",
        "count(*) AS steps",
        "count_if(sla_breach) AS breaches",
        *(f"count_if(action_no = {i}) AS {action}" for i, action in enumerate(ACTIONS)),
    )
    action_pcts = array(
        f"try_divide(100D * sum({action}), sum({' + '.join(ACTIONS)}))"
        for action in ACTIONS
    )
    summary_aggs = (
        "count(*) AS eval_episodes",
        "avg(reward) AS mean_reward",
        "stddev_pop(reward) AS std_reward",
        "min(reward) AS min_reward",
        "max(reward) AS max_reward",
        "100D * sum(breaches) / sum(steps) AS sla_pct",
        f"{action_pcts} AS action_pcts",
    )
    valid_steps = evaluation_steps(steps).filter("reward IS NOT NULL")
    episodes = valid_steps.groupBy("agent", "run_id", "episode_no").agg(
        *map(F.expr, episode_aggs)
    )
    return episodes.groupBy(*by).agg(*map(F.expr, summary_aggs))


def _distinct_finite_metrics(logs: DataFrame) -> DataFrame:
    return (
        logs.filter(is_finite("metric_value"))
        .select("run_id", "metric", "episode_no", "metric_value")
        .distinct()
    )


def run_report(steps: DataFrame, logs: DataFrame) -> DataFrame:
    """Report training and evaluation metrics per run. Training rewards are null for runs that never trained."""
    rewards = _distinct_finite_metrics(logs.filter("metric = 'reward'"))
    training = tail_summary(
        rewards, "metric_value", "episode_no", ["run_id"], RECENT_EPISODES
    )
    evaluation = evaluation_summary(steps, ["run_id", "agent"]).drop("action_pcts")
    return evaluation.join(training, "run_id", "left").selectExpr(
        "run_id",
        "agent",
        "coalesce(row_count, 0) AS train_episodes",
        "best AS best_train_reward",
        f"tail_mean AS last_{RECENT_EPISODES}_mean",
        *evaluation.columns[2:],
    )


def smoothed_curves(logs: DataFrame) -> DataFrame:
    """Compute rolling means and running totals per run and metric. A loss of 0 ("not trained yet") is excluded."""
    group_cols = ["run_id", "metric"]
    metrics = materialize(
        _distinct_finite_metrics(logs.filter("metric != 'loss' OR metric_value > 0"))
    )
    cumulative = with_ordered_stats(
        metrics, ["episode_no"], group_cols, sums=["metric_value"]
    )
    smoothed_expr = f"if(metric = 'reward', mean_{REWARD_WINDOW}, mean_{METRIC_WINDOW})"
    return rolling_means(
        cumulative, "metric_value", group_cols, [REWARD_WINDOW, METRIC_WINDOW]
    ).selectExpr(
        *metrics.columns,
        f"{snap_to_zero(smoothed_expr, 1e-9)} AS smoothed",
        f"{snap_to_zero('metric_value_running', 1e-9)} AS running_total",
    )


def states_visited(steps: DataFrame) -> DataFrame:
    """Count each training episode's distinct states, those new to its run, and the run's cumulative total."""
    visits = (
        steps.filter(f"phase = 'train' AND {_is_complete_state('this_state')}")
        .selectExpr(
            "run_id", "episode_no", f"{logged_state_id('this_state')} AS state_id"
        )
        .distinct()
    )
    first_visits = visits.groupBy("run_id", "state_id").agg(
        F.expr("min(episode_no) AS episode_no")
    )
    episodes = (
        visits.selectExpr("*", "false AS is_new")
        .unionByName(first_visits.selectExpr("*", "true AS is_new"))
        .groupBy("run_id", "episode_no")
        .agg(
            F.expr("int(count_if(NOT is_new)) AS episode_states"),
            F.expr("int(count_if(is_new)) AS new_states"),
        )
    )
    cumulative = cumulative_sum(
        materialize(episodes), "new_states", ["episode_no"], ["run_id"]
    )
    return cumulative.selectExpr(
        *episodes.columns, "int(new_states_running) AS states_seen"
    )
