"""State and reward expressions for the autoscaling problem, over state measures scaled to ``[0, 1]``.

Rewards are integers in units of 0.1, so their sums are exact and independent of summation order.
"""

from collections.abc import Iterable

from loadlens.columns import STATE_MEASURES
from loadlens.functions.numeric import is_finite
from loadlens.functions.sql import array, case, number

# Actions in index order, episode length, state bin edges and the SLA execution time limit.
ACTIONS = ("scale_down", "hold", "scale_up", "migrate")
EPISODE_STEPS = 200
STATE_EDGES = (0.2, 0.4, 0.6, 0.8)
STATES = (len(STATE_EDGES) + 1) ** len(STATE_MEASURES)
SLA_TIME_LIMIT = 0.85

# Reward table, in tenths. An action's reward is its first matching case (or its default), plus the
# step cost and all applicable adjustments.
_ACTION_CASES = {
    "scale_down": (
        [("cpu_usage < 0.3D AND memory_usage < 0.3D", 20), ("cpu_usage > 0.7D", -15)],
        3,
    ),
    "hold": ([("cpu_usage BETWEEN 0.3D AND 0.7D", 10)], -3),
    "scale_up": (
        [("cpu_usage > 0.75D OR memory_usage > 0.75D", 20), ("cpu_usage < 0.3D", -5)],
        4,
    ),
    "migrate": ([("power_consumption > 0.7D", 18)], -5),
}
_STEP_COST = -1
SLA_BREACH = f"(execution_time > {number(SLA_TIME_LIMIT)})"
_ADJUSTMENTS = ((SLA_BREACH, -15), ("energy_efficiency > 0.7D", 5))


def reward_tenths(action: str) -> str:
    """Return a row's reward, in tenths, for the named action."""
    adjustments = " + ".join(
        f"if({condition}, {amount}, 0)" for condition, amount in _ADJUSTMENTS
    )
    return f"({case(*_ACTION_CASES[action])} + {adjustments} + {_STEP_COST})"


def chosen_reward_tenths(action_idx: str) -> str:
    """Return a row's reward, in tenths, for the action at the given index."""
    return f"{array(map(reward_tenths, ACTIONS))}[{action_idx}]"


def state_id(values: Iterable[str] = STATE_MEASURES) -> str:
    """Bin the values and encode the bin indices as the digits of one integer, most significant first."""
    id_expr = "0"
    for value in values:
        branches = (
            (f"{value} < {number(edge)}", bin_idx)
            for bin_idx, edge in enumerate(STATE_EDGES)
        )
        id_expr = (
            f"({id_expr} * {len(STATE_EDGES) + 1} + {case(branches, len(STATE_EDGES))})"
        )
    return id_expr


def logged_state_id(state: str) -> str:
    """Return the ``state_id`` of a state logged as an array."""
    return state_id(f"get({state}, {i})" for i in range(len(STATE_MEASURES)))


def logged_sla_breach(state: str) -> str:
    """Check whether a state logged as an array has a finite execution time above the SLA limit."""
    execution_time = f"get({state}, {STATE_MEASURES.index('execution_time')})"
    return f"coalesce({is_finite(execution_time)} AND {execution_time} > {number(SLA_TIME_LIMIT)}, false)"
