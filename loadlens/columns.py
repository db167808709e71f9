"""Column name groups shared by the jobs."""

MEASURES = (
    "cpu_usage",
    "memory_usage",
    "network_traffic",
    "power_consumption",
    "num_executed_instructions",
    "execution_time",
    "energy_efficiency",
)
TASK_COLUMNS = ("task_type", "task_priority", "task_status")
READING_COLUMNS = ("vm_id", "datetime", *MEASURES, *TASK_COLUMNS)

STATE_MEASURES = tuple(name for name in MEASURES if name != "num_executed_instructions")
REGRESSION_TARGET = "execution_time"
REGRESSION_FEATURES = tuple(
    name for name in STATE_MEASURES if name != REGRESSION_TARGET
)
CLASSIFICATION_FEATURES = tuple(
    name for name in STATE_MEASURES if name != "energy_efficiency"
)

SHOPPER_FEATURES = (
    "age",
    "annual_income_k",
    "spending_score",
    "purchase_frequency",
    "recency_days",
)

UNKNOWN_MACHINE = "unknown_id"
