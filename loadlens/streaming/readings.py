"""Streaming jobs for machine readings. Set ``every`` to keep a job running; otherwise it stops once caught up."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadlens.columns import MEASURES, STATE_MEASURES, UNKNOWN_MACHINE
from loadlens.functions.numeric import all_finite, is_finite
from loadlens.functions.rewards import (
    EPISODE_STEPS,
    SLA_BREACH,
    chosen_reward_tenths,
    state_id,
)
from loadlens.operators.cleaning import Cleaner, fit_cleaner
from loadlens.operators.joins import join_group_stats
from loadlens.operators.ordering import with_ordered_stats
from loadlens.operators.policies import Policy, with_episodes
from loadlens.operators.scaling import Scaler, fit_standard_scaler
from loadlens.operators.selection import KEY, drop_incomplete
from loadlens.plans.ingestion import READING_SCHEMA
from loadlens.runtime import run_concurrently, materialize
from loadlens.sources import csv_exports
from loadlens.sources.outputs import Outputs
from loadlens.sources.tables import read_table, stream_table
from loadlens.streaming.sinks import (
    BUCKETS,
    BatchTable,
    UpsertTable,
    append_stream,
    for_each_batch,
)

_AUDIT_COUNT_COLUMNS = ("accepted", "rejected", "skipped", "complete_rows")
_STEP_SCHEMA = "row_id bigint, vm_id string, episode_no bigint, step_no int, running_reward double, done boolean"
_MACHINE_STATE_SCHEMA = "vm_id string, steps bigint, episode_tenths bigint"


def _count_lines_by_file(parsed_df: DataFrame) -> DataFrame:
    accepted_cpu = "if(verdict = 'accepted', cpu_usage, NULL)"
    agg_exprs = (
        *(
            f"count_if(verdict = '{verdict}') AS {verdict}"
            for verdict in ("accepted", "rejected", "skipped")
        ),
        f"count_if(verdict = 'accepted' AND {all_finite(MEASURES)}) AS complete_rows",
        f"sum({accepted_cpu}) AS cpu_sum",
        f"count({accepted_cpu}) AS cpu_rows",
    )
    return parsed_df.groupBy("file_name").agg(*map(F.expr, agg_exprs))


def stream_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    **reader_options: str,
) -> DataFrame:
    """Ingest CSV exports exactly once as they land in a directory, and return audit metrics per file.

    Appends to ``readings``, ``quarantine`` and ``ledger``.
    """
    outputs = Outputs.at(spark, output_dir, "stream_exports")
    lines_df = csv_exports.read_lines(spark, data_dir, streaming=True, **reader_options)
    parsed_df = csv_exports.parse_lines(lines_df, READING_SCHEMA)

    def build_results(df: DataFrame) -> dict[str, DataFrame]:
        return {
            "readings": csv_exports.accepted_rows(df, READING_SCHEMA),
            "quarantine": csv_exports.rejected_lines(df),
            "ledger": _count_lines_by_file(df),
        }

    tables = {
        name: BatchTable(spark, outputs.path(name), df.schema)
        for name, df in build_results(parsed_df).items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = build_results(materialize(batch_df))
        run_concurrently(
            spark,
            *(
                partial(table.write, results[name], batch_id)
                for name, table in tables.items()
            ),
        )

    for_each_batch(parsed_df, write_batch, outputs, every)
    agg_exprs = (
        *(f"sum({name}) AS {name}" for name in _AUDIT_COUNT_COLUMNS),
        "try_divide(sum(cpu_sum), sum(cpu_rows)) AS mean_cpu",
    )
    return tables["ledger"].read().groupBy("file_name").agg(*map(F.expr, agg_exprs))


def stream_prepare_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Impute, cap and scale incoming readings using statistics fitted once on the workload samples.

    The first run saves ``cleaning`` and ``scaling``, and all runs append to ``prepared``.
    """
    outputs = Outputs.at(spark, output_dir, "stream_prepare_readings")
    if not outputs.holds("cleaning", "scaling"):
        samples_df = read_table(spark, data_dir, "workload_samples")
        fitted_cleaner = fit_cleaner(samples_df, STATE_MEASURES)
        fitted_scaler = fit_standard_scaler(
            fitted_cleaner.transform(samples_df), STATE_MEASURES
        )
        outputs.write(
            {
                "cleaning": fitted_cleaner.table(spark),
                "scaling": fitted_scaler.table(spark),
            }
        )
    cleaner = Cleaner.from_table(outputs.read("cleaning"))
    scaler = Scaler.from_table(outputs.read("scaling"))

    missing_count_expr = " + ".join(
        f"int({is_finite(name)} IS NOT TRUE)" for name in STATE_MEASURES
    )
    readings_df = stream_table(spark, data_dir, "vm_telemetry").selectExpr(
        KEY, *STATE_MEASURES, f"{missing_count_expr} AS missing_values"
    )
    return append_stream(
        scaler.transform(cleaner.transform(readings_df)), outputs, "prepared", every
    )


def _stream_decisions(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Stream complete readings with their state, action and reward, using the policy saved by the first run."""
    if not outputs.holds("policy", "scaling"):
        outputs.write(
            Policy.learn(read_table(spark, data_dir, "workload_samples")).tables(spark)
        )
    policy = Policy.from_table(
        Scaler.from_table(outputs.read("scaling")), outputs.read("policy")
    )
    readings_df = drop_incomplete(
        stream_table(spark, data_dir, "vm_telemetry"),
        STATE_MEASURES,
        keep=[KEY, "vm_id"],
    )
    return (
        policy.scaler.transform(readings_df)
        .selectExpr("*", f"{state_id()} AS state_id")
        .selectExpr("*", f"{policy.action_no()} AS action_no")
        .selectExpr(
            "*",
            f"{chosen_reward_tenths('action_no')} AS tenths",
            f"{SLA_BREACH} AS sla_breach",
        )
    )


def stream_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply a policy learned from the workload samples to each incoming reading. Appends to ``decisions``."""
    outputs = Outputs.at(spark, output_dir, "stream_actions")
    decisions_df = _stream_decisions(spark, data_dir, outputs).selectExpr(
        KEY, "state_id", "action_no", "tenths / 10D AS reward", "sla_breach"
    )
    return append_stream(decisions_df, outputs, "decisions", every)


def _continue_episodes(readings: DataFrame, state_df: DataFrame) -> DataFrame:
    """Number a batch's steps and compute cumulative episode rewards, resuming from each machine's stored state."""
    offsets_df = (
        readings.groupBy("vm_id")
        .agg(F.expr("count(*) AS arrived"))
        .join(state_df, "vm_id", "left")
        .fillna(0)
    )
    joined_df = join_group_stats(
        with_ordered_stats(readings, [KEY], ["vm_id"]),
        offsets_df,
        ["vm_id"],
        size="arrived",
        spread_by=KEY,
    )
    prior_reward_expr = f"if(episode_no = steps div {EPISODE_STEPS}, episode_tenths, 0)"
    running_sum_expr = (
        "sum(tenths) OVER (PARTITION BY vm_id, episode_no ORDER BY step_no)"
    )
    return with_episodes(
        joined_df.withColumn("position", F.expr("position + steps"))
    ).selectExpr(
        KEY,
        "vm_id",
        "position",
        "episode_no",
        "step_no",
        f"{prior_reward_expr} + {running_sum_expr} AS tenths",
        f"step_no = {EPISODE_STEPS} AS done",
    )


def stream_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Keep a running step count and reward per machine, starting a new episode every 200 steps.

    Batches must arrive in ``row_id`` order. Appends to ``steps`` and upserts per-machine state into ``machines``.
    State is kept in a table rather than in per-key streaming state, so that a hot key can be split across tasks.
    """
    outputs = Outputs.at(spark, output_dir, "stream_episodes")
    steps = BatchTable(spark, outputs.path("steps"), StructType.fromDDL(_STEP_SCHEMA))
    machines = UpsertTable.named(
        outputs,
        "machines",
        StructType.fromDDL(_MACHINE_STATE_SCHEMA),
        ["vm_id"],
        buckets,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        steps_df = materialize(
            _continue_episodes(batch_df, machines.read(before=batch_id, near=batch_df))
        )
        state_exprs = (
            "max(position) + 1 AS steps",
            "max_by(if(done, 0, tenths), position) AS episode_tenths",
        )
        steps.write(
            steps_df.selectExpr("*", "tenths / 10D AS running_reward"), batch_id
        )
        machines.upsert(
            steps_df.groupBy("vm_id").agg(*map(F.expr, state_exprs)), batch_id
        )

    rewards_df = (
        _stream_decisions(spark, data_dir, outputs)
        .select(KEY, "vm_id", "tenths")
        .fillna({"vm_id": UNKNOWN_MACHINE})
    )
    for_each_batch(rewards_df, write_batch, outputs, every)
    return steps.read().drop("batch_no")
