"""Streaming jobs that maintain tables from rows that may be late, out of order or duplicated.

Late rows are never dropped, so these streams have no watermark and their state grows with the number of keys.
:data:`loadlens.runtime.SESSION_SETTINGS` configures the RocksDB state store to keep that state on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.numeric import snap_to_zero
from loadlens.operators import grading
from loadlens.operators.agent_logs import evaluation_steps
from loadlens.operators.grading import SITTING_KEY, AnswerKey
from loadlens.runtime import materialize
from loadlens.sources.outputs import Outputs
from loadlens.sources.tables import read_table, stream_table
from loadlens.streaming.sinks import BUCKETS, UpsertTable, for_each_batch


def stream_episode_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Aggregate incoming agent steps by evaluation episode and upsert the totals into ``episodes``."""
    outputs = Outputs.at(spark, output_dir, "stream_episode_totals")
    keys = ["run_id", "episode_no"]
    agg_exprs = (
        "count(*) AS step_count",
        f"{snap_to_zero('coalesce(sum(reward), 0D)', 1e-9)} AS total_reward",
        "count_if(sla_breach) AS sla_breaches",
        "bool_or(done) AND count(*) = max(step_no) AS is_complete",
    )
    agg_df = (
        evaluation_steps(stream_table(spark, data_dir, "agent_steps"))
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
    )
    episodes = UpsertTable.named(outputs, "episodes", agg_df.schema, keys, buckets)
    for_each_batch(
        agg_df,
        lambda batch_df, batch_id: episodes.upsert(materialize(batch_df), batch_id),
        outputs,
        every,
    )
    return episodes.read()


def stream_latest_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Grade incoming quiz responses and maintain the result of each student's latest finished sitting.

    Each micro-batch upserts finished sittings into ``sittings``, then updates the affected rows in ``students``.
    """
    outputs = Outputs.at(spark, output_dir, "stream_latest_results")
    answer_key = AnswerKey.from_table(read_table(spark, data_dir, "quiz_key"))
    validated_df = grading.check_responses(
        stream_table(spark, data_dir, "quiz_responses"), answer_key
    )
    graded_df = grading.grade_sittings(
        grading.aggregate_sittings(validated_df, answer_key), answer_key
    ).select(*SITTING_KEY, "score", "grade")
    sittings = UpsertTable.named(
        outputs, "sittings", graded_df.schema, SITTING_KEY, buckets
    )
    students = UpsertTable.named(
        outputs,
        "students",
        grading.latest_per_student(graded_df).schema,
        ["reg_no"],
        buckets,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        sittings.upsert(batch_df, batch_id)
        candidates_df = sittings.read(before=batch_id + 1, near=batch_df)
        affected_df = candidates_df.join(
            batch_df.select("reg_no").distinct(), "reg_no", "left_semi"
        )
        students.upsert(grading.latest_per_student(affected_df), batch_id)

    for_each_batch(graded_df, write_batch, outputs, every)
    return students.read()
