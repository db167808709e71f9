"""Test that streaming results are correct regardless of micro-batch boundaries, restarts and batch replays."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadlens.columns import STATE_MEASURES
from loadlens.runtime import create_local_df
from loadlens.sources.outputs import Outputs
from loadlens.streaming import live_tables, readings, sinks
from tests.support import assert_close, assert_same_rows, run_reference_sql, read_output


def simulate_file_arrivals(data_dir, input_dir, table_name, shuffled, parts=3):
    """Symlink the other tables into `input_dir`, then write `table_name` one file at a time, yielding after each."""
    (input_dir / f"{table_name}.parquet").mkdir(parents=True)
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem != table_name:
            (input_dir / path.name).symlink_to(path)
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    row_order = (
        np.random.default_rng(0).permutation(rows.num_rows)
        if shuffled
        else np.argsort(rows.column(0))
    )
    for part_index, row_indices in enumerate(np.array_split(row_order, parts)):
        pq.write_table(
            rows.take(row_indices),
            input_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet",
        )
        yield part_index


def fail_before_commit(monkeypatch, module):
    """Make the next micro-batch fail after its output is written but before it is committed to the checkpoint."""

    def failing_for_each_batch(stream_df, process_batch, *args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("a failure made up for this test")

        sinks.for_each_batch(stream_df, process_then_fail, *args)

    monkeypatch.setattr(module, "for_each_batch", failing_for_each_batch)


@pytest.mark.parametrize(
    ("module", "job", "source", "shuffled"),
    [
        (readings, "stream_episodes", "vm_telemetry", False),
        (live_tables, "stream_episode_totals", "agent_steps", True),
        (live_tables, "stream_latest_results", "quiz_responses", True),
    ],
)
def test_state_survives_restarts_and_batch_replay(
    spark, data_dir, tmp_path, monkeypatch, module, job, source, shuffled
):
    job_dirs = str(tmp_path / "in"), str(tmp_path / "out")
    for part_index in simulate_file_arrivals(
        data_dir, tmp_path / "in", source, shuffled
    ):
        if part_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made up"
            ):
                fail_before_commit(patch, module)
                getattr(module, job)(spark, *job_dirs)
        else:
            result_df = getattr(module, job)(spark, *job_dirs)
    assert_same_rows(result_df.toArrow(), run_reference_sql(job, data_dir))


def test_upsert_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    initial_df = create_local_df(
        spark, [(f"student {i}", 0) for i in range(200)], "reg_no string, score int"
    )
    update_df = create_local_df(spark, [("student 7", 9)], "reg_no string, score int")
    table = sinks.UpsertTable.named(
        Outputs(spark, str(tmp_path)),
        "students",
        update_df.schema,
        ["reg_no"],
        buckets=8,
    )
    for batch_id, batch_df in enumerate([initial_df, update_df, update_df.limit(0)]):
        table.upsert(batch_df, batch_id)
    bucket_counts = [
        len(list(tmp_path.glob(f"students/batch_no={i}/bucket=*"))) for i in range(3)
    ]
    assert (
        bucket_counts == [8, 1, 0] and len(table.read(near=update_df).inputFiles()) == 1
    )
    assert dict(table.read().collect()) == dict(initial_df.collect()) | {"student 7": 9}
    with pytest.raises(ValueError, match="has 8 buckets"):
        sinks.UpsertTable(table.batches, table.keys, buckets=9).read()


def test_actions_are_appended_exactly_once(spark, data_dir, tmp_path):
    for _ in [
        *simulate_file_arrivals(
            data_dir, tmp_path / "in", "vm_telemetry", shuffled=True, parts=1
        ),
        "nothing new",
    ]:
        result_df = readings.stream_actions(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_same_rows(result_df.toArrow(), run_reference_sql("stream_actions", data_dir))


def test_readings_are_preprocessed_with_workload_sample_statistics(
    spark, data_dir, table, tmp_path
):
    for _ in simulate_file_arrivals(
        data_dir, tmp_path / "in", "vm_telemetry", shuffled=True, parts=2
    ):
        result_df = readings.stream_prepare_readings(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    samples_pdf, telemetry_pdf = (
        table(name)
        .sort_values("row_id")[list(STATE_MEASURES)]
        .replace([np.inf, -np.inf], np.nan)
        for name in ("workload_samples", "vm_telemetry")
    )
    q1, q3 = (
        samples_pdf.fillna(samples_pdf.median()).quantile(q) for q in (0.25, 0.75)
    )
    clean_samples_pdf, clean_telemetry_pdf = (
        pdf.fillna(samples_pdf.median()).clip(
            2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1, axis=1
        )
        for pdf in (samples_pdf, telemetry_pdf)
    )
    result_pdf = result_df.toPandas().sort_values("row_id")
    assert_close(
        result_pdf[list(STATE_MEASURES)],
        (clean_telemetry_pdf - clean_samples_pdf.mean())
        / clean_samples_pdf.std(ddof=0),
    )
    assert list(result_pdf.missing_values) == list(telemetry_pdf.isna().sum(axis=1))


def test_each_export_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text(
        "vm_id\nm1,now,1,2,3,4,5,6,7\nm1,now,3\nm1,now,three\n"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        fail_before_commit(patch, readings)
        readings.stream_exports(spark, str(landing_dir), str(output_dir))
    (landing_dir / "second.csv").write_text("\nm2\n")
    audit_df = readings.stream_exports(spark, str(landing_dir), str(output_dir))
    assert sorted(map(tuple, audit_df.collect())) == [
        ("first.csv", 2, 1, 1, 1, 2.0),
        ("second.csv", 1, 0, 1, 0, None),
    ]
    assert (
        len(read_output(output_dir / "readings")),
        len(read_output(output_dir / "quarantine")),
    ) == (3, 1)
