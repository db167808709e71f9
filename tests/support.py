"""Helpers for running jobs and comparing tables."""

import json
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loadlens.definitions import load_job_sql

runs_job = pytest.mark.job.with_args


def read_output(path: Path):
    """Read job output as a DataFrame (CSV, Parquet), parsed records (JSON) or lines (text)."""
    parts = sorted(part for part in path.glob("part-*") if part.stat().st_size)
    if path.suffix == ".csv":
        return pd.concat(
            [
                pd.read_csv(part, keep_default_na=False, na_values=[""])
                for part in parts
            ],
            ignore_index=True,
        )
    if path.suffix in (".json", ".txt"):
        lines = [
            line
            for part in parts
            for line in part.read_text(encoding="utf-8").splitlines()
        ]
        return [json.loads(line) for line in lines] if path.suffix == ".json" else lines
    return pd.read_parquet(path)


@dataclass
class JobResult:
    """A job's result table and output directory."""

    table: pa.Table
    folder: Path

    def by(self, *key: str) -> pd.DataFrame:
        """Return the rows sorted by ``key``, asserting that the key is unique."""
        rows = self.table.to_pandas().sort_values(list(key), ignore_index=True)
        assert not rows.duplicated(list(key)).any(), f"{key} is not unique"
        return rows

    def written(self, name: str):
        """Read the named output from the job's output directory."""
        return read_output(self.folder / name)


def matrix(column) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix."""
    return np.stack(list(column))


def assert_close(actual, expected, rtol=1e-7, atol=1e-9):
    """Assert that values match within tolerance and have NaNs in the same positions."""
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=rtol, atol=atol
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that two tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    exact_cols = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    left, right = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        assert (
            pa.types.is_list(left[name].type) or left[name].type == right[name].type
        ), f"type of {name}"
        if name in exact_cols:
            assert left[name].equals(right[name]), f"values of {name}"
        else:
            values = (
                np.array(table[name].to_pylist(), float) for table in (left, right)
            )
            np.testing.assert_allclose(*values, rtol=1e-7, atol=1e-9, err_msg=name)


def run_reference_sql(job: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(load_job_sql(job)).to_arrow_table()


def make_points_df(spark, x, **columns):
    """Convert a matrix to a DataFrame with a zero-based ``row_id`` and a ``features`` array column."""
    table = pa.table(
        {
            "row_id": np.arange(len(x)),
            "features": np.asarray(x, float).tolist(),
            **columns,
        }
    )
    return spark.createDataFrame(table)
