"""Helpers for writing a job's named results to its output directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructType

from loadlens.functions.sql import quote
from loadlens.runtime import run_concurrently, make_unique_path
from loadlens.sources import files

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Compression options for outputs that are many times larger than their input.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_ZSTD_OPTIONS = {"compression": "zstd"}


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", **options: str
) -> None:
    """Write CSV with a header. Nested columns are serialized as JSON because CSV does not support them.

    By default, an existing path raises an error and is left unchanged. Use ``mode`` to override this.
    """
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    serialized_df = df.withColumns(
        {name: F.to_json(quote(name)) for name in nested_cols}
    )
    serialized_df.write.mode(mode).options(**CSV_OPTIONS | options).csv(path)


def append_new_rows(df: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Append the rows whose key is not already in a CSV table, and return the updated table."""
    reader = df.sparkSession.read.schema(df.schema).options(
        **CSV_OPTIONS, multiLine=True
    )
    new_df = (
        df.join(reader.csv(path), list(key_cols), "left_anti")
        if files.exists(df.sparkSession, path)
        else df
    )
    write_csv(new_df.select(*map(quote, df.columns)), path, mode="append")
    return reader.csv(path)


def round_doubles(df: DataFrame, decimals: int, **overrides: int) -> DataFrame:
    """Round every double column to ``decimals`` places for display, with optional per-column ``overrides``."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {
            name: F.expr(f"round({quote(name)}, {overrides.get(name, decimals)})")
            for name in double_cols
        }
    )


@dataclass(frozen=True)
class Outputs:
    """A job's output directory. Writing to an existing name overwrites only that output."""

    spark: SparkSession
    folder: str
    compress: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Outputs":
        """Create an instance for ``output_dir``, defaulting to a unique path under the shared directory."""
        return cls(spark, output_dir or make_unique_path(spark, job_name))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Outputs":
        """Return a copy scoped to a subdirectory, for the outputs of one part of a job."""
        return replace(self, folder=self.path(name))

    def compressed(self) -> "Outputs":
        """Return a copy that compresses text formats with gzip and Parquet with Zstandard."""
        return replace(self, compress=True)

    def write(self, results: Mapping[str, DataFrame]) -> None:
        """Write results concurrently. A .csv, .json or .txt suffix selects the format; the default is Parquet."""
        run_concurrently(
            self.spark,
            *(partial(self._write_one, name, df) for name, df in results.items()),
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputing it."""
        self._write_one(name, df)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def holds(self, *names: str) -> bool:
        """Return whether every named output is complete, based on its ``_SUCCESS`` marker."""
        return all(
            files.exists(self.spark, f"{self.path(name)}/_SUCCESS") for name in names
        )

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet output."""
        return self.spark.read.parquet(self.path(name))

    def _write_one(self, name: str, df: DataFrame) -> None:
        file_format = {"csv": "csv", "json": "json", "txt": "text"}.get(
            name.rpartition(".")[2], "parquet"
        )
        options = (
            (_ZSTD_OPTIONS if file_format == "parquet" else _GZIP_OPTIONS)
            if self.compress
            else {}
        )
        if file_format == "csv":
            write_csv(df, self.path(name), mode="overwrite", **options)
        else:
            df.write.mode("overwrite").options(**options).format(file_format).save(
                self.path(name)
            )
