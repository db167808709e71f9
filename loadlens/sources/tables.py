"""Readers for named input tables in a data directory: ``NAME.parquet``, falling back to ``NAME.csv``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loadlens.sources import files
from loadlens.sources.csv_exports import read_csv_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single file or a directory of files."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if not files.exists(spark, parquet_path) and files.exists(spark, csv_path):
        return read_csv_table(spark, csv_path)
    return spark.read.parquet(parquet_path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as a stream, picking up files as they are added."""
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    # The streaming file source requires a directory or a glob. Use a glob because the table may be a single file.
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{{{name}.parquet}}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing any missing required columns."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_cols)}.")
    return df
