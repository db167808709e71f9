"""Session-level helpers for shared storage, checkpointing, bounded collects and concurrent actions."""

import io
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.sources import files

# Spark settings for these jobs; none of them affects results. A job runs many distinct plans, which overflow the
# default codegen cache, and capturing call sites slows down plan construction. Streaming state for the live tables
# grows with the number of keys, so it is stored on disk.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

_PACKAGE = Path(__file__).resolve().parent
_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            shared_dir = tempfile.mkdtemp(prefix="loadlens-")
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/loadlens/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class IterationCheckpointer:
    """Checkpoints each iteration of an algorithm, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._latest = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, then delete its shuffle files and the previous checkpoint.

        The DataFrame returned by the previous call can no longer be read.
        """
        spark = df.sparkSession
        checkpoint_df = materialize(df)
        df.rdd.cleanShuffleDependencies(blocking=True)
        if self._latest is not None:
            self._latest.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                self._latest, True
            )
        # PySpark has no public API for getting a DataFrame's checkpoint path.
        self._latest = spark._jvm.org.apache.hadoop.fs.Path(
            checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpoint_df


def materialize_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that later scans of wide tables benefit from column pruning."""
    path = make_unique_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_package_archive() -> bytes:
    """Build an importable zip archive of this package's source code."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        if sc.master.startswith("local"):
            python_paths = [str(_PACKAGE.parent), sc.environment.get("PYTHONPATH")]
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
        else:
            sc.addPyFile(
                files.write_bytes(
                    spark,
                    f"{make_unique_path(spark, 'package')}.zip",
                    build_package_archive(),
                )
            )
        _shipped_app_ids.add(sc.applicationId)


def parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use all cores. Large inputs are returned unchanged."""
    min_partitions = parallelism(df)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Uses Arrow so that the plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, *columns: str) -> DataFrame:
    """Create an empty DataFrame from DDL column definitions of the form ``name type``."""
    return create_local_df(spark, [], ", ".join(columns))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
