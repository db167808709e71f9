"""Idempotent streaming sinks that stay correct when a micro-batch is replayed after a failure."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loadlens.runtime import create_empty_df
from loadlens.sources import files
from loadlens.sources.outputs import Outputs

BUCKETS = 32


def run_stream(
    writer: DataStreamWriter, outputs: Outputs, interval: str | None = None
) -> None:
    """Process all available data and return, or keep running if a trigger ``interval`` (e.g. "1 minute") is given.

    Progress is saved under ``checkpoint`` in the output directory, so the next call resumes where this one ended.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", outputs.path("checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame, outputs: Outputs, name: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return that table."""
    run_stream(
        df.writeStream.format("parquet").option("path", outputs.path(name)),
        outputs,
        interval,
    )
    return outputs.spark.read.schema(df.schema).parquet(outputs.path(name))


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    outputs: Outputs,
    interval: str | None = None,
) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows. A batch may be delivered more than once."""
    run_stream(
        df.writeStream.outputMode("update").foreachBatch(handler), outputs, interval
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch number. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write one batch, overwriting its partition."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self.folder(batch_no)
        )

    def folder(self, batch_no: int) -> str:
        """Return the path of a batch's partition directory."""
        return f"{self.path}/batch_no={batch_no}"

    def complete_batches(self) -> int:
        """Return the number of committed batches. Only the last batch can be partially written."""
        count = sum(
            name.startswith("batch_no=")
            for name in files.list_dir(self.spark, self.path)
        )
        return count - (
            count > 0
            and not files.exists(self.spark, f"{self.folder(count - 1)}/_SUCCESS")
        )

    def read(self, batches: range | None = None) -> DataFrame:
        """Read the given batches (by default, all committed ones), including the ``batch_no`` column."""
        schema = f"{self.schema.toDDL()}, batch_no bigint"
        paths = [
            self.folder(i)
            for i in (range(self.complete_batches()) if batches is None else batches)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A table holding the latest row per key, hash-bucketed by the first key column.

    A batch reads and rewrites only the affected buckets. A per-batch manifest records the latest version of the
    other buckets, so the cost of an upsert does not grow with the table's history. More ``buckets`` make small
    batches cheaper; the bucket count is fixed once the first batch is written.
    """

    batches: BatchTable
    keys: Sequence[str]
    buckets: int

    @classmethod
    def named(
        cls,
        outputs: Outputs,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = BUCKETS,
    ) -> "UpsertTable":
        """Return the table with the given name in a job's output directory."""
        return cls(BatchTable(outputs.spark, outputs.path(name), schema), keys, buckets)

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets))
            .cast("int")
            .alias("bucket")
        )

    def _touched(self, df: DataFrame) -> set[str]:
        return {
            f"bucket={row.bucket}"
            for row in df.select(self._bucket()).distinct().collect()
        }

    def _versions_file(self, before: int) -> str:
        return f"{self.batches.path}/_versions/before-{before}.json"

    def _versions(self, before: int) -> dict[str, int]:
        """Map each bucket directory to the last batch that wrote it prior to batch ``before``."""
        if not before:
            return {}
        spark, previous = self.batches.spark, before - 1
        manifest = json.loads(files.read_bytes(spark, self._versions_file(previous)))
        if manifest["buckets"] != self.buckets:
            raise ValueError(
                f"{self.batches.path} has {manifest['buckets']} buckets, not {self.buckets}."
            )
        written = (
            name
            for name in files.list_dir(spark, self.batches.folder(previous))
            if name.startswith("bucket=")
        )
        return manifest["versions"] | dict.fromkeys(written, previous)

    def _read(self, before: int, bucket_filter: Collection[str] | None) -> DataFrame:
        spark = self.batches.spark
        schema = self.batches.schema
        versions = self._versions(before)
        bucket_dirs = (
            versions if bucket_filter is None else versions.keys() & bucket_filter
        )
        paths = [
            f"{self.batches.folder(versions[name])}/{name}"
            for name in sorted(bucket_dirs)
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema.toDDL())
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``; ``near`` prunes to its rows' buckets."""
        end_batch = self.batches.complete_batches() if before is None else before
        return self._read(end_batch, None if near is None else self._touched(near))

    def upsert(self, updates_df: DataFrame, batch_no: int) -> None:
        """Insert or replace rows by key. Must be called for every batch; ``updates_df`` must be safe to re-read."""
        affected_buckets = self._touched(updates_df)
        unchanged_df = self._read(batch_no, affected_buckets).join(
            updates_df, list(self.keys), "left_anti"
        )
        df = unchanged_df.unionByName(
            updates_df.select(*self.batches.schema.names)
        ).select("*", self._bucket())
        # Write the manifest first, so a committed batch always has a complete manifest.
        manifest = json.dumps(
            {"buckets": self.buckets, "versions": self._versions(batch_no)}
        )
        files.write_bytes(
            self.batches.spark, self._versions_file(batch_no), manifest.encode()
        )
        writer = (
            df.hint("rebalance", "bucket")
            .write.partitionBy("bucket")
            .option("partitionOverwriteMode", "static")
        )
        writer.mode("overwrite").parquet(self.batches.folder(batch_no))
