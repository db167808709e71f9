"""File utilities for any Hadoop-compatible file system."""

import re
from functools import lru_cache

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from loadlens.functions.sql import text


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    return _resolve_path(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return hadoop_path.toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


@lru_cache(maxsize=16)
def arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI from :func:`get_qualified_uri`.

    Intended for executor tasks, which cannot call the Hadoop API.
    """
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def relative_path_expr(spark: SparkSession, base_dir: str) -> str:
    """Build a SQL expression for the path of each row's source file, relative to ``base_dir``."""
    root = _resolve_path(spark, base_dir)[1].toUri().getPath().rstrip("/")
    prefix = text(f"^[^/]*(//[^/]*)?{re.escape(root)}/")
    return f"regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), {prefix}, '')"
