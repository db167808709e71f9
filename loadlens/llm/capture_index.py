"""A two-level index from URLs to their capture locations.

Index lines start with a URL key whose host is reversed, so a site's pages sort together. Spark range-partitions the
lines into sorted part files. Each part consists of independently compressed blocks and has a sparse index of each
block's first key. A lookup binary-searches the parts and then the blocks, and reads only the matching byte ranges.
"""

import math
import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import storage
from loadlens.llm.texts import with_text_columns
from loadlens.operators.batches import Batches, map_partitions
from loadlens.runtime import collect_bounded, parallelism, create_local_df
from loadlens.sources.files import get_qualified_uri

GZIP = 16 + zlib.MAX_WBITS
MAX_PARTS = 100_000
LINES_PER_PART = 2_000_000
LINES_PER_BLOCK = 512

_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.I,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def escape_url(url: str | None) -> str:
    """Percent-encode a URL to printable ASCII without spaces, as required by headers and index lines."""
    return quote(url or "about:blank", safe=string.punctuation)


def _reverse_host(host: str) -> str:
    return ",".join(reversed(host.lower().strip(".").removeprefix("www.").split(".")))


def url_key(url: str | None) -> str:
    """Return a SURT-style sort key: ``https://www.Example.org/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.

    Input that does not parse as a URL is only escaped.
    """
    match = _URL.fullmatch(escaped := escape_url(url))
    if not match:
        return escaped
    scheme, host, port, path, query = match.groups()
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme.lower()) else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{_reverse_host(host)}{port}){path or '/'}{query}"


def url_ranges(urls_df: DataFrame, url_col: str) -> DataFrame:
    """Return an exact-match key range ``[low, high)`` for each distinct URL key."""
    keyed_df = with_text_columns(
        urls_df,
        url_col,
        lambda urls: [list(map(url_key, urls.to_pylist()))],
        "low string",
    )
    return (
        keyed_df.select("low")
        .distinct()
        .withColumn("high", F.concat("low", F.lit("!")))
    )


def host_ranges(spark: SparkSession, domain: str) -> DataFrame:
    """Return the key ranges covering a host, its non-default ports and its subdomains."""
    host = _reverse_host(escape_url(domain))
    return create_local_df(
        spark,
        [(host + sep, host + chr(ord(sep) + 1)) for sep in "):,"],
        "low string, high string",
    )


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]


def _write_part(
    folder: str, lines_per_block: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    blocks = batched(
        (line for batch in batches for line in batch["line"].to_pylist()),
        lines_per_block,
    )
    if not (first_block := next(blocks, None)):
        return
    name = storage.unique_name(".cdxj.gz")
    with storage.create_file(folder, name) as part_file, storage.create_file(
        folder, f"{name}.idx"
    ) as index_file:
        for block in chain([first_block], blocks):
            offset, length = part_file.tell(), part_file.write(
                zlib.compress("\n".join([*block, ""]).encode(), wbits=GZIP)
            )
            index_file.write(f"{_parse_key(block[0])} {offset} {length}\n".encode())
    yield pa.record_batch(
        {
            "first_key": [_parse_key(first_block[0])],
            "last_key": [_parse_key(block[-1])],
            "name": [name],
        }
    )


def _search_part(folder: str, name: str, ranges: Iterator[dict]) -> Iterator[str]:
    with storage.open_file(folder, f"{name}.idx") as index_file:
        first_keys, offsets, lengths = zip(
            *map(str.split, index_file.read().decode().splitlines()), strict=True
        )
    with storage.open_file(folder, name) as part_file:

        @lru_cache(maxsize=2)
        def read_block(block_idx: int) -> list[str]:
            return (
                zlib.decompress(
                    part_file.read_at(int(lengths[block_idx]), int(offsets[block_idx])),
                    GZIP,
                )
                .decode()
                .splitlines()
            )

        for low, high in map(itemgetter("low", "high"), ranges):
            # Start one block early, since a key's first lines may be at the end of the preceding block.
            for block_idx in range(
                max(bisect_left(first_keys, low) - 1, 0), bisect_left(first_keys, high)
            ):
                lines = read_block(block_idx)
                yield from lines[bisect_left(lines, low) : bisect_left(lines, high)]


def _search_parts(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    ranges_by_part = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("name")
    )
    for lines in batched(
        (
            line
            for name, ranges in ranges_by_part
            for line in _search_part(folder, name, ranges)
        ),
        4096,
    ):
        keys, _, captures = zip(*(line.split(" ", 2) for line in lines), strict=True)
        yield pa.record_batch({"url_key": keys, "capture": captures})


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder, with data files under ``blocks`` and their metadata table under ``parts``."""

    spark: SparkSession
    folder: str

    def write(self, captures_df: DataFrame, captured_at: datetime) -> None:
        """Index rows of ``url_key`` and JSON ``capture``. Partitioning by the full line lets a hot URL span parts."""
        timestamp = F.lit(f"{captured_at:%Y%m%d%H%M%S}")
        lines_df = captures_df.select(
            F.concat_ws(" ", "url_key", timestamp, "capture").alias("line")
        )
        num_parts = min(
            max(parallelism(lines_df), math.ceil(lines_df.count() / LINES_PER_PART)),
            MAX_PARTS,
        )
        sorted_df = lines_df.repartitionByRange(num_parts, "line").sortWithinPartitions(
            "line"
        )
        write_partition = partial(
            _write_part,
            get_qualified_uri(self.spark, f"{self.folder}/blocks"),
            LINES_PER_BLOCK,
        )
        parts_df = map_partitions(
            sorted_df, write_partition, "first_key string, last_key string, name string"
        )
        parts_df.write.parquet(f"{self.folder}/parts")

    def find(self, ranges_df: DataFrame) -> DataFrame:
        """Return ``url_key`` and ``capture`` for the index lines in each ``[low, high)`` key range."""
        parts = sorted(
            collect_bounded(
                self.spark.read.parquet(f"{self.folder}/parts"),
                MAX_PARTS,
                "index parts",
            )
        )
        broadcast_parts = self.spark.sparkContext.broadcast(
            [[part[column] for part in parts] for column in range(3)]
        )

        def route_ranges(batches: Batches) -> Iterator[pa.RecordBatch]:
            first_keys, last_keys, names = broadcast_parts.value
            for batch in batches:
                lookups = [
                    row | {"part_no": part_idx, "name": names[part_idx]}
                    for row in batch.to_pylist()
                    for part_idx in range(
                        bisect_left(last_keys, row["low"]),
                        bisect_left(first_keys, row["high"]),
                    )
                ]
                if lookups:
                    yield pa.RecordBatch.from_pylist(lookups)

        schema = "low string, high string, part_no long, name string"
        routed_df = map_partitions(
            ranges_df.select("low", "high"), route_ranges, schema
        )
        partitioned_df = routed_df.repartitionById(
            max(len(parts), 1), F.col("part_no").cast("int")
        )
        search_partition = partial(
            _search_parts, get_qualified_uri(self.spark, f"{self.folder}/blocks")
        )
        return map_partitions(
            partitioned_df.sortWithinPartitions("part_no", "low"),
            search_partition,
            "url_key string, capture string",
        )
