"""WARC 1.1 storage for web pages, with byte-range reads and payload deduplication through revisit records.

Each task writes one archive in which every record is a separate gzip member, so a record can be read given only
its offset and length. These are stored in a :class:`~loadlens.llm.capture_index.CaptureIndex`.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.llm import storage
from loadlens.llm.capture_index import (
    GZIP,
    CaptureIndex,
    escape_url,
    host_ranges,
    url_key,
    url_ranges,
)
from loadlens.llm.frames import named, text_or_empty
from loadlens.llm.texts import SLICE_BYTES, slice_batches
from loadlens.operators.batches import Batches, map_partitions
from loadlens.operators.joins import join_group_stats
from loadlens.runtime import materialize_table, parallelism
from loadlens.sources.files import get_qualified_uri

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LOCATION_TYPE = "struct<filename: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_WRITE_RESULT_SCHEMA = f"url_key string, record {_LOCATION_TYPE}, is_revisit boolean, shared_content binary"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_READ_SPAN = 1 << 18


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of its header fields and HTTP response body."""

    fields: dict[str, object]
    payload: bytes

    def compressed(self, payload_length: int, level: int) -> bytes:
        """Serialize the record as one gzip member, omitting fields whose value is ``None``."""
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_length}\r\n\r\n"
        block = http_header.encode() + self.payload
        fields = self.fields | {
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return zlib.compress(
            f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", level, GZIP
        )

    @classmethod
    def read(cls, archive: pa.NativeFile, offset: int, length: int) -> "Record":
        """Read the record at the given byte range of an archive."""
        header, _, rest = zlib.decompress(
            archive.read_at(length, offset), GZIP
        ).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        return cls(
            fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        )


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: dict, date: str, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference an original written by any task."""
    name = f"{page['url']} {page['id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_record(row: dict, date: str) -> Record:
    page = row["page"]
    original = row["original"]
    digest = _payload_digest(row["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["id"],
    }
    if not original:
        return Record(fields, row["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, date, digest),
        "WARC-Refers-To-Target-URI": escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["id"],
    }
    return Record(fields | revisit_fields, b"")


def _as_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _write_records(
    folder: str, date: str, level: int, schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    chunks = slice_batches(batches, by="payload")
    if (first_chunk := next(chunks, None)) is None:
        return
    archive_name = storage.unique_name(".warc.gz")
    with storage.create_file(folder, archive_name) as archive:
        for chunk in chain([first_chunk], chunks):
            write_results = []
            for row in chunk.to_pylist():
                gzip_member = _build_record(row, date).compressed(
                    len(row["payload"]), level
                )
                location = (archive_name, archive.tell(), archive.write(gzip_member))
                write_results.append(
                    (
                        url_key(row["page"]["url"]),
                        location,
                        bool(row["original"]),
                        row["content"],
                    )
                )
            yield _as_batch(write_results, schema)


def _read_records(
    folder: str, schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=8)
    def read_original_payload(filename: str, offset: int, length: int) -> bytes:
        with storage.open_file(folder, filename) as original_archive:
            return Record.read(original_archive, offset, length).payload

    def read_page(archive: pa.NativeFile, capture: dict) -> tuple:
        record = Record.read(archive, capture["offset"], capture["length"])
        payload = (
            read_original_payload(**capture["original"])
            if capture["original"]
            else record.payload
        )
        if _payload_digest(payload) != record.fields["WARC-Payload-Digest"]:
            raise ValueError(
                f"The payload of record {record.fields['WARC-Record-ID']} fails its digest."
            )
        page_id, refers_to = (
            raw_id and int(raw_id)
            for raw_id in map(record.fields.get, ("Page-ID", "Refers-To-Page-ID"))
        )
        return (
            page_id,
            record.fields["WARC-Target-URI"],
            record.fields["WARC-Type"],
            refers_to,
            payload,
        )

    pages, buffered_bytes = [], 0
    for archive_name, captures in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("filename")
    ):
        with storage.open_file(folder, archive_name) as archive:
            for capture in captures:
                pages.append(page := read_page(archive, capture))
                buffered_bytes += capture["length"] + len(page[-1])
                if buffered_bytes >= SLICE_BYTES:
                    yield _as_batch(pages, schema)
                    pages, buffered_bytes = [], 0
    if pages:
        yield _as_batch(pages, schema)


def _with_originals(rows: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page to each revisit. ``content`` is null unless the payload is deduplicated."""
    payload_stats = rows.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    duplicates = materialize_table(payload_stats.where("copies > 1"))
    joined = join_group_stats(
        rows, duplicates, ["content"], size="copies", spread_by="page", how="left"
    )
    is_shared = F.col("copies").isNotNull() & (
        F.length("payload") >= least_revisit_bytes
    )
    original = F.when(
        is_shared & (F.col("page") != F.col("original")), F.col("original")
    ).alias("original")
    return joined.select(
        "page",
        "payload",
        original,
        F.when(is_shared, F.col("content")).alias("content"),
    )


def _build_captures(write_results: DataFrame) -> DataFrame:
    """Return ``url_key`` and ``capture`` for every record. A revisit's capture includes its original's location."""
    originals = write_results.where("shared_content IS NOT NULL").groupBy(
        "shared_content"
    )
    originals = originals.agg(
        F.expr("min(record) FILTER (WHERE NOT is_revisit) AS original"),
        F.count("*").alias("copies"),
    )
    revisits = join_group_stats(
        write_results.where("is_revisit"),
        originals,
        ["shared_content"],
        "copies",
        spread_by="record",
    )
    all_records = write_results.where("NOT is_revisit").unionByName(
        revisits, allowMissingColumns=True
    )
    return all_records.select(
        "url_key", F.to_json(F.struct("record", "original")).alias("capture")
    )


@dataclass(frozen=True)
class WebArchive:
    """A directory containing WARC ``archives`` and their ``index``.

    Reads return ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``, even for revisits.
    Each payload is verified against the record's digest.
    """

    spark: SparkSession
    folder: str

    @property
    def _index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder}/index")

    @property
    def _archives(self) -> str:
        return get_qualified_uri(self.spark, f"{self.folder}/archives")

    def write(
        self,
        pages: DataFrame,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        least_revisit_bytes: int = 1000,
        captured_at: datetime | None = None,
        level: int = 3,
    ) -> "WebArchive":
        """Write one record per row and build the index, which must not exist yet. Extra columns are ignored.

        Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest (id, URL)
        is the response and the rest are revisits; nulls sort lowest. Duplicate rows are written again with the same
        type and record id. Null HTML becomes an empty payload, and payloads are never truncated.
        A null or empty URL is stored as ``about:blank``, and characters that are invalid in a URI are percent-encoded.
        Empty input produces an archive with no records.
        """
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        page = F.struct(
            named(id_col).cast("long").alias("id"),
            named(url_col).cast("string").alias("url"),
        )
        rows = pages.select(
            page.alias("page"), text_or_empty(html_col).cast("binary").alias("payload")
        )
        rows = _with_originals(
            rows.withColumn("content", F.unhex(F.sha2("payload", 256))),
            least_revisit_bytes,
        )
        schema = to_arrow_schema(StructType.fromDDL(_WRITE_RESULT_SCHEMA))
        write_partition = partial(
            _write_records,
            self._archives,
            f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            level,
            schema,
        )
        self._index.write(
            _build_captures(
                materialize_table(
                    map_partitions(rows, write_partition, _WRITE_RESULT_SCHEMA)
                )
            ),
            capture_time,
        )
        return self

    def read_urls(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Return each capture of the given URLs once, even if the input has duplicate or equivalent URLs."""
        return self._read(url_ranges(urls, url_col))

    def read_domain(self, domain: str) -> DataFrame:
        """Return all captures of a domain and its subdomains."""
        return self._read(host_ranges(self.spark, domain))

    def _read(self, ranges: DataFrame) -> DataFrame:
        captures = self._index.find(ranges).select(
            F.from_json("capture", _CAPTURE_SCHEMA).alias("capture")
        )
        locations = captures.select("capture.record.*", "capture.original")
        num_partitions = max(
            parallelism(ranges),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        partitioned_df = locations.repartition(
            num_partitions, "filename", F.expr(f"offset div {_READ_SPAN}")
        )
        read_partition = partial(
            _read_records,
            self._archives,
            to_arrow_schema(StructType.fromDDL(_PAGE_SCHEMA)),
        )
        return map_partitions(
            partitioned_df.sortWithinPartitions("filename", "offset"),
            read_partition,
            _PAGE_SCHEMA,
        )
