import gzip
import random
import re

import pytest
from pyspark.errors import PythonException

from loadlens.llm import capture_index
from loadlens.llm.capture_index import url_key
from loadlens.llm.warc import WebArchive
from loadlens.operators import joins
from loadlens.runtime import create_local_df
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

RECORD_COLUMNS = ("page_id", "record_type", "refers_to", "payload")


def make_pages_df(spark, rows):
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(3)


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            (
                other_id
                for other_id, _, body in rows
                if body == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != original_id
        yield page_id, "revisit" if is_revisit else "response", (
            original_id if is_revisit else None
        ), payload


@pytest.fixture(scope="module")
def crawl():
    """Generate synthetic pages where a third share one URL and another third share one payload."""
    rng = random.Random(0)
    hosts = [
        "example.org",
        "www.example.org",
        "blog.example.org:8080",
        "example.organic.test",
        "example.net",
    ]
    bodies = [
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n\r\n" * 80,
        *(generate_text(rng, 250) for _ in range(60)),
    ]
    urls = [
        f"https://{rng.choice(hosts)}/{i % 70}" if i % 3 else "http://example.net/"
        for i in range(240)
    ]
    return [
        (i, url, bodies[0] if i % 3 == 1 else rng.choice(bodies))
        for i, url in enumerate(urls)
    ]


@pytest.fixture(scope="module")
def archive(spark, crawl, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(capture_index, "LINES_PER_BLOCK", 4)
        patch.setattr(capture_index, "LINES_PER_PART", 30)
        patch.setattr(joins, "BROADCAST_ROWS", 0)
        patch.setattr(joins, "HOT_GROUP_ROWS", 10)
        return WebArchive(
            spark, str(tmp_path_factory.mktemp("web") / "a crawl é")
        ).write(make_pages_df(spark, crawl))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A?y=2&x=1#top", "org,example)/A?x=1&y=2"),
        ("HTTP://user@a.b.example.org:80", "org,example,b,a)/"),
        ("https://example.org:8443/é é", "org,example:8443)/%C3%A9%20%C3%A9"),
        ("no url\r\n", "no%20url%0D%0A"),
        (None, "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_pages_round_trip_with_full_payload(spark, archive, crawl):
    assert collect_sorted(
        archive.read_urls(make_pages_df(spark, crawl)), *RECORD_COLUMNS
    ) == sort_rows(expected_records(crawl))


def test_url_and_domain_lookups_return_exactly_the_matching_captures(
    spark, archive, crawl
):
    lookup_urls = [
        "https://WWW.example.net#top",
        "http://example.net/",
        "http://a.aaa/",
        "http://zzz.zz/",
        crawl[1][1],
    ]
    records_df = archive.read_urls(
        create_local_df(spark, [(url,) for url in lookup_urls], "url string")
    )
    keys = set(map(url_key, lookup_urls))
    assert collect_sorted(records_df, "page_id", "url") == sort_rows(
        row[:2] for row in crawl if url_key(row[1]) in keys
    )
    domain_rows = (row[:1] for row in crawl if re.search(r"example\.org\b", row[1]))
    assert collect_sorted(archive.read_domain("example.org"), "page_id") == sort_rows(
        domain_rows
    )


def test_archives_are_valid_warc_and_revisits_reference_their_response(
    archive, crawl, tmp_path
):
    records = []
    for path in (tmp_path / archive.folder / "archives").iterdir():
        with gzip.open(path) as file:
            while version := file.readline():
                fields = dict(
                    line.decode().strip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                block = file.read(int(fields["Content-Length"]))
                assert (version, block[:15], file.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1 200 OK",
                    b"\r\n\r\n",
                )
                assert fields["WARC-Type"] == "response" or len(block) < 100
                records.append(fields)
    by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(by_id) == len(crawl)
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        response = by_id[revisit["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_lookup_reads_only_its_byte_range_and_detects_corruption(spark, tmp_path):
    rows = [(1, "http://example.org/1", "first"), (2, "http://example.org/2", "second")]
    archive = WebArchive(spark, str(tmp_path)).write(
        make_pages_df(spark, rows).coalesce(1)
    )
    (path,) = (tmp_path / "archives").iterdir()
    path.write_bytes(
        path.read_bytes()[:-20] + bytes(20)
    )  # Simulate corruption in the last record.
    assert archive.read_urls(make_pages_df(spark, rows[:1])).first().payload == b"first"
    with pytest.raises(PythonException):
        archive.read_urls(make_pages_df(spark, rows[1:])).collect()


def test_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    dup_row = (5, "http://example.org/", "y" * 2_000_000)
    rows = [
        (0, None, None),
        (1, "", ""),
        (None, "a\r\nWARC-Type: x", dup_row[2]),
        dup_row,
        dup_row,
        (-3, None, dup_row[2]),
    ]
    pages_df = with_conflicting_columns(make_pages_df(spark, rows))
    records_df = WebArchive(spark, str(tmp_path)).write(pages_df).read_urls(pages_df)
    assert collect_sorted(records_df, *RECORD_COLUMNS) == sort_rows(
        expected_records(rows)
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        WebArchive(spark, str(tmp_path))
        .write(make_pages_df(spark, []))
        .read_domain("example.org")
        .collect()
        == []
    )
