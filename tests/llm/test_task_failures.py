"""Check that files left by failed task attempts are excluded from results."""

import random

from pyspark import TaskContext

from loadlens.llm import search
from loadlens.llm.search import SearchIndex
from loadlens.llm.warc import WebArchive
from tests.llm.corpus import documents, generate_text


def make_stable_and_flaky_dfs(spark):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a failure made up for this test")

    rng = random.Random(0)
    stable_df = documents(
        spark,
        [
            (i, generate_text(rng, 300), None, f"http://example.org/{i}")
            for i in range(60)
        ],
    )
    return stable_df, stable_df.mapInArrow(fail_once, stable_df.schema)


def test_task_retry_does_not_duplicate_archived_pages(spark, tmp_path):
    stable_df, flaky_df = make_stable_and_flaky_dfs(spark)
    records_df = (
        WebArchive(spark, str(tmp_path))
        .write(flaky_df, "doc_id", "source", "text")
        .read_domain("example.org")
    )
    pages = sorted((row.page_id, row.payload.decode()) for row in records_df.collect())
    assert pages == [row[:2] for row in stable_df.collect()]


def test_task_retry_does_not_duplicate_indexed_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 1000)
    dfs = make_stable_and_flaky_dfs(spark)
    stable_hits, flaky_hits = (
        sorted(
            SearchIndex(spark, str(tmp_path / str(i)))
            .write(docs)
            .search(dfs[0], 3, id_col="doc_id")
            .collect()
        )
        for i, docs in enumerate(dfs)
    )
    assert stable_hits == flaky_hits
