import random

import numpy as np
import pyarrow as pa
import pytest

from loadlens.llm import postings, search
from loadlens.llm.postings import Searcher, Shard, TopHits, term_counts
from loadlens.llm.search import SearchIndex
from loadlens.operators import joins
from tests.llm import plain
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import assert_close


@pytest.fixture(scope="module")
def corpus():
    """Generate texts of widely varying length, a fifth of which are duplicates of one text."""
    rng = random.Random(0)
    texts = [
        generate_text(
            rng, int(rng.lognormvariate(3, 1)) + 1, rng.choice(list(SYLLABLES))
        )
        for _ in range(480)
    ]
    return list(enumerate(rng.sample(texts + [texts[0].title()] * 120, 600)))


def assert_hits(actual, expected):
    actual, expected = collect_sorted(
        actual, "query_id", "rank", "doc_id", "score"
    ), sort_rows(expected)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert_close([hit[3] for hit in actual], [hit[3] for hit in expected], rtol=1e-6)


def build_searcher(corpus):
    counts_per_doc = term_counts(pa.array([text for _, text in corpus]))
    shard = Shard.invert(
        [
            (doc_id, *counts)
            for (doc_id, _), counts in zip(corpus, counts_per_doc, strict=True)
        ]
    )
    return shard, Searcher(shard, shard.lengths.mean(), 1.2, 0.75)


def run_query(shard, searcher, text, k):
    ((terms, _),) = term_counts(pa.array([text]))
    weights = 1e6 * np.log1p(
        len(shard.doc_ids) / shard.list_lengths[np.searchsorted(shard.terms, terms)]
    )
    hits, searcher.postings_read = TopHits(k), 0
    searcher.search(terms[np.argsort(weights)], np.sort(weights), hits)
    return list(zip(hits.doc_ids, hits.scores, strict=True)), searcher.postings_read


@pytest.mark.parametrize("share", [0.3, 1.0])
def test_pruning_reads_fewer_postings_without_changing_hits(corpus, monkeypatch, share):
    monkeypatch.setattr(postings, "_PASSED_SHARE", share)
    shard, searcher = build_searcher(corpus)
    savings = []
    for _, text in corpus[:150]:
        query = " ".join(text.split()[:6])
        (top_hits, pruned_reads), (all_hits, full_reads) = (
            run_query(shard, searcher, query, k) for k in (2, len(corpus))
        )
        assert top_hits == all_hits[:2]
        savings.append(1 - pruned_reads / full_reads)
    assert np.mean(savings) > 0.3


def test_long_queries_skip_most_postings_of_common_terms():
    rng = np.random.default_rng(0)
    frequencies = 1 / np.arange(1, 5001)
    word_ids = rng.choice(5000, (3000, 150), p=frequencies / frequencies.sum())
    corpus = [
        (doc_id, " ".join(f"w{word}" for word in words))
        for doc_id, words in enumerate(word_ids)
    ]
    shard, searcher = build_searcher(corpus)
    for _, text in corpus[:5]:
        (top_hits, pruned_reads), (all_hits, _) = (
            run_query(shard, searcher, text, k) for k in (1, len(corpus))
        )
        ((terms, _),) = term_counts(pa.array([text]))
        assert top_hits == all_hits[:1]
        assert (
            pruned_reads
            < 0.4 * shard.list_lengths[np.searchsorted(shard.terms, terms)].sum()
        )


@pytest.mark.parametrize("k", [1, 10])
def test_sharded_search_matches_brute_force_bm25(
    spark, corpus, tmp_path, monkeypatch, k
):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 1500)
    monkeypatch.setattr(search, "SHARDS_PER_TASK", 4)
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 50)
    index = SearchIndex(spark, str(tmp_path)).write(documents(spark, corpus))
    queries = [*corpus[::10], (1000, "TH, th; unheard-of"), (1001, "unheard")]
    assert len(list((tmp_path / "postings").iterdir())) > 8
    assert_hits(
        index.search(documents(spark, queries), k, id_col="doc_id"),
        plain.bm25_hits(corpus, queries, k),
    )


def test_handles_edge_case_rows_as_documents_and_queries(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    hits_df = (
        SearchIndex(spark, str(tmp_path)).write(docs).search(docs, 20, id_col="doc_id")
    )
    assert_hits(hits_df, plain.bm25_hits(edge_case_rows(), set(edge_case_rows()), 20))


def test_empty_index_or_query_set_returns_no_hits(spark, tmp_path):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "word")])
    assert (
        SearchIndex(spark, str(tmp_path / "a"))
        .write(empty_df)
        .search(single_doc_df, id_col="doc_id")
        .collect()
        == []
    )
    assert (
        SearchIndex(spark, str(tmp_path / "b"))
        .write(single_doc_df)
        .search(empty_df, id_col="doc_id")
        .collect()
        == []
    )
