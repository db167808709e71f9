import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from loadlens.llm.importance import (
    bucket_counts,
    sample_target_documents,
    fit_log_ratios,
    resample,
    add_importance_weights,
)
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import assert_close


def ngrams(text):
    tokens = re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text or "")
    return [*tokens, *pairwise(tokens)]


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus in which every fifth text has a synthetic corruption applied."""
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
    ]
    texts = (generate_text(rng, rng.randint(40, 200)) for _ in range(600))
    return [
        (doc_id, text if doc_id % 5 else rng.choice(corruptions)(text))
        for doc_id, text in enumerate(texts)
    ]


def test_weights_equal_target_to_raw_likelihood_ratios(spark):
    rows = [(1, "a b, a é1"), (2, "b"), (3, "A!! a b _"), (4, "a b")]
    buckets = 1 << 18
    raw, target = (
        Counter(ngram for _, text in subset for ngram in ngrams(text))
        for subset in (rows, rows[:2])
    )
    docs = documents(spark, rows, partitions=1)
    assert sorted(filter(None, bucket_counts(docs, buckets=buckets))) == sorted(
        raw.values()
    )

    def log_ratio(ngram):
        raw_prob = (raw[ngram] + 1) / (raw.total() + buckets)
        return math.log(
            (target[ngram] + buckets * raw_prob) / (target.total() + buckets) / raw_prob
        )

    actual = add_importance_weights(
        docs, fit_log_ratios(docs.where("doc_id < 3"), docs, buckets=buckets)
    ).toPandas()
    assert_close(
        actual.log_weight, [sum(map(log_ratio, ngrams(text))) for _, text in rows]
    )


def test_selects_clean_held_out_texts_and_rejects_corrupted_ones(spark, corpus):
    docs = documents(spark, corpus)
    target_docs = sample_target_documents(
        docs, docs.where("doc_id < 300 AND doc_id % 5 != 0"), most=200
    )
    log_ratios = fit_log_ratios(target_docs, docs)
    actual = resample(docs, log_ratios, 480).toPandas()
    held_out = actual[actual.doc_id >= 300]
    assert target_docs.count() == 200 and actual.selected.sum() == 480
    assert (held_out.selected == (held_out.doc_id % 5 != 0)).mean() > 0.98
    reordered = resample(
        documents(spark, corpus[::-1], partitions=2), log_ratios, 480
    ).toPandas()
    assert dict(reordered[["doc_id", "draw_rank"]].values) == dict(
        actual[["doc_id", "draw_rank"]].values
    )


def test_samples_documents_in_proportion_to_weight(spark):
    # Every n-gram has ratio 2, so two unigrams plus their bigram have four times the weight of a single unigram.
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'a b') AS text"
    )
    sampled = resample(docs, np.full(8, math.log(2)), 1000).where("selected").toPandas()
    assert_close((sampled.doc_id % 2).mean(), 0.8, atol=0.04)


def test_handles_edge_case_rows_and_extra_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    log_ratios = fit_log_ratios(
        sample_target_documents(docs, docs.where("lang = 'de'")), docs
    )
    actual = resample(docs, log_ratios, 100)
    assert sorted(row.draw_rank for row in actual.collect()) == list(range(1, 13))
    assert collect_sorted(actual.where("NOT selected"), "doc_id", "log_weight") == [
        (i, None) for i in (1, 2, 3, None)
    ]
    assert_passed_through(add_importance_weights(docs, log_ratios))


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_df = documents(spark, [])
    assert_close(log_ratios := fit_log_ratios(empty_df, empty_df), 0)
    assert resample(empty_df, log_ratios, 5).collect() == []
