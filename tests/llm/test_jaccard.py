import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadlens.llm import cliques, jaccard, set_tiles
from loadlens.llm.jaccard import drop_near_duplicates, similarity_classes
from loadlens.llm.shingles import JaccardSimilarity, overlap_bounds, overlaps
from loadlens.operators import joins
from tests.llm import plain
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
_TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\v",
    "\x1c",
    "\xa0",
    "abcdefgh",
    "x" * 45,
]
_TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2), "de"
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Return near and exact duplicates, sliding windows, growing prefixes, shared boilerplate and short texts."""
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 50)
    words = generate_text(rng, 400).split()
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(90)
    ] + [base_text.upper()] * 30
    texts += [" ".join(words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [" ".join(words[250:stop]) for stop in range(255, 400, 3)]
    texts += [
        f"{boilerplate}\n{generate_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ]
    texts += [
        "one",
        "ONE ",
        "one two",
        "two one",
        "one two three",
        "one two three four",
        "é",
        "É",
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


@given(st.lists(_TEXT_STRATEGY, min_size=2, max_size=2), st.integers(1, 4))
@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
def test_hashed_overlap_matches_shingle_overlap_and_respects_upper_bound(texts, k):
    metric = JaccardSimilarity(k, Fraction(1, 2))
    expected = [plain.shingles(text, k) for text in texts]
    sets = metric.shingle_sets(pa.array(texts))
    sizes = np.array([len(hashes) for hashes in sets])
    left = np.array([0])
    right = np.array([1])
    assert list(sizes) == [len(shingle_set) for shingle_set in expected]
    if sizes.all():
        bound = overlap_bounds(
            [metric.bitmap(sets[0]), metric.bitmap(sets[1], fineness=16)],
            sizes,
            left,
            right,
        )
        assert (
            len(expected[0] & expected[1])
            == overlaps(sets, left, right)[0]
            <= bound[0, 0]
        )


def test_bitmap_signatures_prune_unrelated_texts_of_equal_size():
    metric = JaccardSimilarity(5, Fraction(4, 5))
    rng = random.Random(0)
    sets = metric.shingle_sets(pa.array([generate_text(rng, 3000) for _ in range(20)]))
    sizes = np.array([len(hashes) for hashes in sets])
    indices = np.arange(20)
    bounds = overlap_bounds(
        [metric.bitmap(hashes) for hashes in sets], sizes, indices, indices
    )
    assert (metric.reached(bounds, sizes[:, None] + sizes) == np.eye(20)).all()


def test_components_and_link_counts_match_brute_force(spark, corpus):
    actual = similarity_classes(documents(spark, corpus), words=3, threshold=0.9)
    assert collect_sorted(actual, *RESULT_COLUMNS) == sort_rows(
        plain.similarity_components(corpus, 3, 0.9)
    )


def test_matches_brute_force_with_split_tiles_hot_shingles_and_salted_joins(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(set_tiles, "TILE_SIDE", 8)
    monkeypatch.setattr(cliques, "CROWD_SETS", 10)
    monkeypatch.setattr(jaccard, "CROWDED_SHINGLE", 20)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 10)
    actual = similarity_classes(documents(spark, corpus))
    assert collect_sorted(actual, *RESULT_COLUMNS) == sort_rows(
        plain.similarity_components(corpus, 5, 0.8)
    )


def test_skipping_connected_pairs_keeps_the_same_rows(spark, corpus, monkeypatch):
    monkeypatch.setattr(set_tiles, "TILE_SIDE", 6)
    monkeypatch.setattr(set_tiles, "CROWDED_BLOCKS", 1)
    monkeypatch.setattr(jaccard, "CROWDED_SHINGLE", 20)
    expected_ids = {
        (component_id,)
        for _, _, component_id, _ in plain.similarity_components(corpus, 5, 0.8)
    }
    assert collect_sorted(
        drop_near_duplicates(documents(spark, corpus)), "doc_id"
    ) == sort_rows(expected_ids)


def test_handles_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    rows = [
        *edge_case_rows(),
        (20, "a b c d e f g h"),
        (21, "a b c d e f g h i"),
        (22, "a b c d e f g"),
    ]
    actual = collect_sorted(
        similarity_classes(with_conflicting_columns(documents(spark, rows))),
        *RESULT_COLUMNS,
    )
    assert actual == sort_rows(plain.similarity_components(rows, 5, 0.8))
    assert {(21, 5, 20, 1), (22, 3, 22, 0), (None, 26, 6, 2), (3, 0, 3, 0)} <= set(
        actual
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = edge_case_rows()
    rows.append((0, rows[3][1] + " more"))
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        (i,) for i in (0, 1, 2, 3, 5, 6, 7, 7, None, None)
    )
    assert_passed_through(deduped_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
