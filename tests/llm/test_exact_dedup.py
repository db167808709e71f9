import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadlens.llm.exact_dedup import mark_duplicates
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    executed_plan,
    sort_rows,
    edge_case_rows,
    collect_sorted,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "digest", [F.xxhash64, lambda text: F.length(text) % 2], ids=["sound", "colliding"]
)
@pytest.mark.parametrize("rows_per_salt", [3, 1000])
def test_matches_brute_force_regardless_of_salting_and_hash_collisions(
    spark, rows_per_salt, digest
):
    rng = random.Random(0)
    texts = ["common"] * 100 + ["Common", "common ", "é", "e\N{COMBINING ACUTE ACCENT}"]
    texts += [str(rng.randrange(120)) for _ in range(200)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    marked_df = mark_duplicates(
        documents(spark, rows), rows_per_salt=rows_per_salt, digest=digest
    )
    assert collect_sorted(marked_df, *RESULT_COLUMNS) == sort_rows(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize("rows_per_salt", [1, 1000])
def test_preserves_edge_case_rows_and_marks_one_kept_per_text(spark, rows_per_salt):
    rows = edge_case_rows() * 2
    marked_df = mark_duplicates(documents(spark, rows), rows_per_salt=rows_per_salt)
    assert collect_sorted(marked_df, *RESULT_COLUMNS) == sort_rows(
        brute_force_dedup(rows)
    )
    assert collect_sorted(marked_df, "doc_id", "text", "lang", "source") == sort_rows(
        rows
    )


def test_handles_extra_columns_and_empty_input(spark):
    marked_df = mark_duplicates(
        with_conflicting_columns(documents(spark, [(1, "a"), (2, "a")]))
    )
    assert_passed_through(marked_df, *RESULT_COLUMNS)
    assert mark_duplicates(documents(spark, [])).count() == 0


def test_partially_aggregates_by_full_text_before_shuffle(spark):
    plan = executed_plan(mark_duplicates(documents(spark, [(1, "a"), (2, "b")])))
    assert re.search(
        r"keys=\[digest#\w+, .*content#\w+\], functions=\[partial_collect_list", plan
    )
