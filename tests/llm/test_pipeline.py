import random

import pytest

import corpus_pipeline
from loadlens.runtime import materialize_table
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def collect_doc_ids(docs):
    return sorted(
        row.doc_id for row in docs.select("doc_id").collect() if row.doc_id is not None
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    lang_sources = [("en", "web"), ("de", "web"), ("fr", "books")] * 20
    clean = [
        (100 + i, generate_text(rng, 80, lang), lang, source)
        for i, (lang, source) in enumerate(lang_sources)
    ]
    exact_duplicate = (200, *clean[0][1:])
    near_duplicate = (201, clean[1][1] + " ung", *clean[1][2:])
    return [*clean, exact_duplicate, near_duplicate, (202, "12345 !!!", "en", "web")]


def test_each_stage_processes_previous_stage_output(spark, corpus):
    rows = (
        corpus
        + [row for row in edge_case_rows() if row[0] != 4]
        + [(4, generate_text(random.Random(4), 5000), "en", "books")]
    )
    docs = input_df = with_conflicting_columns(documents(spark, rows))
    stage_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        assert_passed_through(docs)
        stage_ids[name] = collect_doc_ids(docs)
    assert stage_ids["language_id"] == [4, 5, 6, 6, 7, 7, *range(100, 160), 200, 201]
    assert stage_ids["exact_dedup"] == [4, 5, 6, 7, 7, *range(101, 160), 200, 201]
    assert stage_ids["ngram_jaccard_join"] == stage_ids["exact_dedup"][:-1]
    assert stage_ids["mix_sources"].count(5) == 3 and set(
        stage_ids["mix_sources"]
    ) <= set(stage_ids["ngram_jaccard_join"])

    encoded_df = corpus_pipeline.encode_to_tokens(spark, docs, "")
    assert (
        collect_doc_ids(
            encoded_df.filter("n_tokens = size(token_ids) AND n_tokens > 0")
        )
        == stage_ids["mix_sources"]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert result.count() == 0


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs = documents(spark, [(1, "word"), (2, "123"), (3, None)])
    assert collect_doc_ids(
        corpus_pipeline.keep_identified_languages(spark, docs, "")
    ) == [1]
