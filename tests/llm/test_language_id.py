import random

import numpy as np
import pytest

from loadlens.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_languages,
    identify_languages,
    least_distance,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_passed_through,
    documents,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def make_labelled_docs(seed, num_docs, word_count_range):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[10, 3, 1], k=num_docs)
    return [
        (i, generate_text(rng, rng.randint(*word_count_range), lang), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        documents(spark, make_labelled_docs(0, 600, (3, 60))), per_language=200
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (40, 16)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = build_codewords(languages)
    assert (
        least_distance(codewords) >= distance
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codes = build_codewords(6)
    uniform_weights = np.full(codes.shape, 1 / 31)
    margins = 3.0 * codes[2:3]
    differing_bits = np.flatnonzero(codes[2] != codes[4])
    margins[0, differing_bits[:7]] *= -1
    assert LanguageModel([], codes, None, uniform_weights).decode(margins).argmax() == 2
    margins[0, differing_bits[7:9]] *= -1
    assert LanguageModel([], codes, None, uniform_weights).decode(margins).argmax() == 4
    weights = uniform_weights.copy()
    weights[2, differing_bits[:9]] /= 10
    assert (
        LanguageModel([], codes, None, weights / weights.sum(axis=1, keepdims=True))
        .decode(margins)
        .argmax()
        == 2
    )


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    predictions = identify_languages(
        documents(spark, make_labelled_docs(1, 500, (4, 12))), model
    ).toPandas()
    assert (predictions.lang_pred == predictions.lang).groupby(
        predictions.lang
    ).mean().min() > 0.97
    assert predictions.score.between(0, 1).all() and predictions.ambiguous.mean() < 0.02


def test_mixed_language_text_is_ambiguous(spark, model):
    rng = random.Random(2)
    german = generate_text(rng, 200, "de").split()
    french = generate_text(rng, 200, "fr").split()
    mixed_rows = [
        (num_german, " ".join(german[:num_german] + french[num_german:]))
        for num_german in range(0, 201, 2)
    ]
    predictions = identify_languages(documents(spark, mixed_rows), model).toPandas()
    assert (
        predictions.ambiguous.any()
        and predictions.doc_id[predictions.ambiguous].between(60, 140).all()
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = generate_text(rng, 55_000, "en") + " " + generate_text(rng, 160_000, "de")
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_fits_and_predicts_on_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (8, "12 + 3 = 15 ½", "maths")])
    )
    model = fit_languages(docs, per_language=4)
    predictions = identify_languages(docs, model)
    assert model.languages == ["de", "en", "fr"] and predictions.count() == 13
    assert {
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (8, "und"),
        (4, "en"),
        (5, "fr"),
        (6, "de"),
    } < set(collect_sorted(predictions, "doc_id", "lang_pred"))
    assert set(
        collect_sorted(predictions.where("lang_pred = 'und'"), "score", "ambiguous")
    ) == {(0.0, True)}
    assert_passed_through(predictions, "lang_pred", "score", "ambiguous")


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, "word")], [("und", 0.0)]), ([(1, "word", "en")], [("en", 1.0)])],
)
def test_fewer_than_two_languages(spark, rows, expected):
    docs = documents(spark, rows)
    assert (
        collect_sorted(
            identify_languages(docs, fit_languages(docs)), "lang_pred", "score"
        )
        == expected
    )
