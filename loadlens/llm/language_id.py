"""Language identification with error-correcting output codes (Dietterich and Bakiri 1995).

Each language is assigned a codeword. For each bit, a logistic classifier on hashed character n-grams is trained to
separate the languages with that bit set from the rest. Prediction picks the language whose codeword is closest to
the classifier margins under loss-weighted decoding (Escalera, Pujol and Radeva 2010), which weights each bit by its
measured reliability for that language. Predictions are therefore robust to a few misclassified bits.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.draws import SEED, random_key, uniform
from loadlens.llm.frames import named
from loadlens.llm.texts import (
    LETTER,
    OTHER,
    character_kinds,
    sanitize_text,
    slice_batches,
    with_text_columns,
)
from loadlens.operators.batches import Batches, map_partitions, softmax
from loadlens.runtime import collect_bounded, materialize_table, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LONGEST_NGRAM = 4
_SLOT_BITS = 17
_PIECE_CHARACTERS = 1 << 18
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_REPLICAS = 4
_MAX_VISITS = 64
_LEARNING_RATE = 0.3


@cache
def _build_character_map() -> np.ndarray:
    """Build the code point lookup table for n-grams, mapping whitespace, numbers and ASCII punctuation to 0."""
    kinds = character_kinds()
    code_points = np.arange(len(kinds), dtype=np.uint32)
    return code_points * (
        (kinds == LETTER) | ((kinds == OTHER) & (code_points >= 0x80))
    )


def _ngram_slots(chunk: str) -> np.ndarray:
    code_points = _build_character_map().take(
        np.frombuffer(f" {chunk.lower()} ".encode("utf-32-le"), np.uint32)
    )
    code_points = code_points[
        np.append(True, (code_points[1:] | code_points[:-1]) != 0)
    ]
    multiplier = np.uint32(0x9E3779B1)
    hashes = [code_points * multiplier]
    for offset in range(1, _LONGEST_NGRAM):
        hashes.append(
            (hashes[-1][:-1] + code_points[offset:] + np.uint32(1 << 21)) * multiplier
        )
    return np.concatenate(hashes) >> (32 - _SLOT_BITS)


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector as hashed n-gram indices and the square roots of their relative frequencies."""
    if len(text) <= _PIECE_CHARACTERS:
        indices, counts = np.unique(_ngram_slots(text), return_counts=True)
    else:
        chunks = (
            text[start : start + _PIECE_CHARACTERS]
            for start in range(0, len(text), _PIECE_CHARACTERS)
        )
        totals = sum(
            np.bincount(_ngram_slots(chunk), minlength=1 << _SLOT_BITS)
            for chunk in chunks
        )
        indices = np.flatnonzero(totals)
        counts = totals[indices]
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def build_codewords(n_languages: int, seed: int = SEED) -> np.ndarray:
    """Return a +1/-1 row per language, using an exhaustive code for few languages or else the best random code."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None], math.ceil(10 * math.log2(n_languages))
    )
    rng = np.random.default_rng(seed)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)), key=least_distance
    )


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(
        distances[np.triu_indices(len(code), 1)].min(initial=max(code.shape[1], 1))
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: language labels, codewords, per-bit n-gram weights and per-language bit reliabilities."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: Sequence[str]) -> np.ndarray:
        """Return the log odds that each bit is set, for each text."""
        return np.array(
            [
                values @ self.weights.take(indices, axis=0)
                for indices, values in map(_extract_features, texts)
            ]
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language scores as a softmax over the negated weighted codeword losses.

        Codewords differ in only some bits, so losses are scaled to make their gap approximate those bits' margin.
        """
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = (
            positive_loss @ (self.trust * (self.code > 0)).T
            + negative_loss @ (self.trust * (self.code < 0)).T
        )
        return softmax(-losses * self.code.shape[1] / least_distance(self.code))


def _sample_per_language(
    labelled: DataFrame, counts: Sequence[tuple[str, int]], per_language: int, seed: int
) -> DataFrame:
    """Sample up to ``per_language`` distinct texts for each language, downsampling before the shuffle."""
    rates = [
        (lang, i, 1.25 * per_language / count) for i, (lang, count) in enumerate(counts)
    ]
    rates_df = create_local_df(
        labelled.sparkSession, rates, "lang string, language_no int, rate double"
    )
    candidates = labelled.join(F.broadcast(rates_df), "lang").withColumn(
        "draw", F.expr(uniform("sample", "text", seed=seed))
    )
    sampled = (
        candidates.filter("draw < rate")
        .select("language_no", "draw", "text")
        .distinct()
    )
    ranked = sampled.selectExpr(
        "*", "row_number() OVER (PARTITION BY language_no ORDER BY draw) AS place"
    )
    return materialize_table(
        ranked.filter(F.col("place") <= per_language).select("language_no", "text")
    )


def _train_replica(code: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Train one replica with AdaGrad. The per-bit classifiers share features but are otherwise independent."""
    weights = np.zeros((1 << _SLOT_BITS, code.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-4)
    targets = code.astype(np.float32)
    for batch in slice_batches(batches):
        for label, text in zip(
            batch["language_no"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            indices, values = _extract_features(text)
            active_weights = weights.take(indices, axis=0)
            gradient = np.outer(
                values, (np.tanh(values @ active_weights / 2) - targets[label]) / 2
            )
            squared_grad_sums[indices] = updated_sums = (
                squared_grad_sums.take(indices, axis=0) + gradient * gradient
            )
            weights[indices] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                updated_sums
            )
    yield pa.record_batch({"weights": [weights.tobytes()]})


def _fit_bit_classifiers(
    sample: DataFrame, code: np.ndarray, steps: int, seed: int
) -> np.ndarray:
    """Train replicas in parallel and average their weights. Rare languages are oversampled to balance the classes."""
    n_repeats = F.least(F.ceil(steps / F.count("*")), F.lit(_MAX_VISITS))
    with_repeats = sample.join(
        F.broadcast(sample.groupBy("language_no").agg(n_repeats.alias("visits"))),
        "language_no",
    )
    oversampled = with_repeats.selectExpr("*", "explode(sequence(1, visits)) AS visit")
    keyed = oversampled.selectExpr(
        "language_no",
        "text",
        f"{random_key('turn', 'visit', 'text', seed=seed)} AS turn",
    )
    partitioned = keyed.repartitionById(
        _REPLICAS, F.pmod("turn", F.lit(_REPLICAS)).cast("int")
    )
    ordered = partitioned.sortWithinPartitions("turn", "language_no")
    replicas = map_partitions(
        ordered, partial(_train_replica, code), "weights binary"
    ).collect()
    weight_sum = np.zeros((1 << _SLOT_BITS, code.shape[1]), np.float32)
    for replica in replicas:
        weight_sum += np.frombuffer(replica["weights"], np.float32).reshape(
            weight_sum.shape
        )
    return weight_sum / _REPLICAS


def _compute_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit classifier's accuracy on each language, normalised to sum to 1 per language."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def count_hits(batches: Batches) -> Iterator[pa.RecordBatch]:
        code = broadcast_model.value.code
        hits = np.zeros(code.shape, np.int64)
        for batch in slice_batches(batches):
            labels = batch["language_no"].to_numpy()
            np.add.at(
                hits,
                labels,
                broadcast_model.value.margins(batch["text"].to_pylist()) * code[labels]
                > 0,
            )
        yield pa.record_batch({"cell": np.arange(hits.size), "hits": hits.ravel()})

    hits = np.ones(model.code.shape)
    for cell, count in (
        map_partitions(sample, count_hits, "cell long, hits long")
        .groupBy("cell")
        .sum("hits")
        .collect()
    ):
        hits.flat[cell] += count
    return hits / hits.sum(axis=1, keepdims=True)


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 2_000,
    seed: int = SEED,
) -> LanguageModel:
    """Fit a model on labelled rows that contain a letter, using up to ``per_language`` full texts for each language.

    Duplicate texts count once. Raises an error if there are more than ``MAX_LANGUAGES`` labels.
    """
    examples = docs.select(
        named(lang_col).cast("string").alias("lang"),
        named(text_col).cast("string").alias("text"),
    )
    valid_examples = examples.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = valid_examples.groupBy("lang").agg(
        F.greatest(F.approx_count_distinct("text"), F.lit(1))
    )
    counts = sorted(map(tuple, collect_bounded(counts_df, MAX_LANGUAGES, "languages")))
    code = build_codewords(len(counts), seed)
    model = LanguageModel(
        [lang for lang, _ in counts],
        code,
        np.zeros((1 << _SLOT_BITS, 0)),
        np.ones(code.shape),
    )
    if len(counts) < 2:
        return model
    sample = _sample_per_language(
        valid_examples, counts, per_language, seed
    ).withColumn("text", sanitize_text("text"))
    model = replace(
        model, weights=_fit_bit_classifiers(sample, code, per_language, seed)
    )
    return replace(model, trust=_compute_bit_reliability(sample, model))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score_gap: float = 0.1,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and ``ambiguous``, replacing any columns of those names.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties go to the first language
    in code point order. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with score 0 and is marked ambiguous. Only the text column is read, and texts are never truncated.
    Every input row is returned, including duplicates, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> list:
        texts = column.to_pylist()
        languages = broadcast_model.value.languages
        # Reserve two "undetermined" columns so that there is always a second-best score.
        scores = np.zeros((len(texts), 2 + len(languages)))
        valid_rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
        if valid_rows and languages:
            scores[valid_rows, 2:] = broadcast_model.value.decode(
                broadcast_model.value.margins([texts[i] for i in valid_rows])
            )
        second_score, best_score = np.sort(scores, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, UNDETERMINED, *languages]).take(
            scores.argmax(axis=1)
        )
        return [predictions, best_score, best_score - second_score < min_score_gap]

    return with_text_columns(
        docs, text_col, predict, "lang_pred string, score double, ambiguous boolean"
    )
