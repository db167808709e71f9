"""Data selection with importance resampling (DSIR; Xie, Santurkar, Ma and Liang 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one for the target distribution and one for
the raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k is equivalent to weighted sampling without replacement.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.draws import SEED, uniform
from loadlens.llm.frames import named
from loadlens.llm.texts import (
    LETTER,
    ConcatenatedTexts,
    ngram_hashes,
    sanitize_text,
    slice_batches,
    with_text_columns,
)
from loadlens.operators.batches import Batches, map_partitions
from loadlens.operators.ordering import with_ordered_stats
from loadlens.runtime import materialize_table

BUCKETS = 10_000


def _hash_ngrams(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unigram and bigram bucket at each token position, and the token offsets of each text.

    A token is a run of letters and digits or a run of punctuation. Case is preserved as a strong quality signal.
    The last token of a text starts no bigram, so its bigram entry is set to the sentinel index ``buckets``.
    """
    concatenated = ConcatenatedTexts(texts.cast(pa.binary()).to_pylist())
    tokens, offsets = concatenated.hashed_runs(concatenated.kinds(numbers=LETTER))
    unigrams, bigrams = (
        ((hashes >> 32) * buckets >> 32).view(np.int64)
        for hashes in (tokens, ngram_hashes(tokens, 2))
    )
    bigrams = np.resize(bigrams, len(unigrams))
    bigrams[offsets[offsets > 0] - 1] = buckets
    return unigrams, bigrams, offsets


def _count_buckets(buckets: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets + 1, np.int64)
    for batch in slice_batches(batches):
        unigrams, bigrams, _ = _hash_ngrams(batch["text"], buckets)
        counts += np.bincount(unigrams, minlength=buckets + 1) + np.bincount(
            bigrams, minlength=buckets + 1
        )
    nonempty_buckets = np.flatnonzero(counts[:buckets])
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "uses": counts[nonempty_buckets]}
    )


def bucket_counts(
    docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS
) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all documents."""
    texts = docs.select(sanitize_text(text_col).alias("text"))
    partial_counts = map_partitions(
        texts, partial(_count_buckets, buckets), "bucket long, uses long"
    )
    counts = np.zeros(buckets)
    for bucket, count in partial_counts.groupBy("bucket").sum("uses").collect():
        counts[bucket] = count
    return counts


def sample_target_documents(
    docs: DataFrame,
    ids: DataFrame,
    id_col: str = "doc_id",
    most: int = 200_000,
    seed: int = SEED,
) -> DataFrame:
    """Return the documents matching ``ids``, sampling up to ``most`` ids to limit the broadcast size."""
    distinct_ids = ids.select(named(id_col).alias("id")).distinct()
    random_value = F.expr(uniform("examples", "id", seed=seed))
    sampled_ids = (
        distinct_ids.filter(random_value * distinct_ids.count() < 2 * most)
        .orderBy(random_value)
        .limit(most)
    )
    return docs.join(
        F.broadcast(sampled_ids.withColumnRenamed("id", id_col)), id_col, "left_semi"
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, text_col: str = "text", buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target model is smoothed towards the raw model, so an empty target gives a ratio of 1 in every bucket.
    """
    raw_counts, target_counts = (
        bucket_counts(docs, text_col, buckets) for docs in (raw, target)
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_model = (target_counts + buckets * raw_model) / (
        target_counts.sum() + buckets
    )
    return np.log(target_model / raw_model)


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens`` and ``log_weight`` using the full text. Texts without tokens get a null weight."""
    padded_ratios = np.append(log_ratios, 0.0)

    def compute_weights(texts: pa.Array) -> list:
        unigrams, bigrams, offsets = _hash_ngrams(texts, len(padded_ratios) - 1)
        n_tokens = np.diff(offsets)
        weights = np.zeros(len(texts))
        weights[n_tokens > 0] = np.add.reduceat(
            padded_ratios[unigrams] + padded_ratios[bigrams], offsets[:-1][n_tokens > 0]
        )
        return [n_tokens, pa.array(weights, mask=n_tokens == 0)]

    return with_text_columns(
        docs, text_col, compute_weights, "n_tokens long, log_weight double"
    )


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    text_col: str = "text",
    id_col: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_weight``, a 1-based ``draw_rank`` and a ``selected`` flag for each row.

    Selects exactly ``k`` rows, or all rows with tokens if there are fewer. Null and blank texts rank last and are
    never selected. The noise is a hash of the seed, id and text, so results are deterministic. Null ids are allowed,
    duplicate rows get consecutive ranks, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    gumbel = f"-ln(-ln({uniform('gumbel', 'doc_id', 'text', seed=seed)} + 1e-17D))"
    scored = add_importance_weights(texts, log_ratios).selectExpr(
        "doc_id", "n_tokens", "log_weight", f"{gumbel} AS noise"
    )
    ranked = with_ordered_stats(
        materialize_table(scored), ["n_tokens = 0", "-(nvl(log_weight, 0) + noise)"]
    )
    is_selected = (F.col("position") < k) & (F.col("n_tokens") > 0)
    return ranked.select(
        "doc_id",
        "n_tokens",
        "log_weight",
        (F.col("position") + 1).alias("draw_rank"),
        is_selected.alias("selected"),
    )
