"""Sampling, holdout splits, folds and bootstrap resampling. All are deterministic regardless of partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.draws import SEED, poisson_from_uniform, random_key, uniform
from loadlens.functions.sql import case, number, quote, text
from loadlens.operators.joins import union_by_name
from loadlens.operators.ordering import with_ordered_stats
from loadlens.operators.quantiles import ColumnRankIndex
from loadlens.operators.scaling import Scaler, fit_standard_scaler
from loadlens.operators.selection import KEY

_SPLIT_ATTEMPTS = 4


def _to_fraction(share: float) -> Fraction:
    """Convert a proportion to a fraction so that floating-point error does not round up exact multiples."""
    return Fraction(share).limit_denominator(10_000)


def _random_order_exprs(salt: str, key: str, seed: int) -> list[str]:
    return [random_key(salt, quote(key), seed=seed), quote(key)]


def sample_n(
    df: DataFrame, num_rows: int, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``num_rows`` rows uniformly without replacement, or all rows if there are fewer."""
    return df.orderBy(*map(F.expr, _random_order_exprs("sample", key, seed))).limit(
        num_rows
    )


def random_split(
    df: DataFrame,
    test: float = 0.15,
    validation: float = 0.15,
    key: str = KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` (train, validation or test), with exact test and validation sizes, rounded up.

    Each row gets a random value, and the values at the two boundary ranks serve as thresholds to avoid a shuffle.
    """
    for attempt in range(_SPLIT_ATTEMPTS):
        random_expr = uniform(f"split {attempt}", quote(key), seed=seed)
        rank_index = ColumnRankIndex(df.selectExpr(f"{random_expr} AS draw"), ["draw"])
        row_count = rank_index.counts["draw"]
        test_end = math.ceil(row_count * _to_fraction(test))
        validation_end = test_end + math.ceil(
            (row_count - test_end) * _to_fraction(validation / (1 - test))
        )
        split_ends = {"test": test_end, "validation": validation_end}
        boundary_ranks = [
            rank
            for end in split_ends.values()
            for rank in (end - 1, end)
            if 0 <= rank < row_count
        ]
        value_by_rank = {
            rank: value
            for (_, rank), value in rank_index.values_at(
                {"draw": boundary_ranks}
            ).items()
        }
        # A tie across a boundary would make a split size inexact. This is very rare; retry with a new salt.
        if len(set(value_by_rank.values())) == len(value_by_rank):
            break
    else:
        raise ValueError(f"An exact split needs unique values in {key}.")
    split_expr = case(
        (
            (f"{random_expr} < {number(value_by_rank.get(end, 1))}", text(split))
            for split, end in split_ends.items()
        ),
        "'train'",
    )
    return df.selectExpr("*", f"{split_expr} AS split_name")


def train_test_split(
    df: DataFrame, test: float = 0.2, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` (train or test)."""
    return random_split(df, test, 0.0, key, seed)


def standardise_with_train_stats(
    df: DataFrame, features: Sequence[str], train_filter: str = "split_name = 'train'"
) -> tuple[DataFrame, Scaler]:
    """Standardise all rows with a scaler fitted on the training rows only. Return the result and the scaler."""
    scaler = fit_standard_scaler(df.filter(train_filter), features)
    return scaler.transform(df), scaler


def stratified_holdout(
    df: DataFrame, label: str, test: float = 0.2, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, with an exact test set size and each label's proportion accurate to within one row.

    Uses systematic sampling: rows are sorted by label, ordered randomly within it, and selected at even intervals.
    """
    test_fraction = _to_fraction(test)
    is_test_expr = f"pmod(-position * {test_fraction.numerator}, {test_fraction.denominator}) < {test_fraction.numerator}"
    indexed_df = with_ordered_stats(
        df, [quote(label), *_random_order_exprs("stratified", key, seed)]
    )
    return indexed_df.selectExpr(*map(quote, df.columns), f"{is_test_expr} AS is_test")


def assign_sequential_folds(
    df: DataFrame,
    num_folds: int = 5,
    stratify: str | None = None,
    name: str = "fold_no",
    key: str = KEY,
) -> DataFrame:
    """Assign rows in key order to contiguous folds of near-equal size, larger folds first.

    With ``stratify``, folds are assigned separately for each label, and rows with a null label get a null fold.
    """
    fold_size = f"(group_rows div {num_folds})"
    remainder = f"(group_rows % {num_folds})"
    fold_expr = f"int(if(position < {remainder} * ({fold_size} + 1), position div ({fold_size} + 1), (position - {remainder}) div {fold_size}))"
    if stratify:
        fold_expr = f"if({quote(stratify)} IS NULL, NULL, {fold_expr})"
    indexed_df = with_ordered_stats(df, [quote(key)], [stratify] if stratify else [])
    return indexed_df.selectExpr(
        *map(quote, df.columns), f"{fold_expr} AS {quote(name)}"
    )


def combine_splits(
    *splits: DataFrame, key: str = KEY, position: str | None = None
) -> DataFrame:
    """Union the splits, keeping duplicates, and index the rows by split order and then by key.

    The zero-based index is written to the column named by ``position``. If that is omitted and there are multiple
    splits, the index replaces the key, since keys may collide across splits.
    """
    if len(splits) == 1 and not position:
        return splits[0]
    combined_df = union_by_name(
        df.selectExpr("*", f"{split_no} AS _set_no")
        for split_no, df in enumerate(splits)
    )
    indexed_df = with_ordered_stats(
        combined_df, ["_set_no", quote(key)]
    ).withColumnRenamed("position", "_place")
    return indexed_df.withColumn(position or key, F.col("_place")).drop(
        "_set_no", "_place", "group_rows"
    )


def bootstrap_counts_expr(replicates: int, key: str = KEY, seed: int = SEED) -> str:
    """Build a SQL expression for an array of the number of times a row appears in each bootstrap replicate.

    Independent Poisson counts approximate sampling n rows with replacement, so each row is processed on its own.
    """
    uniform_draws_expr = f"transform(sequence(0, {replicates - 1}), no -> {uniform('bootstrap', quote(key), 'no', seed=seed)})"
    return f"transform({uniform_draws_expr}, draw -> {poisson_from_uniform('draw')})"


def bootstrap(
    df: DataFrame, replicates: int = 80, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Return the same counts as :func:`bootstrap_counts_expr`, with one row per replicate and sampled input row."""
    return (
        df.selectExpr(
            f"explode(sequence(0, {replicates - 1})) AS replicate_no", quote(key)
        )
        .selectExpr(
            "*",
            f"{uniform('bootstrap', quote(key), 'replicate_no', seed=seed)} AS draw",
        )
        .selectExpr(
            "replicate_no", quote(key), f"{poisson_from_uniform('draw')} AS draws"
        )
        .filter("draws > 0")
    )
