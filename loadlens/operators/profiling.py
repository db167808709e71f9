"""Column profiles, category counts and correlations. Each scan covers all columns at once."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numeric import adjusted_skewness, finite_or_null, is_finite
from loadlens.functions.sql import array, number, quote, text, unpivot
from loadlens.operators.ordering import with_ordered_stats
from loadlens.operators.quantiles import QUARTILES, exact_quantiles
from loadlens.operators.selection import numeric_columns
from loadlens.runtime import run_concurrently, materialize, create_local_df

_PROFILE_SCHEMA = (
    "column_name string, kind string, total_rows bigint, present bigint, distinct_values bigint, "
    "missing_pct double, mean double, std double, minimum double, q1 double, median double, q3 double, "
    "maximum double, skewness double"
)


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with ``id_columns``, the column name as ``measure``, and ``value``."""
    unpivot_exprs = [(text(name), f"double({quote(name)})") for name in columns]
    return df.selectExpr(
        *map(quote, id_columns), unpivot(unpivot_exprs, "measure", "value")
    ).filter(is_finite("value"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and non-null ``category``."""
    unpivot_exprs = [(text(name), f"string({quote(name)})") for name in columns]
    non_null_df = df.selectExpr(
        unpivot(unpivot_exprs, "column_name", "category")
    ).filter("category IS NOT NULL")
    return non_null_df.groupBy("column_name", "category").agg(
        F.expr("count(*) AS row_count")
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` with each value's percentage and rank by descending frequency."""
    counts_df = materialize(value_counts(df, columns))
    return with_ordered_stats(
        counts_df, ["-row_count", "category"], ["column_name"], sums=["row_count"]
    ).selectExpr(
        *counts_df.columns,
        "100D * row_count / row_count_total AS share_pct",
        "group_rows AS categories",
        "position + 1 AS place",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count, distinct count, mode and mode frequency of each string column that has values."""
    agg_exprs = (
        "sum(row_count) AS present",
        "count(*) AS distinct_values",
        "min(struct(-row_count, category)).category AS commonest",
        "max(row_count) AS commonest_rows",
    )
    return value_counts(df, columns).groupBy("column_name").agg(*map(F.expr, agg_exprs))


def count_present_and_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact ``present`` and ``distinct_values`` counts for each column that has values."""
    numeric_names = numeric_columns(df, without=())
    unpivot_exprs = [
        (
            (text(name), finite_or_null(quote(name)), text(None))
            if name in numeric_names
            else (text(name), number(None), f"string({quote(name)})")
        )
        for name in columns
    ]
    return (
        df.selectExpr(unpivot(unpivot_exprs, "column_name", "value", "category"))
        .filter("value IS NOT NULL OR category IS NOT NULL")
        .groupBy("column_name", "value", "category")
        .count()
        .groupBy("column_name")
        .agg(F.expr("sum(count) AS present"), F.expr("count(*) AS distinct_values"))
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and adjusted skewness of each column's finite values."""
    agg_exprs = (
        "count(*) AS present",
        "avg(value) AS mean",
        "stddev_samp(value) AS std",
        "min(value) AS minimum",
        "max(value) AS maximum",
        f"{adjusted_skewness('value')} AS skewness",
    )
    return (
        unpivot_finite_values(df, columns)
        .groupBy("measure")
        .agg(*map(F.expr, agg_exprs))
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact completeness and distinct count, plus distribution statistics if numeric."""
    numeric_names = [
        name for name in numeric_columns(df, without=()) if name in columns
    ]
    num_rows, column_counts, numeric_summaries, quartiles = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: {
            name: counts
            for name, *counts in count_present_and_distinct(df, columns).collect()
        },
        lambda: (
            {row.measure: row for row in describe_numeric(df, numeric_names).collect()}
            if numeric_names
            else {}
        ),
        lambda: exact_quantiles(df, numeric_names, list(QUARTILES.values())),
    )

    def build_profile_row(name: str) -> tuple:
        num_present, num_distinct = column_counts.get(name, (0, 0))
        missing_pct = 100 * (num_rows - num_present) / num_rows if num_rows else None
        stats = [None] * 8
        if summary := numeric_summaries.get(name):
            stats = [
                summary.mean,
                summary.std,
                summary.minimum,
                *quartiles[name],
                summary.maximum,
                summary.skewness,
            ]
        return (
            name,
            "numeric" if name in numeric_names else "text",
            num_rows,
            num_present,
            num_distinct,
            missing_pct,
            *stats,
        )

    return create_local_df(
        df.sparkSession, map(build_profile_row, columns), _PROFILE_SCHEMA
    )


def dataset_summary(profile_df: DataFrame) -> DataFrame:
    """Summarize a profile in one row: row, column and missing-value counts, and the numeric column names."""
    return profile_df.selectExpr(
        "max(total_rows) AS total_rows",
        "count(*) AS total_columns",
        "sum(total_rows - present) AS missing_cells",
        "sort_array(collect_list(if(kind = 'numeric', column_name, NULL))) AS numeric_columns",
    )


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute an approximate profile in a single scan using mergeable sketches.

    Distinct counts are accurate to about 1% and quartile ranks to 0.1%.
    """
    numeric_names = numeric_columns(df, without=())

    def build_sketch_expr(name: str) -> str:
        if name in numeric_names:
            value_expr = f"({finite_or_null(quote(name))} + 0D)"
            quartiles_expr = f"percentile_approx({value_expr}, {array(map(number, QUARTILES.values()))}, 1000)"
            stats_expr = f"concat(array(min({value_expr})), {quartiles_expr}, array(max({value_expr})))"
        else:
            value_expr = quote(name)
            stats_expr = "cast(NULL AS array<double>)"
        distinct_expr = f"hll_sketch_estimate(hll_sketch_agg(if({value_expr} IS NULL, NULL, xxhash64({value_expr})), 14))"
        return (
            f"struct({text(name)} AS column_name, count({value_expr}) AS present, "
            f"{distinct_expr} AS distinct_values, {stats_expr} AS figures)"
        )

    sketches_df = df.selectExpr(
        f"{array(map(build_sketch_expr, columns))} AS sketches"
    ).selectExpr("inline(sketches)")
    return sketches_df.selectExpr(
        "column_name",
        "present",
        "least(distinct_values, present) AS distinct_values",
        *(
            f"figures[{i}] AS {name}"
            for i, name in enumerate(["minimum", *QUARTILES, "maximum"])
        ),
    )


def correlations(
    df: DataFrame, columns: Sequence[str], target: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of columns over rows where both are finite.

    ``place`` ranks the other columns by their correlation with each target. If ``target`` is given, only
    its pairs are computed.
    """
    pairs = [
        pair
        for pair in itertools.combinations(columns, 2)
        if target is None or target in pair
    ]
    unpivot_exprs = [
        (str(i), f"double({quote(x)})", f"double({quote(y)})")
        for i, (x, y) in enumerate(pairs)
    ]
    pearson_expr = "greatest(-1D, least(1D, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    correlations_df = (
        df.selectExpr(unpivot(unpivot_exprs, "pair_no", "x", "y"))
        .filter(f"{is_finite('x')} AND {is_finite('y')}")
        .groupBy("pair_no")
        .agg(
            F.expr("count(*) AS pair_rows"),
            F.expr(
                f"if(min(x) < max(x) AND min(y) < max(y), {pearson_expr}, NULL) AS correlation"
            ),
        )
    )
    pair_names = [
        (i, *names)
        for i, pair in enumerate(pairs)
        for names in (pair, pair[::-1])
        if target in (None, names[0])
    ]
    return (
        create_local_df(
            df.sparkSession, pair_names, "pair_no int, target string, other string"
        )
        .join(correlations_df, "pair_no", "left")
        .selectExpr(
            "target",
            "other",
            "coalesce(pair_rows, 0) AS pair_rows",
            "correlation",
            "row_number() OVER (PARTITION BY target ORDER BY round(correlation, 9) NULLS LAST, other) AS place",
        )
    )


def _conditional_entropies(
    df: DataFrame, feature_exprs: Sequence[str], label: str
) -> list[tuple[int, float]]:
    """Return each expression's cardinality and the label's conditional entropy given it, in bits."""
    unpivot_exprs = [
        (str(i), f"string({expr})") for i, expr in enumerate(feature_exprs)
    ]
    entropies_df = (
        df.filter(f"{quote(label)} IS NOT NULL")
        .selectExpr(f"{quote(label)} AS label", unpivot(unpivot_exprs, "no", "value"))
        .groupBy("no", "value", "label")
        .count()
        .groupBy("no", "value")
        .agg(
            F.expr("sum(count) AS rows"),
            F.expr("sum(count) * log2(sum(count)) - sum(count * log2(count)) AS bits"),
        )
        .groupBy("no")
        .agg(F.expr("count(*)"), F.expr("sum(bits) / sum(rows)"))
    )
    stats = {i: (cardinality, bits) for i, cardinality, bits in entropies_df.collect()}
    return [stats.get(i, (0, 0.0)) for i in range(len(feature_exprs))]


def entropy(df: DataFrame, label: str) -> float:
    """Return the entropy in bits of a column's non-null values, or 0 if there are none."""
    return _conditional_entropies(df, ["NULL"], label)[0][1]


def information_gains(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's information gain about the label, in bits. Null counts as a distinct feature value."""
    (_, label_entropy), *feature_stats = _conditional_entropies(
        df, ["NULL", *map(quote, features)], label
    )
    gains = [
        label_entropy - cond_entropy if label_entropy - cond_entropy >= 1e-12 else 0.0
        for _, cond_entropy in feature_stats
    ]
    best_feature = next(
        name for name, gain in zip(features, gains) if gain >= max(gains) - 1e-12
    )
    return create_local_df(
        df.sparkSession,
        (
            (name, cardinality, label_entropy, cond_entropy, gain, name == best_feature)
            for name, (cardinality, cond_entropy), gain in zip(
                features, feature_stats, gains
            )
        ),
        "feature string, feature_values bigint, label_entropy double, remaining_entropy double, "
        "gain double, is_best boolean",
    )
