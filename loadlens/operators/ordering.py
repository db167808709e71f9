"""Skew-resistant ranks, running sums, lead values and moving averages.

A standard window sends each group to a single task. Here, rows are range-partitioned about evenly by
group and then sort key, and windows run within each range. Only groups that span a range boundary need
cross-range offsets, so the offsets table has at most two rows per range and can be broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.draws import uniform
from loadlens.functions.sql import number, quote
from loadlens.runtime import parallelism

_ROWS_PER_RANGE = 1_000_000
_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 32
_ROWS_PER_SEGMENT = 100_000


def _struct_expr(exprs: Sequence[str]) -> str:
    return f"struct({', '.join(f'{expr} AS c{i}' for i, expr in enumerate(exprs or ['0']))})"


def _assign_ranges(df: DataFrame, group_key: str, sort_key: str) -> DataFrame:
    """Add each row's ``_range`` and an ``_is_cut`` flag marking groups that may span an adjacent range.

    Range boundaries are sampled, which affects partition balance but never the results.
    """
    keyed_df = df.selectExpr(
        "*", f"struct({group_key} AS part, {sort_key} AS key) AS _place"
    )
    num_rows = df.count()
    num_ranges = min(
        max(parallelism(df), math.ceil(num_rows / _ROWS_PER_RANGE)), _MAX_RANGES
    )
    sample_df = keyed_df.filter(
        f"{uniform('cuts', '_place')} < {number(_SAMPLES_PER_RANGE * num_ranges / max(num_rows, 1))}"
    )
    bounds_expr = f"filter(sort_array(collect_list(_place)), (place, i) -> (i + 1) % {_SAMPLES_PER_RANGE} = 0)"
    bounds_df = sample_df.selectExpr(f"{bounds_expr} AS cuts")
    bounds_table = bounds_df.toArrow()
    bounds = df.sparkSession.createDataFrame(bounds_table, bounds_df.schema).scalar()

    # A binary search with one projection per step stays in whole-stage codegen. The final generator blocks
    # predicate pushdown through those steps, which would multiply the predicate's size at every step.
    ranged_df = keyed_df.selectExpr("*", "0 AS _at")
    range_idx = F.col("_at")
    range_key = F.col("_place")
    for stride in (
        1 << bit for bit in reversed(range(len(bounds_table["cuts"][0]).bit_length()))
    ):
        is_past_bound = F.coalesce(
            F.get(bounds, range_idx + (stride - 1)) <= range_key, F.lit(False)
        )
        ranged_df = ranged_df.withColumn(
            "_at", range_idx + stride * is_past_bound.cast("int")
        )
    spans_prev, spans_next = (
        F.get(bounds, bound_idx)["part"].eqNullSafe(range_key["part"])
        for bound_idx in (range_idx - 1, range_idx)
    )
    range_columns = F.inline(
        F.array(
            F.struct(
                range_idx.alias("_range"), (spans_prev | spans_next).alias("_is_cut")
            )
        )
    )
    return ranged_df.select("*", range_columns).drop("_place", "_at")


def _compute_range_offsets(
    ranged_df: DataFrame,
    group_key: str,
    sort_key: str,
    sum_exprs: Sequence[str],
    lead_exprs: Sequence[str],
) -> DataFrame:
    """Compute the preceding sums, group totals and next row for each range of a group that spans ranges."""
    window_spec = "PARTITION BY _group ORDER BY _part"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    agg_exprs = [f"sum({expr}) AS sum{i}" for i, expr in enumerate(sum_exprs)]
    offset_exprs = [
        f"sum(sum{i}) {preceding_window} AS _before{i}" for i in range(len(sum_exprs))
    ]
    offset_exprs += [
        f"sum(sum{i}) {full_window} AS _total{i}" for i in range(len(sum_exprs))
    ]
    if lead_exprs:
        agg_exprs.append(
            _struct_expr([f"min_by({expr}, {sort_key})" for expr in lead_exprs])
            + " AS opening"
        )
        offset_exprs.append(
            f"coalesce(lead(opening) OVER ({window_spec}), first(opening) {full_window}) AS _after"
        )
    grouped = ranged_df.filter("_is_cut").groupBy(
        F.expr(f"{group_key} AS _group"), F.expr("_range AS _part")
    )
    return grouped.agg(*map(F.expr, agg_exprs)).selectExpr(
        "_group", "_part", *offset_exprs
    )


def with_ordered_stats(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    lead_columns: Sequence[str] = (),
) -> DataFrame:
    """Add window statistics within each ``by`` group, sorted ascending by the ``order_by`` expressions.

    Adds ``position`` (zero-based) and ``group_rows``; for each column in ``sums``, ``<name>_running``
    (including the current row) and ``<name>_total``; and for each column in ``lead_columns``, ``next_<name>``
    from the next row, with the last row wrapping around to the first. ``order_by`` must be non-null and
    unique within a group. The input is scanned several times, so materialize it first if it is expensive.
    """
    group_key = _struct_expr([quote(name) for name in by])
    sort_key = order_by[0] if len(order_by) == 1 else _struct_expr(order_by)
    lead_exprs = [quote(name) for name in lead_columns]
    ranged_df = _assign_ranges(df, group_key, sort_key)
    offsets_df = _compute_range_offsets(
        ranged_df, group_key, sort_key, ["1L", *map(quote, sums)], lead_exprs
    )

    window_spec = f"PARTITION BY {', '.join([*map(quote, by), '_range'])} ORDER BY {', '.join(order_by)}"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    new_columns = {
        "position": f"nvl(_before0, 0) + row_number() {running_window} - 1",
        "group_rows": f"coalesce(_total0, count(*) {full_window})",
    }
    for i, name in enumerate(sums, start=1):
        new_columns[f"{name}_running"] = (
            f"nvl(_before{i}, 0) + coalesce(sum({quote(name)}) {running_window}, 0)"
        )
        new_columns[f"{name}_total"] = (
            f"coalesce(_total{i}, sum({quote(name)}) {full_window})"
        )
    next_row = f"coalesce(lead({_struct_expr(lead_exprs)}) OVER ({window_spec}), _after, first({_struct_expr(lead_exprs)}) {full_window})"
    new_columns.update(
        {f"next_{name}": f"{next_row}.c{i}" for i, name in enumerate(lead_columns)}
    )
    joined_df = ranged_df.join(
        F.broadcast(offsets_df),
        F.expr(f"{group_key} = _group AND _range = _part"),
        "left",
    )
    return joined_df.selectExpr(
        *map(quote, df.columns),
        *(f"{expr} AS {quote(name)}" for name, expr in new_columns.items()),
    )


def cumulative_sum(
    df: DataFrame, column: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_running``, the sum from a group's first row through the current row."""
    return with_ordered_stats(df, order_by, by, sums=[column]).drop(
        "position", "group_rows", f"{column}_total"
    )


def rolling_means(
    ranked_df: DataFrame, column: str, by: Sequence[str], window_sizes: Sequence[int]
) -> DataFrame:
    """Add ``mean_<size>``, the trailing mean over up to ``size`` rows including the current row.

    ``ranked_df`` is the output of :func:`with_ordered_stats`. Large groups are split into overlapping
    segments, each of which includes the last rows of the previous segment.
    """
    segment_size = max(_ROWS_PER_SEGMENT, *window_sizes)
    segments_expr = f"sequence(position div {segment_size}, (position + {max(window_sizes) - 1}) div {segment_size})"
    window_spec = (
        f"PARTITION BY {', '.join([*map(quote, by), '_stretch'])} ORDER BY position"
    )
    mean_exprs = (
        f"avg({quote(column)}) OVER ({window_spec} ROWS {size - 1} PRECEDING) AS mean_{size}"
        for size in window_sizes
    )
    return (
        ranked_df.selectExpr("*", f"explode({segments_expr}) AS _stretch")
        .selectExpr("*", *mean_exprs)
        .filter(f"_stretch = position div {segment_size}")
        .drop("_stretch")
    )


def tail_summary(
    df: DataFrame, column: str, order_by: str, by: Sequence[str], tail_size: int = 100
) -> DataFrame:
    """Return each group's ``row_count``, maximum (``best``) and ``tail_mean`` over its last ``tail_size`` rows.

    Spark also applies the rank limit before the shuffle, so large groups are pruned map-side.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quote, by))} ORDER BY {quote(order_by)} DESC)"
    tail_df = df.selectExpr("*", f"{rank_expr} AS _rank").filter(
        f"_rank <= {tail_size}"
    )
    summary_df = df.groupBy(*by).agg(
        F.count("*").alias("row_count"), F.max(column).alias("best")
    )
    return summary_df.join(
        tail_df.groupBy(*by).agg(F.avg(column).alias("tail_mean")), list(by)
    )
