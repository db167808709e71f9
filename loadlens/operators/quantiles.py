"""Exact, linearly interpolated quantiles in bounded memory.

Spark's ``percentile`` holds every distinct value of a group in one buffer. To avoid that, column quantiles
use histograms refined iteratively around the target ranks, and grouped quantiles use cumulative counts.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numeric import is_finite, vector
from loadlens.functions.sql import case, number
from loadlens.operators.ordering import with_ordered_stats

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_BUCKETS_PER_DOUBLING = 64
_SPLITS_PER_BUCKET = 4096


class _Bucket(NamedTuple):
    """Histogram bucket of a column's values in ``[low, high]``; ``start`` is the rank of the lowest value."""

    column_no: int
    low: float
    high: float
    start: int
    rows: int

    def test(self) -> str:
        return f"column_no = {self.column_no} AND value >= {number(self.low)} AND value <= {number(self.high)}"

    def piece(self) -> str:
        if self.rows <= _SPLITS_PER_BUCKET:
            return "value"
        return f"floor((value - {number(self.low)}) / {number(self.high - self.low)} * {_SPLITS_PER_BUCKET})"


def _find_bucket_for_rank(
    rank: int, column_idx: int, start_rank: int, histogram: pd.DataFrame
) -> _Bucket:
    end_ranks = start_rank + histogram["rows"].to_numpy().cumsum()
    idx = end_ranks.searchsorted(rank, side="right")
    num_rows = int(histogram["rows"].iat[idx])
    return _Bucket(
        column_idx,
        float(histogram["low"].iat[idx]),
        float(histogram["high"].iat[idx]),
        int(end_ranks[idx]) - num_rows,
        num_rows,
    )


class ColumnRankIndex:
    """Looks up the finite values of columns by rank without sorting them.

    The first scan builds a log-scale histogram. Each later scan splits only the buckets containing a target
    rank, 4096 ways, so millions of rows take two scans and a trillion take about four.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._columns = list(columns)
        values_df = df.selectExpr(
            f"posexplode(cast({vector(columns)} AS array<double>)) AS (column_no, value)"
        )
        self._values = values_df.where(is_finite("value"))
        log_bucket_expr = f"if(value = 0, 0, signum(value) * floor((log2(abs(value)) + 1100) * {_BUCKETS_PER_DOUBLING}))"
        self._grids = self._count_pieces("column_no", log_bucket_expr)
        self.counts = dict.fromkeys(columns, 0)
        self.counts.update(
            {
                columns[i]: int(histogram["rows"].sum())
                for i, histogram in self._grids.items()
            }
        )

    def _count_pieces(
        self, parent_expr: str, bucket_expr: str
    ) -> dict[int, pd.DataFrame]:
        histograms_df = (
            self._values.selectExpr("value", f"{parent_expr} AS span")
            .where("span IS NOT NULL")
            .groupBy("span", F.expr(f"{bucket_expr} AS piece"))
            .agg(
                *map(
                    F.expr,
                    ("count(*) AS rows", "min(value) AS low", "max(value) AS high"),
                )
            )
        )
        return dict(
            iter(histograms_df.toArrow().to_pandas().sort_values("low").groupby("span"))
        )

    def values_at(
        self, ranks: Mapping[str, Iterable[int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value at each requested zero-based rank of each column."""
        buckets = {}
        for name, target_ranks in ranks.items():
            column_idx = self._columns.index(name)
            buckets.update(
                {
                    (name, rank): _find_bucket_for_rank(
                        rank, column_idx, 0, self._grids[column_idx]
                    )
                    for rank in target_ranks
                }
            )
        while unresolved := sorted(
            {bucket for bucket in buckets.values() if bucket.low < bucket.high}
        ):
            histograms = self._count_pieces(
                case((bucket.test(), i) for i, bucket in enumerate(unresolved)),
                case(
                    (f"span = {i}", bucket.piece())
                    for i, bucket in enumerate(unresolved)
                ),
            )
            for (name, rank), bucket in buckets.items():
                if bucket.low < bucket.high:
                    buckets[name, rank] = _find_bucket_for_rank(
                        rank,
                        bucket.column_no,
                        bucket.start,
                        histograms[unresolved.index(bucket)],
                    )
        return {key: bucket.low for key, bucket in buckets.items()}


def bounding_ranks(num_rows: int, share: float) -> tuple[int, int]:
    """Return the lower and upper ranks that bound a quantile."""
    return math.floor(share * (num_rows - 1)), math.ceil(share * (num_rows - 1))


def interpolate(num_rows: int, share: float, lower: float, upper: float) -> float:
    """Linearly interpolate a quantile from the values at its :func:`bounding_ranks`."""
    return lower + (upper - lower) * (share * (num_rows - 1) % 1)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute quantiles of each column's finite values. Columns with no finite values are omitted."""
    index = ColumnRankIndex(df, columns)
    counts = {name: num_rows for name, num_rows in index.counts.items() if num_rows}
    target_ranks = {
        name: [
            rank for share in probabilities for rank in bounding_ranks(num_rows, share)
        ]
        for name, num_rows in counts.items()
    }
    values = index.values_at(target_ranks)

    def compute_quantile(name: str, share: float) -> float:
        lower, upper = bounding_ranks(counts[name], share)
        return interpolate(
            counts[name], share, values[name, lower], values[name, upper]
        )

    return {
        name: [compute_quantile(name, share) for share in probabilities]
        for name in counts
    }


def array_quartile_exprs(sorted_array: str) -> list[str]:
    """Build SQL expressions for ``q1``, ``median`` and ``q3`` of a non-empty sorted array."""

    def quantile_expr(share: float) -> str:
        rank = f"({number(share)} * (size({sorted_array}) - 1))"
        lower, upper = (
            f"{sorted_array}[int({round_fn}({rank}))]" for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({rank} % 1)"

    return [f"{quantile_expr(share)} AS {name}" for name, share in QUARTILES.items()]


def grouped_quartiles(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``q1``, ``median`` and ``q3`` per group.

    ``counts_df`` has one row per group and distinct ``value``, with its frequency in ``copies``.
    """

    def value_at(rank: str) -> str:
        return f"min(if(copies_running > {rank}, value, NULL))"

    def quantile_expr(share: float) -> str:
        rank = f"{number(share)} * (copies_total - 1)"
        lower = value_at(f"floor({rank})")
        upper = value_at(f"ceil({rank})")
        return f"{lower} + ({upper} - {lower}) * (max({rank}) % 1)"

    return (
        with_ordered_stats(counts_df, ["value"], by, sums=["copies"])
        .groupBy(*by)
        .agg(
            F.expr("sum(copies) AS row_count"),
            *(
                F.expr(f"{quantile_expr(share)} AS {name}")
                for name, share in QUARTILES.items()
            ),
        )
    )
