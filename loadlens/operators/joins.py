"""Skew-tolerant joins of rows to per-group statistics."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 32 << 20
HOT_GROUP_ROWS = 1_000_000


def _collect_if_small(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` into a broadcast-hinted local DataFrame, or return None if it exceeds the row or byte limit."""
    table = df.limit(BROADCAST_ROWS + 1).toArrow()
    if table.num_rows > BROADCAST_ROWS or table.nbytes > BROADCAST_BYTES:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate a small DataFrame once and mark it for broadcast; return a large one unchanged for a shuffle join."""
    small_df = _collect_if_small(df)
    return df if small_df is None else small_df


def salted_join(
    rows: DataFrame,
    stats: DataFrame,
    on: Sequence[str],
    size: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a shuffle join, salting each hot key across a number of buckets proportional to its row count."""
    num_salts = f"int(ceil({size} / {HOT_GROUP_ROWS}))"
    hot_keys = stats.filter(f"{size} > {HOT_GROUP_ROWS}").selectExpr(
        *on, f"{num_salts} AS _salts"
    )
    hot_keys = broadcast_if_small(hot_keys.distinct())
    left = rows.join(hot_keys, list(on), "left").selectExpr(
        "*", f"pmod(hash({spread_by}), nvl(_salts, 1)) AS _salt"
    )
    right = stats.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS _salt")
    return left.join(right, [*on, "_salt"], how).drop("_salt", "_salts")


def join_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    on: Sequence[str],
    size: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to one ``stats`` row per group: broadcast if ``stats`` is small, else salted.

    ``size`` names the ``stats`` column with each group's row count, and ``spread_by`` is a salting expression that
    varies within a group. A large ``stats`` is evaluated more than once, so materialize it if it is expensive.
    """
    small_df = _collect_if_small(stats)
    return (
        salted_join(rows, stats, on, size, spread_by, how)
        if small_df is None
        else rows.join(small_df, list(on), how)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
