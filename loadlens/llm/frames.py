"""DataFrame helpers that the corpus operators share. They use built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.sql import quote


def named(name: str) -> Column:
    """The column of that name, whatever characters the name holds."""
    return F.col(quote(name))


def text_or_empty(name: str) -> Column:
    """A text column in which null reads as the empty text."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def pack(df: DataFrame, *left_out: str, **working: Column) -> DataFrame:
    """Put the caller's columns into a struct ``row``, so that no name of theirs can clash with a working column."""
    row = F.struct(*map(named, df.drop(*left_out).columns))
    return df.select(
        row.alias("row"), *(column.alias(name) for name, column in working.items())
    )


def unpack(packed: DataFrame, *added: str) -> DataFrame:
    """Undo :func:`pack` and append the ``added`` working columns, which replace any of the same name."""
    replaced = {name.lower() for name in added}
    kept = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in kept), *map(named, added)
    )


def with_start_offset(
    df: DataFrame, size: Column, group_rows: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``start``: the total ``size`` of the rows of the ``by`` group that come earlier in order of ``key``.

    ``key`` is a 64-bit hash, so its leading bits cut a group into even lanes without any sampling. There are
    about as many lanes as a lane has rows, and no window holds much more than the root of ``group_rows``.
    """
    laned = df.withColumn(
        "lane_bits", F.greatest(F.floor(F.log2(group_rows) / 2), F.lit(1)).cast("int")
    )
    laned = laned.withColumn("lane", F.expr("shiftright(key, 64 - lane_bits)"))
    earlier_lanes = (
        Window.partitionBy(*by)
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_rows = (
        Window.partitionBy(*by, "lane")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lanes = laned.groupBy(*by, "lane").agg(F.sum(size).alias("lane_size"))
    lanes = lanes.select(
        *by, "lane", F.sum("lane_size").over(earlier_lanes).alias("lane_start")
    )
    start = F.zeroifnull("lane_start") + F.zeroifnull(F.sum(size).over(earlier_rows))
    return laned.join(lanes, [*by, "lane"]).select(*df.columns, start.alias("start"))
