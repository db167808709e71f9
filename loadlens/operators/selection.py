"""Column selection by type or role, and row filtering by completeness."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from loadlens.functions.numeric import all_finite
from loadlens.functions.sql import quote

KEY = "row_id"


def numeric_columns(df: DataFrame, without: Iterable[str] = (KEY,)) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in without
    ]


def text_columns(df: DataFrame, without: Iterable[str] = (KEY,)) -> list[str]:
    """Return the string column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in without
    ]


def drop_incomplete(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (KEY,)
) -> DataFrame:
    """Select ``keep`` and ``columns``, dropping rows with a null or non-finite value in any of ``columns``."""
    numeric_names = numeric_columns(df, without=())
    predicates = [all_finite(name for name in columns if name in numeric_names)]
    predicates += [
        f"{quote(name)} IS NOT NULL" for name in columns if name not in numeric_names
    ]
    return df.filter(" AND ".join(predicates)).selectExpr(
        *map(quote, [*keep, *columns])
    )


def head(df: DataFrame, num_rows: int, order_by: str = KEY) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``, for previews."""
    return df.orderBy(order_by).limit(num_rows)
