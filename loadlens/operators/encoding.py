"""Label encoding and one-hot encoding of categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.sql import array, quote, text
from loadlens.operators import joins
from loadlens.operators.ordering import with_ordered_stats
from loadlens.operators.profiling import value_counts
from loadlens.operators.selection import KEY
from loadlens.runtime import collect_bounded, materialize

MAX_INDICATORS = 20_000


def _as_category(name: str) -> str:
    """Build a SQL expression that casts a column to string, replacing nulls with ``nan``."""
    return f"coalesce(string({quote(name)}), 'nan')"


def build_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table from ``column_name`` and ``category`` to a zero-based ``code`` in sorted order."""
    categories = df.selectExpr(
        *(f"{_as_category(name)} AS {quote(name)}" for name in columns)
    )
    counts = materialize(value_counts(categories, columns))
    return materialize(
        with_ordered_stats(counts, ["category"], ["column_name"]).selectExpr(
            *counts.columns, "position AS code"
        )
    )


def label_encode(
    df: DataFrame, columns: Sequence[str], dictionary: DataFrame, key: str = KEY
) -> DataFrame:
    """Add ``<name>_encoded`` for each column, using a dictionary built from ``df``.

    Each column's lookup table uses a broadcast join if its estimated size is small, and a salted join otherwise.
    Multiple large lookups use a narrow projection joined back on the unique ``key``, so full rows shuffle only once.
    """
    sizes = (
        dictionary.groupBy("column_name")
        .agg(F.expr("sum(octet_length(category) + 32)"))
        .collect()
    )
    large_cols = sorted(
        name for name, size in sizes if size > joins.BROADCAST_BYTES and name in columns
    )

    def encode_column(input_df: DataFrame, name: str) -> DataFrame:
        lookup = dictionary.filter(f"column_name = {text(name)}").selectExpr(
            "category AS _category",
            "row_count AS _rows",
            f"code AS {quote(f'{name}_encoded')}",
        )
        keyed = input_df.selectExpr("*", f"{_as_category(name)} AS _category")
        if name in large_cols:
            joined = joins.salted_join(
                keyed, lookup, ["_category"], size="_rows", spread_by=quote(key)
            )
        else:
            joined = keyed.join(F.broadcast(lookup), "_category")
        return joined.drop("_category", "_rows")

    deferred = large_cols if len(large_cols) > 1 else []
    encoded = reduce(
        encode_column, (name for name in columns if name not in deferred), df
    )
    if deferred:
        encoded = encoded.join(
            reduce(
                encode_column, deferred, df.select(*map(quote, [key, *deferred]))
            ).drop(*deferred),
            key,
        )
    return encoded.select(
        *map(quote, [*df.columns, *(f"{name}_encoded" for name in columns)])
    )


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder with one indicator per column and category, in sorted order. Unseen values are all zeros."""

    categories: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Collect each column's distinct categories."""
        counts = collect_bounded(
            value_counts(df, columns),
            MAX_INDICATORS,
            "categories to make indicators of",
        )
        return cls(
            {
                name: sorted(row.category for row in counts if row.column_name == name)
                for name in columns
            }
        )

    def _indicators(self) -> list[str]:
        return [
            f"int({quote(name)} <=> {text(value)})"
            for name, values in self.categories.items()
            for value in values
        ]

    def names(self) -> list[str]:
        """Return ``<column>_<category>`` names, suffixed to be case-insensitively unique as Spark requires."""
        names: dict[str, str] = {}
        for column, values in self.categories.items():
            for value in values:
                name = f"{column}_{value}"
                while name.lower() in names:
                    name += "_"
                names[name.lower()] = name
        return list(names.values())

    def as_array(self) -> str:
        """Build a SQL expression for all indicators as a single array."""
        indicator_arrays = (
            f"transform({array(map(text, values))}, category -> int(category <=> {quote(name)}))"
            for name, values in self.categories.items()
        )
        return f"flatten(cast({array(indicator_arrays)} AS array<array<int>>))"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with one indicator column per category."""
        other_cols = [name for name in df.columns if name not in self.categories]
        return df.selectExpr(*map(quote, other_cols), *self._indicators()).toDF(
            *other_cols, *self.names()
        )
