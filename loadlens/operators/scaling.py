"""Standard and min-max scaling of numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.numeric import finite_or_null
from loadlens.functions.sql import number, quote
from loadlens.runtime import create_local_df


@dataclass(frozen=True)
class Scaler:
    """Maps each column to ``(value - offset) / divisor``.

    A divisor of 0 maps every value to 0. A column that had no values to fit on becomes null.
    """

    figures: Mapping[str, tuple[float | None, float | None]]

    @property
    def is_fitted(self) -> bool:
        """Whether every column had values to fit on."""
        return all(offset is not None for offset, _ in self.figures.values())

    def only(self, columns: Sequence[str]) -> "Scaler":
        """Return a scaler restricted to the given columns."""
        return Scaler({name: self.figures[name] for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""

        def scale_expr(column: str, offset: float | None, divisor: float | None) -> str:
            if divisor == 0:
                return f"if({column} IS NULL, NULL, 0D)"
            return f"({column} - {number(offset)}) / {number(divisor)}"

        return df.withColumns(
            {
                name: F.expr(scale_expr(quote(name), *params))
                for name, params in self.figures.items()
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per feature."""
        rows = ((name, *params) for name, params in self.figures.items())
        return create_local_df(
            spark, rows, "feature string, offset double, divisor double"
        )

    @classmethod
    def from_table(cls, params_df: DataFrame) -> "Scaler":
        """Restore a scaler from the output of :meth:`table`."""
        return cls(
            {row.feature: (row.offset, row.divisor) for row in params_df.collect()}
        )


def _fit(df: DataFrame, columns: Sequence[str], agg_template: str) -> Scaler:
    params_row = df.selectExpr(
        *(agg_template.format(x=finite_or_null(quote(name))) for name in columns)
    ).first()
    return Scaler({name: tuple(params) for name, params in zip(columns, params_row)})


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler using the mean and population standard deviation. A constant column is only centred."""
    return _fit(
        df,
        columns,
        "if(min({x}) = max({x}), array(min({x}), 1D), array(avg({x}), stddev_pop({x})))",
    )


def fit_min_max_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column's minimum to 0 and maximum to 1. A constant column becomes 0."""
    return _fit(df, columns, "array(min({x}), max({x}) - min({x}))")
