"""Labelled datasets and point sets shared by the modelling jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadlens.columns import (
    CLASSIFICATION_FEATURES,
    REGRESSION_FEATURES,
    REGRESSION_TARGET,
    SHOPPER_FEATURES,
    STATE_MEASURES,
)
from loadlens.functions.numeric import vector
from loadlens.functions.sql import quote
from loadlens.models.examples import Examples, Fit
from loadlens.operators.blocks import Blocks
from loadlens.operators.scaling import Scaler, fit_standard_scaler
from loadlens.operators.selection import KEY, drop_incomplete, text_columns
from loadlens.operators.splitting import standardise_with_train_stats
from loadlens.sources.tables import read_table, require_columns

# Split by row id so that each row stays in the same split as the table grows.
ALL_ROWS = Fit()
TRAIN_TEST_SPLIT = Fit(train="pmod(row_id, 5) != 0", test="pmod(row_id, 5) = 0")
TRAIN_VALIDATION_TEST_SPLIT = Fit(
    train="pmod(row_id, 20) > 5",
    validation="pmod(row_id, 20) BETWEEN 3 AND 5",
    test="pmod(row_id, 20) < 3",
)


@dataclass(frozen=True)
class LabelledSet:
    """Complete rows with features standardised using statistics from the training split."""

    rows: DataFrame
    scaler: Scaler
    label: str
    split: Fit

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        split: Fit,
        extra_columns: Sequence[str] = (),
    ) -> "LabelledSet":
        """Build a dataset from the rows that have a label and finite features."""
        complete_df = drop_incomplete(
            require_columns(df, [*features, label]),
            [*features, label],
            [KEY, *extra_columns],
        )
        return cls(
            *standardise_with_train_stats(complete_df, features, split.train),
            label,
            split,
        )

    @property
    def features(self) -> list[str]:
        """The feature names."""
        return list(self.scaler.figures)

    @property
    def can_train(self) -> bool:
        """Whether there are any training rows."""
        return self.scaler.is_fitted

    @cached_property
    def examples(self) -> Examples:
        """The rows as examples for a single model fit. A string label implies classification."""
        return Examples.of(
            self.rows,
            self.features,
            self.label,
            [self.split],
            self.label in text_columns(self.rows),
        )

    def identity(self) -> list[str]:
        """Return SQL expressions for the leading columns of a predictions table: key, ``is_test`` and ``actual``."""
        return [KEY, f"{self.split.test} AS is_test", f"{quote(self.label)} AS actual"]


def load_regression_set(
    spark: SparkSession, data_dir: str, table: str, split: Fit = TRAIN_TEST_SPLIT
) -> LabelledSet:
    """Load the dataset for predicting execution time from the other five state measures."""
    return LabelledSet.of(
        read_table(spark, data_dir, table),
        REGRESSION_FEATURES,
        REGRESSION_TARGET,
        split,
    )


def load_status_set(
    spark: SparkSession, data_dir: str, split: Fit = TRAIN_TEST_SPLIT
) -> LabelledSet:
    """Load the VM telemetry dataset for predicting task status from load metrics."""
    return LabelledSet.of(
        read_table(spark, data_dir, "vm_telemetry"),
        CLASSIFICATION_FEATURES,
        "task_status",
        split,
    )


def load_workload_class_set(
    spark: SparkSession, data_dir: str, split: Fit = TRAIN_TEST_SPLIT
) -> LabelledSet:
    """Load the dataset for predicting a sample's workload class from load metrics."""
    samples_df = read_table(spark, data_dir, "workload_samples")
    return LabelledSet.of(samples_df, CLASSIFICATION_FEATURES, "workload_class", split)


@dataclass(frozen=True)
class PointSet:
    """Complete rows with ``row_id``, scaled ``features`` and unscaled ``raw`` columns."""

    points: DataFrame
    scaler: Scaler

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        key: str = KEY,
        fit_scaler: Callable = fit_standard_scaler,
    ) -> "PointSet":
        """Build a point set from the rows where all ``columns`` are finite."""
        complete_df = drop_incomplete(require_columns(df, columns), columns, [key])
        scaler = fit_scaler(complete_df, columns)
        scaled_df = scaler.transform(
            complete_df.selectExpr("*", f"{vector(columns)} AS raw")
        )
        return cls(
            scaled_df.selectExpr(
                f"{quote(key)} AS row_id", f"{vector(columns)} AS features", "raw"
            ),
            scaler,
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.scaler.figures)

    @property
    def is_empty(self) -> bool:
        """Whether there are no points."""
        return not self.scaler.is_fitted

    @cached_property
    def blocks(self) -> Blocks:
        """The points, packed into blocks for iterative algorithms."""
        return Blocks.pack(self.points.drop("raw"))


def load_shopper_points(spark: SparkSession, data_dir: str) -> PointSet:
    """Load shopper profiles as points with five standardised features."""
    return PointSet.of(
        read_table(spark, data_dir, "shopper_profiles"),
        SHOPPER_FEATURES,
        key="shopper_id",
    )


def load_workload_points(
    spark: SparkSession, data_dir: str, fit_scaler: Callable = fit_standard_scaler
) -> PointSet:
    """Load workload samples as points with the six scaled state measures as features."""
    return PointSet.of(
        read_table(spark, data_dir, "workload_samples"),
        STATE_MEASURES,
        fit_scaler=fit_scaler,
    )
