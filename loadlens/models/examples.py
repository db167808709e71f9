"""Training data and the common interface for all models.

One set of examples describes multiple fits, such as cross-validation folds or bootstrap resamples.
A learner is any function from :class:`Examples` to a :class:`Predictor`, which holds one fitted model
per fit and hyperparameter setting.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numeric import vector
from loadlens.functions.sql import array, case, literal, quote
from loadlens.operators.batches import (
    Batches,
    map_partitions,
    to_lists,
    to_matrix,
    with_computed,
)
from loadlens.operators.blocks import Block, Blocks, Merge, Summarise, reduce_rows
from loadlens.operators.joins import union_by_name
from loadlens.operators.selection import KEY
from loadlens.runtime import collect_bounded, create_empty_df, materialize, parallelism

MAX_CLASSES = 256
VALIDATION, TEST = -1, -2
PREDICTION_SCHEMA = "row_id bigint, fit_no int, setting_no int, use tinyint, actual double, predicted double"
_ROWS_PER_TASK = 8_192
_IS_TRAINING_ROW = "array_max(uses) > 0"


class Fit(NamedTuple):
    """SQL predicates that define one fit's splits, and whether to also predict its training rows."""

    train: str = "true"
    validation: str = "false"
    test: str = "false"
    predict_training: bool = True

    def use(self) -> str:
        """Return a SQL expression for a row's split code: 1 (train), ``VALIDATION``, ``TEST`` or 0 (unused)."""
        return case(
            [(self.train, 1), (self.validation, VALIDATION), (self.test, TEST)], 0
        )


@dataclass
class Examples:
    """Labelled ``rows`` shared by one or more fits. ``training_rows`` counts the rows used to train any fit.

    The ``uses`` column has one entry per fit: a positive training weight, ``VALIDATION``, ``TEST`` or 0
    if the row is unused. For classification, ``label`` is an index into ``classes``, or -1 for a label
    not seen in training.
    """

    rows: DataFrame
    training_rows: int
    width: int
    classes: Sequence | None
    predict_training: Sequence[bool]

    def __post_init__(self) -> None:
        self._blocks: Blocks | None = None
        self._packing = threading.Lock()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        fits: Sequence[Fit] = (Fit(),),
        classify: bool = False,
    ) -> "Examples":
        """Build examples from a DataFrame. Features must be finite and labels must not be missing."""
        uses_expr = array(fit.use() for fit in fits)
        return cls.with_uses(
            df,
            features,
            label,
            uses_expr,
            [fit.predict_training for fit in fits],
            classify,
        )

    @classmethod
    def with_uses(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        uses_expr: str,
        predict_training: Sequence[bool],
        classify: bool = False,
    ) -> "Examples":
        """Build examples with the ``uses`` column defined by a SQL array expression."""
        examples_df = df.selectExpr(
            f"bigint({KEY}) AS row_id",
            f"{vector(features)} AS features",
            f"{quote(label)} AS label",
            f"cast({uses_expr} AS array<tinyint>) AS uses",
        )
        # Materialize folds and resamples, which are expensive to recompute. A single split is only a filter.
        if len(predict_training) > 1:
            examples_df = materialize(examples_df)
        if classify:
            counts = dict(
                collect_bounded(
                    examples_df.filter(_IS_TRAINING_ROW).groupBy("label").count(),
                    MAX_CLASSES,
                    "classes",
                )
            )
            classes, training_rows = sorted(counts), sum(counts.values())
            label_expr = case(
                ((f"label = {literal(value)}", i) for i, value in enumerate(classes)),
                -1,
            )
        else:
            classes, training_rows, label_expr = (
                None,
                examples_df.filter(_IS_TRAINING_ROW).count(),
                "label",
            )
        encoded_df = examples_df.withColumn("label", F.expr(f"double({label_expr})"))
        return cls(encoded_df, training_rows, len(features), classes, predict_training)

    def for_fits(self, start: int, count: int) -> "Examples":
        """Return the examples for ``count`` consecutive fits, beginning at index ``start``."""
        sliced_df = self.rows.withColumn("uses", F.slice("uses", start + 1, count))
        predict_training = self.predict_training[start : start + count]
        return Examples(
            sliced_df,
            sliced_df.filter(_IS_TRAINING_ROW).count(),
            self.width,
            self.classes,
            predict_training,
        )

    @property
    def blocks(self) -> Blocks:
        """The training rows for multi-pass learners, packed into blocks on first access."""
        with self._packing:
            self._blocks = self._blocks or Blocks.pack(
                self.rows.filter(_IS_TRAINING_ROW), self.training_rows
            )
        return self._blocks

    def reduce_once(self, summarise: Summarise, merge: Merge) -> Any:
        """Aggregate the training rows directly, without packing them first. Intended for single-pass learners."""
        return reduce_rows(
            self.spread_rows().filter(_IS_TRAINING_ROW), summarise, merge
        )

    @property
    def fits(self) -> int:
        """The number of fits."""
        return len(self.predict_training)

    @property
    def class_count(self) -> int:
        """The number of classes, or 0 for regression."""
        return len(self.classes or ())

    @cached_property
    def class_weights(self) -> np.ndarray:
        """Total training weight per fit and class. Regression is treated as a single class."""
        num_fits = self.fits
        num_classes = self.class_count

        def sum_weights(block: Block) -> np.ndarray:
            labels = block.y.astype(int) if num_classes else np.zeros(len(block.y), int)
            return np.array(
                [
                    np.bincount(labels[rows], w, num_classes or 1)
                    for rows, w in map(block.training, range(num_fits))
                ]
            )

        return self.blocks.reduce(sum_weights)

    def class_name(self, index_expr: str) -> str:
        """Return a SQL expression that maps a class index to its label as a string, or to null for -1."""
        return f"get(cast({array(map(literal, self.classes))} AS array<string>), int({index_expr}))"

    def no_predictions(self) -> DataFrame:
        """Return an empty predictions DataFrame, for use when there are no training rows."""
        return create_empty_df(
            self.rows.sparkSession, f"{PREDICTION_SCHEMA}, probabilities array<double>"
        )

    def spread_rows(self) -> DataFrame:
        """Return the rows, repartitioned if the workload is large enough to benefit from more parallelism."""
        num_partitions = min(
            parallelism(self.rows), self.training_rows * self.fits // _ROWS_PER_TASK
        )
        return (
            self.rows.repartition(num_partitions, "row_id")
            if self.rows.rdd.getNumPartitions() < num_partitions
            else self.rows
        )


class Predictor(Protocol):
    """Interface for generating predictions on the examples a model was fitted on."""

    def predict(self, examples: Examples, probabilities: bool = False) -> DataFrame:
        """Return ``PREDICTION_SCHEMA`` rows for each fit and setting, optionally with class ``probabilities``."""


Learner = Callable[[Examples], Predictor]


@dataclass(frozen=True)
class BatchedPredictor:
    """Trains and predicts in batches of fits, for models too large to hold in memory all at once."""

    learner: Learner
    fits_per_turn: int

    def predict(self, examples: Examples, probabilities: bool = False) -> DataFrame:
        """See :class:`Predictor`."""

        def fit_predict_batch(start: int) -> DataFrame:
            batch = examples.for_fits(start, self.fits_per_turn)
            predictions_df = self.learner(batch).predict(batch, probabilities)
            return materialize(
                predictions_df.withColumn("fit_no", F.expr(f"fit_no + {start}"))
            )

        return union_by_name(
            map(fit_predict_batch, range(0, examples.fits, self.fits_per_turn))
        )


class Model(ABC):
    """A predictor whose fitted state is small enough to send to every task."""

    def prepare(self, x: np.ndarray) -> np.ndarray:
        """Apply the row-wise feature preprocessing shared by all fits."""
        return x

    @abstractmethod
    def outputs(self, prepared: np.ndarray, fit_no: int) -> np.ndarray:
        """Return the class probabilities or the single predicted value, indexed by setting and row."""

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str, fit_no: int = 0
    ) -> DataFrame:
        """Add the model outputs to any DataFrame as ``output_col``, with one array per setting."""

        def score_batch(x: np.ndarray) -> np.ndarray:
            return self.outputs(self.prepare(x), fit_no).swapaxes(0, 1)

        return with_computed(
            df, output_col, score_batch, vector(features), "array<array<double>>"
        )

    def predict(self, examples: Examples, probabilities: bool = False) -> DataFrame:
        """See :class:`Predictor`."""
        predict_training = examples.predict_training
        classify = bool(examples.classes)

        def predict_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            prepared = self.prepare(to_matrix(batch["features"]))
            for fit_no, use in enumerate(to_matrix(batch["uses"]).T):
                indices = np.flatnonzero(
                    use != 0 if predict_training[fit_no] else use < 0
                )
                for setting_no, output in enumerate(
                    self.outputs(prepared[indices], fit_no) if len(indices) else ()
                ):
                    columns = {
                        "row_id": batch["row_id"].to_numpy()[indices],
                        "fit_no": np.full(len(indices), fit_no, np.int32),
                        "setting_no": np.full(len(indices), setting_no, np.int32),
                        "use": use[indices],
                        "actual": batch["label"].to_numpy()[indices],
                        "predicted": (
                            output.argmax(axis=1).astype(float)
                            if classify
                            else output[:, 0]
                        ),
                    }
                    yield pa.record_batch(
                        columns
                        | ({"probabilities": to_lists(output)} if probabilities else {})
                    )

        def predict_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                predictions for batch in batches for predictions in predict_batch(batch)
            )

        schema = PREDICTION_SCHEMA + (
            ", probabilities array<double>" if probabilities else ""
        )
        return map_partitions(examples.spread_rows(), predict_partition, schema)
