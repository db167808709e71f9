"""Adapter for using Spark MLlib estimators in model comparisons, cross-validation and evaluation curves."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from loadlens.models.examples import Examples
from loadlens.operators.joins import union_by_name


def _select_fit_rows(examples: Examples, fit_no: int) -> DataFrame:
    fit_df = examples.rows.selectExpr(
        "row_id", "features", "label", f"uses[{fit_no}] AS use"
    )
    return fit_df.withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class MllibModels:
    """Fitted MLlib models, indexed by fit and setting."""

    models: Sequence[Sequence[Transformer]]

    def predict(self, examples: Examples, probabilities: bool = False) -> DataFrame:
        """See :class:`loadlens.models.examples.Predictor`."""

        def predict_one(fit_no: int, setting_no: int, model: Transformer) -> DataFrame:
            row_filter = "use != 0" if examples.predict_training[fit_no] else "use < 0"
            scored_df = model.transform(
                _select_fit_rows(examples, fit_no).filter(row_filter)
            )
            columns = [
                "row_id",
                f"{fit_no} AS fit_no",
                f"{setting_no} AS setting_no",
                "use",
            ]
            columns += ["label AS actual", "prediction AS predicted"]
            if probabilities:
                return scored_df.withColumn(
                    "shares", vector_to_array("probability")
                ).selectExpr(*columns, "shares AS probabilities")
            return scored_df.selectExpr(*columns)

        return union_by_name(
            predict_one(fit_no, setting_no, model)
            for fit_no, fit_models in enumerate(self.models)
            for setting_no, model in enumerate(fit_models)
        )


def fit_mllib(
    examples: Examples, estimator: Estimator, settings: Sequence[dict] = ({},)
) -> MllibModels:
    """Train one model per fit and parameter map. The estimator must use the default column names."""

    def get_training_rows(fit_no: int) -> DataFrame:
        return _select_fit_rows(examples, fit_no).selectExpr(
            "features", "label", "explode(array_repeat(0, int(use)))"
        )

    return MllibModels(
        [
            estimator.fit(get_training_rows(fit_no), list(settings))
            for fit_no in range(examples.fits)
        ]
    )
