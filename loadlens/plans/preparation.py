"""Preprocessing jobs that turn raw telemetry into cleaned tables, features and training splits."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.columns import (
    MEASURES,
    REGRESSION_FEATURES,
    REGRESSION_TARGET,
    UNKNOWN_MACHINE,
)
from loadlens.functions.draws import SEED
from loadlens.functions.sql import array, number, quote, text
from loadlens.operators import features, splitting
from loadlens.operators.cleaning import clean, dedupe, fit_cleaner
from loadlens.operators.encoding import OneHot, build_dictionary, label_encode
from loadlens.operators.joins import join_group_stats
from loadlens.operators.scaling import fit_standard_scaler
from loadlens.operators.selection import (
    KEY,
    drop_incomplete,
    numeric_columns,
    text_columns,
)
from loadlens.plans.datasets import TRAIN_VALIDATION_TEST_SPLIT
from loadlens.runtime import run_concurrently, materialize_table
from loadlens.sources.outputs import Outputs
from loadlens.sources.tables import read_table, require_columns

_UNKNOWN_CATEGORY = "unknown"
_HEADLINE_FEATURES = (
    *features.RATIOS,
    "system_load_index",
    *features.INTERACTIONS,
    "cpu_load_level",
    "exec_time_bucket",
)


def _read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vm_telemetry")


def clean_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, impute missing values and cap outliers. Writes ``cleaned`` and ``cleaning_report.csv``."""
    cleaning = clean(_read_telemetry(spark, data_dir))
    outputs = Outputs.at(spark, output_dir, "clean_telemetry")
    outputs.write(
        {"cleaned": cleaning.rows(), "cleaning_report.csv": cleaning.report()}
    )
    return cleaning.rows()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates removed, values imputed, outlier bounds and outliers capped for each column."""
    return clean(_read_telemetry(spark, data_dir), only=MEASURES).report()


def load_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise throughput and power of the cleaned telemetry by task type and CPU load level."""
    input_cols = (
        "task_type",
        "cpu_usage",
        "power_consumption",
        *features.RATIOS["throughput"],
    )
    cleaned_df = clean(_read_telemetry(spark, data_dir), only=input_cols).rows()
    agg_exprs = (
        "count(*) AS row_count",
        "avg(throughput) AS mean_throughput",
        "avg(power_consumption) AS mean_power",
    )
    return (
        features.cpu_load_level(features.ratio_features(cleaned_df))
        .fillna({"cpu_load_level": "Unbinned"})
        .groupBy("task_type", "cpu_load_level")
        .agg(*map(F.expr, agg_exprs))
    )


def log_skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the strongly right-skewed columns of the engineered telemetry and return them in long format."""
    features_df = features.numeric_features(
        clean(_read_telemetry(spark, data_dir), only=MEASURES).rows()
    )
    log_array_expr = array(
        f"struct({text(f'log_{name}')} AS feature, log1p({quote(name)}) AS log_value, {number(skew)} AS skewness)"
        for name, skew in features.skewed_columns(features_df).items()
    )
    cast_expr = f"cast({log_array_expr} AS array<struct<feature: string, log_value: double, skewness: double>>)"
    return features_df.selectExpr(KEY, f"inline({cast_expr})")


def prepare_telemetry_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean raw telemetry, engineer features and build scaled train, validation and test sets.

    Writes ``features.csv`` as gzipped part files, the label encoding ``dictionary``, and ``splits`` and ``scaling``
    for each of the two standard targets. Returns the main engineered features with each row's split.
    """
    outputs = Outputs.at(spark, output_dir, "prepare_telemetry_features").compressed()
    cleaned_df = clean(_read_telemetry(spark, data_dir)).rows()
    engineer = features.Engineer.fit(cleaned_df)
    df = splitting.random_split(engineer.transform(cleaned_df, coded=["task_status"]))

    labels = {
        REGRESSION_TARGET: REGRESSION_TARGET,
        "task_status": "task_status_encoded",
    }
    feature_sets = {
        target: features.select_features(df, target)
        for target in labels
        if labels[target] in df.columns
    }

    def write_splits() -> None:
        all_feature_cols = list(
            dict.fromkeys(name for cols in feature_sets.values() for name in cols)
        )
        shared_scaler = splitting.standardise_with_train_stats(df, all_feature_cols)[1]
        results = {}
        for target, cols in feature_sets.items():
            scaler = shared_scaler.only(cols)
            results[f"{target}/splits"] = scaler.transform(
                df.select(KEY, "split_name", *cols, labels[target])
            )
            results[f"{target}/scaling"] = scaler.table(spark)
        outputs.write(results)

    feature_tables = {
        "features.csv": engineer.transform(cleaned_df),
        "dictionary": engineer.dictionary,
    }
    run_concurrently(spark, lambda: outputs.write(feature_tables), write_splits)
    output_cols = [name for name in _HEADLINE_FEATURES if name in df.columns]
    status_exprs = (
        ["int(task_status_encoded) AS task_status_encoded"]
        if "task_status" in df.columns
        else []
    )
    return df.selectExpr(KEY, *output_cols, *status_exprs, "split_name")


class _Preprocessed(NamedTuple):
    """The cleaned and scaled telemetry, its numeric feature names (``numbers``) and the fitted one-hot encoder."""

    cleaned: DataFrame
    scaled: DataFrame
    numbers: list[str]
    one_hot: OneHot

    def inputs(self) -> list[str]:
        """Return SQL expressions for the scaled numeric features and an array of all one-hot indicators."""
        return [*map(quote, self.numbers), f"{self.one_hot.as_array()} AS indicators"]


def _preprocess(telemetry_df: DataFrame, target: str | None) -> _Preprocessed:
    """Clean and scale the telemetry and fit a one-hot encoder.

    The ``target`` is imputed and capped like the other columns, but is neither scaled nor used as a feature.
    """
    target_cols = [target] if target else []
    df = dedupe(require_columns(telemetry_df, target_cols)).drop("copies")
    if time_column := features.time_column(df):
        df = features.time_features(df, time_column)
    df = materialize_table(df)

    categorical_cols = text_columns(df, without=["vm_id"])
    cleaner = fit_cleaner(df, numeric_columns(df), categorical_cols)
    fill_values = {
        name: UNKNOWN_MACHINE if name == "vm_id" else _UNKNOWN_CATEGORY
        for name in text_columns(df)
    }
    cleaned_df = replace(cleaner, modes={**fill_values, **cleaner.modes}).transform(df)

    numeric_cols = numeric_columns(cleaned_df, without=[KEY, *target_cols])
    ohe_cols = [name for name in categorical_cols if name != target]
    scaler, one_hot = run_concurrently(
        df.sparkSession,
        lambda: fit_standard_scaler(cleaned_df, numeric_cols),
        lambda: OneHot.fit(cleaned_df, ohe_cols),
    )
    scaled_df = scaler.transform(cleaned_df).select(
        KEY, *numeric_cols, *ohe_cols, *target_cols
    )
    return _Preprocessed(cleaned_df, scaled_df, numeric_cols, one_hot)


def preprocess_telemetry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Clean raw telemetry and build a matrix of scaled numeric and one-hot encoded features.

    Writes ``cleaned.csv`` and ``matrix.csv``. If ``target`` is given, it is excluded from the features and
    included in the matrix along with an 80/20 ``split_name``.
    """
    data = _preprocess(_read_telemetry(spark, data_dir), target)
    matrix_df = data.one_hot.transform(
        splitting.train_test_split(data.scaled) if target else data.scaled
    )
    Outputs.at(spark, output_dir, "preprocess_telemetry").write(
        {"cleaned.csv": data.cleaned, "matrix.csv": matrix_df}
    )
    return data.scaled.selectExpr(KEY, *data.inputs())


def supervised_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "energy_efficiency",
    seed: int = SEED,
) -> DataFrame:
    """Preprocess the telemetry for a numeric or categorical ``target`` and randomly hold out exactly 20% of rows.

    Writes ``sizes.csv``, plus ``features`` and ``target`` (keyed by ``row_id``) under both ``train`` and ``test``.
    """
    data = _preprocess(_read_telemetry(spark, data_dir), target)
    df = splitting.train_test_split(data.scaled, seed=seed)
    splits = ("train", "test")
    results = {
        "sizes.csv": df.selectExpr(
            *(f"count_if(split_name = '{name}') AS {name}_rows" for name in splits)
        )
    }
    for name in splits:
        split_df = df.filter(f"split_name = '{name}'")
        results[f"{name}/features"] = data.one_hot.transform(
            split_df.drop(target, "split_name")
        )
        results[f"{name}/target"] = split_df.select(KEY, quote(target))
    Outputs.at(spark, output_dir, "supervised_holdout").write(results)
    return df.selectExpr(
        KEY,
        "split_name = 'test' AS is_test",
        f"{quote(target)} AS target",
        *data.inputs(),
    )


def stack_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the scaled training and validation sets and assign stratified folds. The test set is excluded."""
    label = "task_status"
    cleaned_df = (
        clean(_read_telemetry(spark, data_dir), only=[*MEASURES, label])
        .rows()
        .select(KEY, label, *MEASURES)
    )
    scaled_df, _ = splitting.standardise_with_train_stats(
        cleaned_df, MEASURES, TRAIN_VALIDATION_TEST_SPLIT.train
    )
    train_df = scaled_df.filter(TRAIN_VALIDATION_TEST_SPLIT.train).withColumn(
        "split_name", F.lit("train")
    )
    val_df = scaled_df.filter(TRAIN_VALIDATION_TEST_SPLIT.validation).withColumn(
        "split_name", F.lit("validation")
    )
    combined_df = materialize_table(
        splitting.combine_splits(train_df, val_df, position="position_no")
    )
    folds_df = splitting.assign_sequential_folds(
        combined_df, stratify=label, key="position_no"
    )
    return folds_df.select(
        KEY, "split_name", "position_no", "fold_no", label, *MEASURES
    )


def label_encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode every string column with consecutive codes in sorted order. Writes the decoding ``dictionary``."""
    telemetry_df = _read_telemetry(spark, data_dir)
    columns = text_columns(telemetry_df)
    dictionary_df = build_dictionary(telemetry_df, columns)
    Outputs.at(spark, output_dir, "label_encode_categories").write(
        {"dictionary": dictionary_df}
    )
    return label_encode(telemetry_df, columns, dictionary_df).select(
        KEY, *(f"{name}_encoded" for name in columns)
    )


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split readings 70/15/15 and standardise features with training set statistics. Writes ``scaling``."""
    columns = (*REGRESSION_FEATURES, REGRESSION_TARGET)
    split_df = splitting.random_split(
        drop_incomplete(_read_telemetry(spark, data_dir), columns)
    )
    scaled_df, scaler = splitting.standardise_with_train_stats(
        split_df, REGRESSION_FEATURES
    )
    Outputs.at(spark, output_dir, "three_way_split").write(
        {"scaling": scaler.table(spark)}
    )
    return scaled_df.select(KEY, "split_name", *columns)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out 20% of the readings, stratified by task status."""
    labelled_df = drop_incomplete(_read_telemetry(spark, data_dir), ["task_status"])
    class_counts_df = labelled_df.groupBy("task_status").agg(
        F.expr("count(*) AS class_rows")
    )
    split_df = splitting.stratified_holdout(labelled_df, "task_status")
    joined_df = join_group_stats(
        split_df, class_counts_df, ["task_status"], size="class_rows", spread_by=KEY
    )
    return joined_df.select(KEY, "task_status", "class_rows", "is_test")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to five unshuffled folds, both unstratified and stratified by task status."""
    labels_df = _read_telemetry(spark, data_dir).select(KEY, "task_status")
    unstratified_df, stratified_df = run_concurrently(
        spark,
        lambda: splitting.assign_sequential_folds(labels_df.select(KEY)),
        lambda: splitting.assign_sequential_folds(
            labels_df, stratify="task_status", name="stratified_fold_no"
        ),
    )
    return unstratified_df.join(stratified_df, KEY).drop("task_status")


def bootstrap_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 80 bootstrap resamples of the workload samples, as draw counts per row."""
    return splitting.bootstrap(read_table(spark, data_dir, "workload_samples"))
