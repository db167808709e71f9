"""Jobs that validate and grade quiz responses."""

from pyspark.sql import DataFrame, SparkSession

from loadlens.functions.strings import title_case
from loadlens.operators import grading
from loadlens.operators.grading import SITTING_KEY, AnswerKey
from loadlens.runtime import materialize, ensure_min_partitions
from loadlens.sources.outputs import Outputs, append_new_rows
from loadlens.sources.tables import read_table


def _load_validated_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, AnswerKey]:
    answer_key = AnswerKey.from_table(read_table(spark, data_dir, "quiz_key"))
    return (
        grading.check_responses(
            ensure_min_partitions(read_table(spark, data_dir, "quiz_responses")),
            answer_key,
        ),
        answer_key,
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise student responses and report the validation error for each invalid one."""
    validated_df, _ = _load_validated_responses(spark, data_dir)
    return validated_df.selectExpr(
        "response_id",
        "reg_no",
        f"{grading.safe_id('reg_no')} AS safe_id",
        f"{title_case('full_name')} AS full_name",
        "typed_letter",
        "problem",
    )


def grade_quiz_sittings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade every finished sitting and write the results.

    Appends new sittings to ``master.csv`` and writes each student's latest result to ``students``.
    Records that cannot be graded go to ``invalid_entries`` and ``unfinished_sittings``.
    """
    outputs = Outputs.at(spark, output_dir, "grade_quiz_sittings")
    validated_df, answer_key = _load_validated_responses(spark, data_dir)
    sittings_df = materialize(grading.aggregate_sittings(validated_df, answer_key))
    graded_df = grading.grade_sittings(sittings_df, answer_key)
    master_df = append_new_rows(
        grading.result_sheet(graded_df, answer_key),
        outputs.path("master.csv"),
        SITTING_KEY,
    )
    outputs.write(
        {
            "students": grading.latest_per_student(master_df),
            "invalid_entries": validated_df.filter("problem IS NOT NULL"),
            "unfinished_sittings": grading.unfinished_sittings(sittings_df, answer_key),
        }
    )
    return graded_df.select(
        *SITTING_KEY, "score", "total", "percentage", "grade", "wrong_questions"
    )


def section_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every finished sitting by section. Writes ``sections.csv`` in wide format, one row per sitting."""
    validated_df, answer_key = _load_validated_responses(spark, data_dir)
    graded_df = grading.grade_sittings(
        materialize(grading.aggregate_sittings(validated_df, answer_key)), answer_key
    )
    Outputs.at(spark, output_dir, "section_scores").write(
        {"sections.csv": grading.result_sheet(graded_df, answer_key)}
    )
    return grading.score_sections(graded_df, answer_key)
