"""Grading of multiple-choice responses against an answer key that stores only salted hashes."""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.sql import array, case, quote, text
from loadlens.functions.strings import strip, title_case
from loadlens.runtime import collect_bounded

# Quiz rules: allowed letters, minimum registration number length, and minimum percentage per grade and verdict.
LETTERS = ("A", "B", "C", "D")
MIN_REG_NO_LENGTH = 5
GRADES = {"A": 90, "B": 75, "C": 60, "D": 50, "F": 0}
VERDICTS = {"PASS": 75, "OK": 50, "FAIL": 0}

MAX_QUESTIONS = 1000
SITTING_KEY = ("reg_no", "started_at")
_LETTERS_SQL = array(map(text, LETTERS))


@dataclass(frozen=True)
class AnswerKey:
    """Each question's section and correct letter, ordered by question id."""

    sections: Mapping[int, str]
    letters: Mapping[int, str | None]

    @classmethod
    def from_table(cls, df: DataFrame) -> "AnswerKey":
        """Load the answer key. Hashing each allowed letter once per question avoids hashing every response."""
        answer = f"get(filter({_LETTERS_SQL}, letter -> sha2(concat(salt, letter), 256) = letter_hash), 0)"
        rows = sorted(
            collect_bounded(
                df.selectExpr("question_id", "section_name", answer),
                MAX_QUESTIONS,
                "questions",
            )
        )
        return cls({row[0]: row[1] for row in rows}, {row[0]: row[2] for row in rows})

    def section_sizes(self) -> dict[str, int]:
        """Return the number of questions in each section."""
        return dict(Counter(self.sections.values()))


def _ids(ids: Iterable[int | str]) -> str:
    return f"cast({array(map(str, ids))} AS array<bigint>)"


def _grade_sql(score: str, total: str, thresholds: Mapping[str, int]) -> str:
    return case(
        (f"100 * {score} >= {min_pct} * {total}", text(grade))
        for grade, min_pct in thresholds.items()
    )


def safe_id(reg_no: str) -> str:
    """Build a SQL expression that sanitises a registration number for use in a path."""
    return rf"translate({reg_no}, r'/\ ', '___')"


def check_responses(responses: DataFrame, answer_key: AnswerKey) -> DataFrame:
    """Trim text fields, upper-case ``reg_no`` and ``typed_letter``, and set ``problem`` to the first failed rule."""
    normalised = responses.withColumns(
        {
            "reg_no": F.expr(f"upper({strip('reg_no')})"),
            "full_name": F.expr(strip("full_name")),
            "typed_letter": F.expr(f"upper({strip('typed_letter')})"),
        }
    )
    validation_rules = {
        "bad_reg_no": f"length(reg_no) >= {MIN_REG_NO_LENGTH}",
        "bad_name": r"full_name RLIKE r'(?U)\s'",
        "unknown_question": f"array_contains({_ids(answer_key.letters)}, question_id)",
        "bad_letter": f"array_contains({_LETTERS_SQL}, typed_letter)",
    }
    error_expr = case(
        (f"({condition}) IS NOT TRUE", text(name))
        for name, condition in validation_rules.items()
    )
    return normalised.selectExpr("*", f"{error_expr} AS problem")


def aggregate_sittings(
    checked_responses: DataFrame, answer_key: AnswerKey
) -> DataFrame:
    """Aggregate valid responses per sitting into an ``answered`` count and the ``wrong`` question ids.

    A question is correct if its earliest valid response is also its earliest correct one. A sitting's state
    is just two minima per question, so this also supports out-of-order streams.
    """
    first_ids, wrong_ids = [], []
    for question, letter in answer_key.letters.items():
        first_id = f"min(if(question_id = {question}L, response_id, NULL))"
        first_correct_id = f"min(if(question_id = {question}L AND typed_letter = {text(letter)}, response_id, NULL))"
        first_ids.append(first_id)
        wrong_ids.append(f"if({first_id} <=> {first_correct_id}, NULL, {question}L)")
    aggs = (
        "min_by(full_name, response_id) AS full_name",
        f"size(array_compact({_ids(first_ids)})) AS answered",
        f"array_compact({_ids(wrong_ids)}) AS wrong",
    )
    return (
        checked_responses.filter("problem IS NULL")
        .groupBy(*SITTING_KEY)
        .agg(*map(F.expr, aggs))
    )


def unfinished_sittings(sittings: DataFrame, answer_key: AnswerKey) -> DataFrame:
    """Return sittings that lack a valid response to at least one question."""
    return sittings.filter(f"answered < {len(answer_key.letters)}").select(
        *SITTING_KEY, "answered"
    )


def grade_sittings(sittings: DataFrame, answer_key: AnswerKey) -> DataFrame:
    """Compute the score, percentage and grade of each completed sitting."""
    total = len(answer_key.letters)
    scored = sittings.filter(f"answered = {total}").selectExpr(
        *SITTING_KEY,
        f"{title_case('full_name')} AS full_name",
        f"{total} - size(wrong) AS score",
        f"{total} AS total",
        "wrong",
    )
    return scored.selectExpr(
        "*",
        "100D * score / total AS percentage",
        f"{_grade_sql('score', 'total', GRADES)} AS grade",
        "if(size(wrong) = 0, 'None', array_join(transform(wrong, id -> concat('Q', id)), '|')) AS wrong_questions",
    )


def _count_correct_in_section(answer_key: AnswerKey, section: str) -> str:
    questions = [
        question for question, name in answer_key.sections.items() if name == section
    ]
    return f"size(array_except({_ids(questions)}, wrong))"


def score_sections(graded: DataFrame, answer_key: AnswerKey) -> DataFrame:
    """Return one row per graded sitting and section, with its score and verdict."""
    sections = array(
        f"struct({text(section)} AS section_name, {_count_correct_in_section(answer_key, section)} AS correct, {size} AS total)"
        for section, size in answer_key.section_sizes().items()
    )
    typed_sections = f"cast({sections} AS array<struct<section_name: string, correct: int, total: int>>)"
    return graded.selectExpr(*SITTING_KEY, f"inline({typed_sections})").selectExpr(
        "*", f"{_grade_sql('correct', 'total', VERDICTS)} AS verdict"
    )


def result_sheet(graded: DataFrame, answer_key: AnswerKey) -> DataFrame:
    """Return one wide row per graded sitting, with a ``correct/total`` column for each section."""
    section_scores = {
        f"section {section}": F.expr(
            f"concat({_count_correct_in_section(answer_key, section)}, '/{size}')"
        )
        for section, size in answer_key.section_sizes().items()
    }
    return graded.withColumns(section_scores).drop("wrong")


def latest_per_student(results: DataFrame) -> DataFrame:
    """Return each student's latest sitting by ``started_at``, along with their number of ``sittings``."""
    value_cols = ", ".join(quote(name) for name in results.columns if name != "reg_no")
    aggs = (
        "count(*) AS sittings",
        f"max_by(struct({value_cols}), started_at) AS latest",
    )
    return (
        results.groupBy("reg_no")
        .agg(*map(F.expr, aggs))
        .select("reg_no", "sittings", "latest.*")
    )
