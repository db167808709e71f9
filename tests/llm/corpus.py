"""Small test corpora and related helpers. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from loadlens.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion wh".split(),
    "de": "ch sch ein ung keit ver ü ä pf tz lich ge".split(),
    "fr": "eau oi é è aux ment que ou elle ç ai tre".split(),
}

# Names of the operators' intermediate and output columns, which could collide with input columns.
CONFLICTING_COLUMNS = """row key size start lane shard slot digest content salt member members kept keep_id group_size rank
score ambiguous lang_pred tag cell node block pass_no weight target token_ids decoded secrets position payload
original low terms text_hash leader""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random words from the given language's syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate ids and rows."""
    rng = random.Random(0)
    duplicate_row = (6, generate_text(rng, 30, "de"), "de", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\n", "en", "web"),
        (4, generate_text(rng, 60_000), "en", "books"),
        (5, generate_text(rng, 30, "fr"), None, None),
        duplicate_row,
        duplicate_row,
        (7, generate_text(rng, 30), "en", "Web"),
        (7, generate_text(rng, 30, "fr"), "fr", "Web"),
        (None, generate_text(rng, 30), "en", "web"),
        (None, duplicate_row[1], "de", "books"),
        (None, None, None, None),
    ]


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame. Language and source default to null when a row omits them."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(partitions)


def with_conflicting_columns(docs):
    """Add every column in ``CONFLICTING_COLUMNS``, a column with a dot in its name, and a map column."""
    extra_columns = [
        F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]
    ]
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("notes")
    )


def assert_passed_through(df, *overwritten_columns: str):
    """Assert that the columns from :func:`with_conflicting_columns` are unchanged, except ``overwritten_columns``."""
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns and table.num_rows
    for name in {*CONFLICTING_COLUMNS, "a.b"} - set(overwritten_columns):
        assert table[name].unique() == pa.array(["mine"]), name


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic row order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically, allowing for None values."""
    return sorted(rows, key=repr)


def executed_plan(df) -> str:
    """Return the physical plan of a DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()
