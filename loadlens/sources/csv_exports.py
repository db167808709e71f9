"""Parsing, per-line validation and type inference for raw CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from loadlens.functions.numeric import finite_or_null
from loadlens.functions.sql import array, case, quote, text
from loadlens.operators.ordering import with_ordered_stats
from loadlens.runtime import materialize
from loadlens.sources import files
from loadlens.sources.outputs import CSV_OPTIONS

# Field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_INTEGER_PATTERN = text(r"\A *[+-]?[0-9]{1,18} *\z")
_NUMBER_PATTERN = text(
    r"\A *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf) *\z"
)
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'


def _null_if_missing(field: str) -> str:
    return f"if({field} IN ({', '.join(map(text, MISSING_TOKENS))}), NULL, {field})"


def _cast_exprs(schema: StructType) -> list[str]:
    """Build expressions that cast string fields to the schema's types. Infinities and overflows become null."""
    casts = []
    for field in schema:
        data_type = field.dataType.simpleString()
        cast_expr = f"try_cast({quote(field.name)} AS {data_type})"
        casts.append(
            f"{finite_or_null(cast_expr) if data_type == 'double' else cast_expr} AS {quote(field.name)}"
        )
    return casts


def read_lines(
    spark: SparkSession, folder: str, streaming: bool = False, **options
) -> DataFrame:
    """Recursively read the files under ``folder`` into one row per line, with ``file_name`` and ``line_text``."""
    reader = (spark.readStream if streaming else spark.read).schema("line_text string")
    lines_df = reader.options(recursiveFileLookup=True, **options).text(folder)
    return lines_df.selectExpr(
        f"{files.relative_path_expr(spark, folder)} AS file_name", "line_text"
    )


def split_fields(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a string column per field, ``is_skipped`` for blank lines and headers, and ``reason`` for malformed lines.

    Spark's CSV parser accepts unclosed quotes and drops extra fields, so both cases are detected with regexes.
    """
    schema = ", ".join(f"{quote(name)} string" for name in columns)
    options = {"escape": '"', "unescapedQuoteHandling": "BACK_TO_DELIMITER"}
    valid_line_regex = text(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(columns) - 1}}}+\z"
    )
    closed_quotes_regex = text(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    reason_expr = case(
        [
            (f"line_text RLIKE {valid_line_regex}", "NULL"),
            (f"line_text RLIKE {closed_quotes_regex}", "'too_many_fields'"),
        ],
        "'unclosed_quote'",
    )
    # The inline generator stops downstream filters from re-parsing the line for each field they reference.
    fields_df = lines_df.select(
        "*", F.inline(F.array(F.from_csv("line_text", schema, options)))
    )
    return fields_df.selectExpr(
        *map(quote, lines_df.columns),
        *(f"{_null_if_missing(quote(name))} AS {quote(name)}" for name in columns),
        f"line_text = '' OR {quote(columns[0])} <=> {text(columns[0])} AS is_skipped",
        f"{reason_expr} AS reason",
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into typed columns and add a ``verdict``: accepted, skipped, or rejected with a ``reason``."""
    type_error = case(
        (
            f"NOT {quote(field.name)} RLIKE {_NUMBER_PATTERN}",
            text(f"not_a_number: {field.name}"),
        )
        for field in schema
        if isinstance(field.dataType, NumericType)
    )
    fields_df = split_fields(lines_df, schema.names)
    return fields_df.withColumn(
        "reason", F.expr(f"if(is_skipped, NULL, coalesce(reason, {type_error}))")
    ).selectExpr(
        *map(quote, lines_df.columns),
        "CASE WHEN is_skipped THEN 'skipped' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict",
        "reason",
        *_cast_exprs(schema),
    )


def accepted_rows(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the accepted rows with only the columns in ``schema``."""
    return parsed_df.filter("verdict = 'accepted'").select(*map(quote, schema.names))


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source file and rejection reason."""
    return parsed_df.filter("verdict = 'rejected'").select(
        "file_name", "line_text", "reason"
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Count each string column's missing, integer, decimal and text values, and infer a type that fits them all."""
    count_cols = ("missing_values", "whole_values", "decimal_values", "text_values")

    def build_type_code_expr(field: str) -> str:
        conditions = (
            f"{field} IS NULL",
            f"{field} RLIKE {_INTEGER_PATTERN}",
            f"{field} RLIKE {_NUMBER_PATTERN}",
        )
        return f"{case(((condition, code) for code, condition in enumerate(conditions)), len(conditions))} AS {field}"

    def build_counts_expr(name: str) -> str:
        counts = ", ".join(
            f"count_if({quote(name)} = {code}) AS {alias}"
            for code, alias in enumerate(count_cols)
        )
        return f"struct({text(name)} AS column_name, {counts})"

    inferred_type_expr = case(
        [
            ("text_values > 0", "'string'"),
            ("whole_values > 0 AND decimal_values = 0", "'bigint'"),
        ],
        "'double'",
    )
    return (
        df.selectExpr(*(build_type_code_expr(quote(name)) for name in df.columns))
        .selectExpr(f"{array(map(build_counts_expr, df.columns))} AS tallies")
        .selectExpr("inline(tallies)")
        .selectExpr("*", f"{inferred_type_expr} AS inferred_type")
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    key: str = "row_id",
) -> DataFrame:
    """Read CSV with a header row, inferring types from all values unless a schema is given.

    If the ``key`` column is missing, it is generated by numbering the rows in file order.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path)
    df = raw_df.selectExpr(
        *(
            f"{_null_if_missing(quote(name))} AS {quote(name)}"
            for name in raw_df.columns
        ),
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS _line",
    )
    if schema is None:
        col_defs = (
            f"{quote(row.column_name)} {row.inferred_type}"
            for row in infer_types(df.drop("_line")).collect()
        )
        schema = StructType.fromDDL(", ".join(col_defs))
    if key in schema.names:
        return df.selectExpr(*_cast_exprs(schema))
    typed_df = materialize(
        df.selectExpr("_line", f"struct({', '.join(_cast_exprs(schema))}) AS _row")
    )
    return with_ordered_stats(typed_df, ["_line"]).selectExpr(
        f"position AS {quote(key)}", "_row.*"
    )
