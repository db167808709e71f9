"""Helpers for quoting identifiers and literals in SQL strings.

Expressions are built as strings because a wide table needs hundreds of them, and Spark parses a whole
expression in one JVM call, whereas the Column API makes several calls per operator.
"""

import math
from collections.abc import Iterable, Sequence
from numbers import Integral


def quote(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Return a double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def text(value: str | None) -> str:
    """Return a string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    if value is None:
        return "string(NULL)"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literal(value: str | bool | float) -> str:
    """Return a SQL literal matching the value's Python type."""
    if isinstance(value, str):
        return text(value)
    return str(value) if isinstance(value, Integral) else number(value)


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def array_over(template: str, size: int) -> str:
    """Build an array by substituting each index in ``range(size)`` for ``{i}`` in the template."""
    return array(template.replace("{i}", str(i)) for i in range(size))


def sum_over(template: str, size: int) -> str:
    """Build a sum by substituting each index in ``range(size)`` for ``{i}`` in the template."""
    return "(" + " + ".join(template.replace("{i}", str(i)) for i in range(size)) + ")"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum expressions as a balanced tree to keep the expression depth logarithmic."""
    mid = len(terms) // 2
    return (
        f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def unpivot(rows: Sequence[Sequence[str]], *columns: str) -> str:
    """Build a ``stack`` generator that emits one row per entry of ``rows``, each with one expression per column."""
    values = ", ".join(value for row in rows for value in row)
    return f"stack({len(rows)}, {values}) AS ({', '.join(columns)})"


def case(branches: Iterable[tuple[str, object]], otherwise: object = "NULL") -> str:
    """Build a ``CASE`` expression that returns the result of the first matching branch."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return (
        f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else str(otherwise)
    )
