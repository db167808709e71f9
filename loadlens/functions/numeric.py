"""Numeric expressions that treat null, NaN and infinite values as missing."""

from collections.abc import Iterable, Sequence

from loadlens.functions.sql import array, case, number, quote, text


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark sorts NaN above infinity, so two comparisons suffice and allow pushdown."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def all_finite(columns: Iterable[str]) -> str:
    """Check that all the given columns are finite."""
    return " AND ".join(is_finite(quote(name)) for name in columns) or "true"


def finite_or_null(value: str) -> str:
    """Cast a finite value to double; return null otherwise."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def is_finite_vector(values: str, size: int) -> str:
    """Check that an array has exactly ``size`` elements, all finite."""
    element_checks = " AND ".join(is_finite(f"get({values}, {i})") for i in range(size))
    return f"(size({values}) = {size} AND {element_checks})"


def vector(columns: Iterable[str]) -> str:
    """Assemble the given columns into an array of doubles."""
    return array(f"double({quote(name)})" for name in columns)


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low_sql, high_sql = number(low), number(high)
    return case(
        [(f"{value} < {low_sql}", low_sql), (f"{value} > {high_sql}", high_sql)], value
    )


def snap_to_zero(value: str, tolerance: float) -> str:
    """Replace magnitudes below ``tolerance`` with zero to remove rounding noise."""
    return f"if(abs({value}) < {number(tolerance)}, 0D, {value})"


def arg_max(values: str) -> str:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def label_by_upper_edge(
    value: str, edges: Sequence[float], labels: Sequence[str]
) -> str:
    """Return the label of the first bin ``(edges[i], edges[i + 1]]`` containing the value, or null if none does."""
    intervals = zip(edges[:-1], edges[1:], labels, strict=True)
    return case(
        (f"{value} > {number(low)} AND {value} <= {number(high)}", text(label))
        for low, high, label in intervals
    )


def adjusted_skewness(value: str) -> str:
    """Build an aggregate for bias-corrected sample skewness: null for fewer than three values, 0 if constant."""
    n = f"double(count({value}))"
    return case(
        [(f"{n} < 3", "NULL"), (f"min({value}) = max({value})", "0D")],
        f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)",
    )


def normal_density(value: str, mean: str, stddev: str) -> str:
    """Evaluate the normal probability density function at a value."""
    return f"(exp(-0.5D * pow(({value} - {mean}) / {stddev}, 2)) / ({stddev} * sqrt(2 * pi())))"
