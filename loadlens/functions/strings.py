"""Expressions that normalise manually entered strings and timestamps."""


def strip(value: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return rf"regexp_replace({value}, r'(?U)\A\s+|(?<!\s)\s++\z', '')"


def title_case(value: str) -> str:
    """Capitalise each run of letters; Spark's ``initcap`` does not capitalise after an apostrophe or hyphen."""
    runs = rf"regexp_extract_all({value}, r'\p{{L}}+|\P{{L}}+', 0)"
    return f"array_join(transform({runs}, run -> concat(upper(left(run, 1)), lower(substr(run, 2)))), '')"


def strict_timestamp(value: str) -> str:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; return null for any other input."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    return f"if({value} RLIKE r'{pattern}', try_cast({value} AS timestamp_ntz), NULL)"
