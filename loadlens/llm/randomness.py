"""Statistical randomness tests for encoded strings, based on Knuth's empirical tests."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits


@dataclass(frozen=True)
class Encoding:
    """An alphabet defined by its character classes."""

    name: str
    classes: tuple[str, ...]

    @cached_property
    def values(self) -> dict[str, int]:
        """Mapping from each character to its index in the alphabet."""
        return {
            character: value for value, character in enumerate("".join(self.classes))
        }


# Common binary-to-text encodings, smallest alphabet first.
_SINGLE_CASE = [
    Encoding("decimal", (digits,)),
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567")),
    Encoding("base32", (ascii_lowercase, "234567")),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base36", (digits, ascii_uppercase)),
]
_MIXED_CASE = [
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits + "-_")),
]


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that covers the token, or ``None`` if there is none.

    Single-case encodings only apply to tokens that contain a digit. Otherwise every long word would be tested against
    a mostly alphabetic encoding, where a few dozen characters cannot distinguish natural language from random data.
    """
    chars = set(token)
    candidates = _MIXED_CASE if chars.isdisjoint(digits) else _SINGLE_CASE + _MIXED_CASE
    return next(
        (encoding for encoding in candidates if chars <= encoding.values.keys()), None
    )


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the chi-squared upper tail probability using the Wilson-Hilferty cube root approximation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc((math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance))
        / 2
    )


def class_uniformity(token: str, encoding: Encoding) -> float:
    """Chi-squared test that digits, uppercase and lowercase letters occur in the alphabet's proportions."""
    statistic = 0.0
    for char_class in encoding.classes:
        expected = len(token) * len(char_class) / len(encoding.values)
        statistic += (sum(map(token.count, char_class)) - expected) ** 2 / expected
    return _chi_squared_tail(statistic, max(len(encoding.classes) - 1, 1))


def symbol_uniformity(values: Sequence[int], symbols: int) -> float:
    """Chi-squared test that all symbols are equally likely.

    Pearson's statistic is linear in the number of collisions (pairs of equal symbols). Short strings have too few
    symbols for the usual degrees of freedom, so these are chosen to match the exact skewness of the collision count.
    """
    p = 1 / symbols
    num_pairs = math.comb(len(values), 2)
    variance = num_pairs * p * (1 - p)
    third_moment = variance * (1 - 2 * p) + 6 * math.comb(len(values), 3) * p**2 * (
        1 - p
    )
    dof = 8 * variance**3 / third_moment**2
    excess_collisions = (
        sum(math.comb(count, 2) for count in Counter(values).values()) - num_pairs * p
    )
    return _chi_squared_tail(
        dof + excess_collisions * math.sqrt(2 * dof / variance), dof
    )


def runs(values: Sequence[int], symbols: int) -> float:
    """Test that transitions between the lower and upper halves of the alphabet occur with probability 1/2."""
    num_pairs = len(values) - 1
    transitions = sum(
        (2 * prev < symbols) != (2 * curr < symbols) for prev, curr in pairwise(values)
    )
    return math.erfc(
        max(abs(2 * transitions - num_pairs) - 1, 0) / math.sqrt(2 * num_pairs)
    )


def serial_correlation(values: Sequence[int], symbols: int) -> float:
    """Test that consecutive symbol values are uncorrelated."""
    mean = (symbols - 1) / 2
    variance = (symbols**2 - 1) / 12
    sum_of_products = sum(
        (prev - mean) * (curr - mean) for prev, curr in pairwise(values)
    )
    return math.erfc(abs(sum_of_products) / variance / math.sqrt(2 * (len(values) - 1)))


def randomness_p_value(token: str, encoding: Encoding) -> float:
    """Combine the tests' p-values using Simes' method. A small value indicates that the token is not random."""
    values = [encoding.values[character] for character in token]
    alphabet_size = len(encoding.values)
    p_values = [
        test(values, alphabet_size)
        for test in (symbol_uniformity, runs, serial_correlation)
    ]
    p_values.append(class_uniformity(token, encoding))
    return min(
        p_value * len(p_values) / rank
        for rank, p_value in enumerate(sorted(p_values), 1)
    )
