"""Detect credentials in text using known patterns and randomness tests.

Every long run of encoding characters is a candidate and is tested with :mod:`loadlens.llm.randomness`.
A candidate is cleared if the tests reject randomness, and reported as a secret otherwise, so a false discovery is
a missed secret. The Benjamini-Hochberg procedure controls the false discovery rate among cleared strings across
the corpus. It is applied per length band because the tests have more statistical power on longer strings.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.randomness import infer_encoding, randomness_p_value
from loadlens.llm.texts import sanitize_text, slice_batches, with_text_columns
from loadlens.operators.batches import Batches, map_partitions

# Maps each kind to (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"

_MIN_CANDIDATE_LENGTH = 20
_MIN_ENTROPY_BITS = 80
_LENGTH_BANDS = 4
_GRADES_PER_DECADE = 16
_MAX_GRADE = 15 * _GRADES_PER_DECADE

_COMPILED = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
]
_RUN = re.compile(rf"([A-Za-z0-9+/_-]{{{_MIN_CANDIDATE_LENGTH},}})={{0,2}}")
_PLAIN_RUN = re.compile(rf"([A-Za-z0-9]{{{_MIN_CANDIDATE_LENGTH},}})")
_ANY_PATTERN = "|".join(pattern for pattern, _ in PATTERNS.values())


def _find_candidates(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Yield the start, end, length band and grade of each candidate. The grade is the quantized -log10 p-value.

    Long alphanumeric segments of a run are also candidates, so that a prefix or a path does not hide a key.
    """
    for run in _RUN.finditer(text):
        segments = [] if run[1].isalnum() else _PLAIN_RUN.finditer(text, *run.span())
        for match in (run, *segments):
            token = match[1]
            encoding = infer_encoding(token)
            if (
                encoding
                and len(token) * math.log2(len(encoding.values)) >= _MIN_ENTROPY_BITS
            ):
                neg_log_p = -math.log10(
                    max(randomness_p_value(token, encoding), 1e-300)
                )
                band = min((len(token) // 32).bit_length(), _LENGTH_BANDS - 1)
                yield *match.span(), band, min(
                    int(neg_log_p * _GRADES_PER_DECADE), _MAX_GRADE
                )


def _filter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return matching ``(index, text)`` pairs. Arrow's linear-time regex filter keeps other texts out of Python."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True)


def _count_grades(batches: Batches) -> Iterator[pa.RecordBatch]:
    texts = (
        text
        for batch in slice_batches(batches)
        for _, text in _filter_matching_texts(batch["text"], _RUN.pattern)
    )
    counts = Counter(
        (band, grade) for text in texts for _, _, band, grade in _find_candidates(text)
    )
    if counts:
        bands, grades = zip(*counts, strict=True)
        yield pa.record_batch(
            {"band": bands, "grade": grades, "strings": list(counts.values())}
        )


def benjamini_hochberg_threshold(counts_by_grade: Mapping[int, int], fdr: float) -> int:
    """Return the lowest grade that Benjamini-Hochberg clears. Grades round p-values up, preserving the FDR bound."""
    total = num_cleared = sum(counts_by_grade.values())
    for grade in range(_MAX_GRADE):
        if 10 ** (-grade / _GRADES_PER_DECADE) <= fdr * max(num_cleared, 1) / max(
            total, 1
        ):
            return grade
        num_cleared -= counts_by_grade.get(grade, 0)
    return _MAX_GRADE


def fit_grade_thresholds(
    docs: DataFrame, text_col: str = "text", fdr: float = 0.01
) -> list[int]:
    """Compute the minimum grade that clears a candidate in each length band, using all candidates in the corpus.

    ``fdr`` is the false discovery rate for strings under 32 characters. It is divided by 4 each time length doubles.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    partition_counts = map_partitions(
        texts, _count_grades, "band long, grade long, strings long"
    )
    histograms: list[dict[int, int]] = [{} for _ in range(_LENGTH_BANDS)]
    for band, grade, count in (
        partition_counts.groupBy("band", "grade").sum("strings").collect()
    ):
        histograms[band][grade] = count
    return [
        benjamini_hochberg_threshold(histogram, fdr / 4**band)
        for band, histogram in enumerate(histograms)
    ]


def _find_pattern_spans(text: str, whole_matches: bool) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span(0 if whole_matches else pattern.groups))
        for kind, pattern, min_length in _COMPILED
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def _sort_and_prune_spans(
    spans: Sequence[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Sort spans by start offset and drop ``random`` spans contained in an earlier span."""
    result, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM or end > max_end:
            result.append((kind, start, end))
            max_end = max(max_end, end)
    return result


def find_secrets(
    docs: DataFrame,
    grade_thresholds: Sequence[int],
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``: spans with ``kind``, ``start`` and ``end`` (code point offsets, end exclusive).

    Spans cover only the secret; with ``whole_matches`` they start at the name it is assigned to. They are sorted by
    start, then in ``PATTERNS`` order, with ``random`` last; spans of different kinds may overlap. Texts are scanned
    in full regardless of length, and null or empty texts have no spans. All rows are preserved, including
    duplicates, and empty input returns no rows.
    """

    def scan(texts: pa.Array) -> list:
        spans: list[list] = [[] for _ in range(len(texts))]
        for index, text in _filter_matching_texts(texts, _ANY_PATTERN):
            spans[index] = _find_pattern_spans(text, whole_matches)
        for index, text in _filter_matching_texts(texts, _RUN.pattern):
            candidates = _find_candidates(text)
            spans[index] += [
                (RANDOM, *span)
                for *span, band, grade in candidates
                if grade < grade_thresholds[band]
            ]
        return [list(map(_sort_and_prune_spans, spans))]

    return with_text_columns(
        docs,
        text_col,
        scan,
        "secrets array<struct<kind: string, start: int, end: int>>",
    )


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace secret spans with ``mask``, merging overlapping spans. Null text stays null."""

    def make_state(output: Column, offset: Column) -> Column:
        return F.struct(output.alias("done"), offset.alias("reached"))

    def redact_span(acc: Column, span: Column) -> Column:
        output, offset = acc["done"], acc["reached"]
        masked = F.concat(
            output, F.substring(text, offset + 1, span["start"] - offset), F.lit(mask)
        )
        return make_state(
            F.when(span["start"] < offset, output).otherwise(masked),
            F.greatest(offset, span["end"]),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text, acc["reached"] + 1))

    return F.aggregate(
        secrets, make_state(F.lit(""), F.lit(0)), redact_span, append_remainder
    )
