"""Cutting the texts of an Arrow batch into words and hashing those, a bounded slice at a time."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.llm.frames import text_or_empty
from loadlens.runtime import ship_package

SPACE, LETTER, NUMBER, OTHER = range(4)
SLICE_BYTES = 1 << 20

_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 48


def sanitize_text(name: str) -> Column:
    """A text column that Python can decode: null reads as empty, and broken UTF-8 as U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices that hold about ``limit`` bytes each. A longer text stays whole."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    cuts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts) if start < stop)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Batches cut by the size of one column."""
    return (batch[part] for batch in batches for part in text_slices(batch[by], limit))


def with_text_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` makes from slices of the texts, replacing any of the same name."""
    ship_package(df.sparkSession)
    struct = StructType.fromDDL(schema)
    layout = to_arrow_schema(struct)

    @F.arrow_udf(struct)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_slices(texts, limit):
                yield pa.record_batch(
                    list(compute(texts[part])), schema=layout
                ).to_struct_array()
                pa.default_memory_pool().release_unused()  # The worker outlives the task, and would keep it.

    result = computed(sanitize_text(text_col))
    return df.withColumns({name: result[name] for name in struct.names})


@cache
def character_kinds() -> np.ndarray:
    """For every code point, whether Unicode makes it white space, a letter, a number or something else."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    tests = [
        np.strings.isspace(characters),
        np.strings.isalpha(characters),
        np.strings.isnumeric(characters),
    ]
    kinds = np.select(tests, [SPACE, LETTER, NUMBER], OTHER).astype(np.uint8)
    kinds[0x1C:0x20] = OTHER  # Python alone takes the ASCII separators for white space.
    return kinds


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map that spreads every bit of a 64-bit value over all the others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive word hashes, at the place of the first."""
    count = max(len(words) - length + 1, 0)
    hashes = words[:count]
    for step in range(1, length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[step : step + count]
    return splitmix64(hashes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


class ConcatenatedTexts:
    """UTF-8 texts laid end to end between blanks, so that one array operation works on them all."""

    def __init__(self, texts: Sequence[bytes]):
        self.content = b" ".join([b"", *texts, b" " * 8])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])

    def not_blank(self) -> np.ndarray:
        """For each byte, 0 if it is ASCII white space and 1 otherwise."""
        return np.frombuffer(self.content.translate(_NON_WHITESPACE_TABLE), np.uint8)

    def kinds(self, numbers: int = NUMBER) -> np.ndarray:
        """For each byte, the kind of its character. Numbers count as the kind that ``numbers`` names."""
        renamed = np.array([SPACE, LETTER, numbers, OTHER], np.uint8)
        table = renamed[character_kinds()[:256]].tobytes()
        kinds = np.frombuffer(bytearray(self.content.translate(table)), np.uint8)
        data = np.frombuffer(self.content, np.uint8)
        wide = np.flatnonzero(data >= 0x80)
        points = np.frombuffer(
            data[wide].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        kinds[wide] = np.repeat(
            renamed[character_kinds()[points]],
            2 + (points >= 0x800) + (points >= 0x10000),
        )
        return kinds

    def hashed_runs(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of each run of bytes of one non-zero kind, and where each text's runs begin and end."""
        edges = np.flatnonzero(mark_run_starts(kinds))
        opening = np.flatnonzero(kinds[edges] != 0)
        starts = edges[opening]
        return self._hashes(starts, edges[opening + 1] - starts), np.searchsorted(
            starts, self.text_starts
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        eight_bytes_at = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        hashes = splitmix64(
            eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD, 8):
            left = lengths[longer] - done
            piece = (
                eight_bytes_at[starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = splitmix64(splitmix64(hashes[longer]) ^ piece)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.content[starts[word] : starts[word] + lengths[word]]
            )
        return hashes
