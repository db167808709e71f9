"""Word shingle sets as sorted arrays of 64-bit hashes, and similarity bounds that prune most comparisons."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadlens.llm.texts import ConcatenatedTexts, mark_run_starts, ngram_hashes
from loadlens.operators.batches import row_slices


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their shingles of ``words`` words is at least ``threshold``."""

    words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set. A non-blank text shorter than the shingle size yields a single shingle."""
        concatenated = ConcatenatedTexts(
            pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        )
        word_hashes, offsets = concatenated.hashed_runs(concatenated.not_blank())
        shingles = ngram_hashes(word_hashes, self.words)
        sets = []
        for start, stop in pairwise(offsets.tolist()):
            if stop - start >= self.words:
                sorted_shingles = np.sort(shingles[start : stop - self.words + 1])
                sets.append(sorted_shingles[mark_run_starts(sorted_shingles)])
            else:
                sets.append(ngram_hashes(word_hashes[start:stop], max(stop - start, 1)))
        return sets

    def reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets with this overlap and summed size meet the threshold, using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length. Under any global shingle order, the prefixes of similar sets intersect."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator + 1

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        """Return the size band of each set. Similar sets fall in the same or adjacent bands."""
        return (
            np.log(np.maximum(sizes, 1)) / (0.001 - math.log(self.threshold))
        ).astype(np.int32)

    def bitmap(self, shingles: np.ndarray, fineness: int = 1) -> np.ndarray:
        """Build an XOR bitmap signature: each shingle flips one bit, with several bits per shingle that may differ."""
        num_bits = max(
            1 << (8 * fineness * self.prefix_length(len(shingles))).bit_length(), 128
        )
        flip_counts = np.bincount(
            (shingles & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
        )
        return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def set_digests(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set, as two rows of 64-bit halves."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _fold_bitmap(bitmap: np.ndarray, width: int) -> np.ndarray:
    return (
        bitmap
        if len(bitmap) == width
        else np.bitwise_xor.reduce(bitmap.reshape(-1, width))
    )


def overlap_bounds(
    bitmaps: Sequence[np.ndarray],
    sizes: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the intersection size of each set in ``rows`` with each set in ``columns``.

    Every bit in which two signatures differ was flipped by a shingle that only one set has (Sandes, Teodoro and
    Melo 2020). Wider signatures are first XOR-folded to the narrowest width, which preserves this property.
    """
    width = min(map(len, bitmaps))
    folded = np.array([_fold_bitmap(bitmap, width) for bitmap in bitmaps])
    column_bitmaps = folded[columns]
    xor_chunks = (
        folded[rows[row_slice], None] ^ column_bitmaps
        for row_slice in row_slices(len(rows), column_bitmaps.size)
    )
    hamming_distances = np.concatenate(
        [np.bitwise_count(chunk).sum(axis=2, dtype=np.int64) for chunk in xor_chunks]
    )
    row_sizes = sizes[rows, None]
    column_sizes = sizes[columns]
    return np.minimum(
        (row_sizes + column_sizes - hamming_distances) // 2,
        np.minimum(row_sizes, column_sizes),
    )


def overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return exact intersection sizes for pairs of sorted, non-empty sets. Pairs should be grouped by ``left``."""
    counts = np.empty(len(left), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(mark_run_starts(left)).tolist(), len(left)]
    ):
        left_set = sets[left[start]]
        right_sets = [sets[idx] for idx in right[start:stop].tolist()]
        right_shingles = np.concatenate(right_sets)
        is_shared = (
            left_set.take(np.searchsorted(left_set, right_shingles), mode="clip")
            == right_shingles
        )
        counts[start:stop] = np.add.reduceat(
            is_shared, np.cumsum([0, *map(len, right_sets[:-1])]), dtype=np.int64
        )
    return counts
