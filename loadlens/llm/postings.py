"""Inverted index shards and top-k search using block-max WAND (Ding and Suel 2011).

Blocks are document ranges shared by all posting lists (Dimopoulos, Nepomnyachiy and Suel 2013). This lets a single
matrix product sum the block maxima for many queries, replacing the standard document-at-a-time loop.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from loadlens.llm.texts import LETTER, ConcatenatedTexts, mark_run_starts

# A large block contains nearly every common term, so its maxima would prune nothing for a long query.
BLOCK_DOCUMENTS = 3

# Defer lookups in the lowest-weight lists, whose maxima sum to less than this fraction of the threshold, and skip
# them if the other lists already rule out the pivot. The value does not affect results.
_PASSED_SHARE = 0.3
_LONG_LISTS = 512
_TABLE_CELLS = 1 << 23
_QUERY_BATCH_SIZE = 128
_PIVOT_BATCH_SIZE = 256

# Allows for float32 rounding error in sums over all long lists.
_BOUND_SLACK = 1.001


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct terms and their counts. Terms are 64-bit hashes of lowercased alphanumeric tokens."""
    joined = ConcatenatedTexts([text.lower().encode() for text in texts.to_pylist()])
    terms, offsets = joined.hashed_runs(joined.kinds(numbers=LETTER) == LETTER)
    return (
        np.unique(terms[start:stop].view(np.int64), return_counts=True)
        for start, stop in pairwise(offsets)
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    indices = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return np.add(indices, np.arange(len(indices)), out=indices)


@dataclass(frozen=True)
class Shard:
    """Posting lists sorted by term. Documents are numbered longest first to keep lengths similar within a block."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    documents: np.ndarray
    counts: np.ndarray

    @classmethod
    def invert(cls, entries: Sequence[tuple[int, np.ndarray, np.ndarray]]) -> "Shard":
        """Build a shard from ``(doc_id, terms, counts)`` entries."""
        ids, terms, counts = zip(
            *sorted(entries, key=lambda entry: -entry[2].sum()), strict=True
        )
        lengths = np.array([doc_counts.sum() for doc_counts in counts])
        documents = np.repeat(
            np.arange(len(ids), dtype=np.min_scalar_type(len(ids))),
            [len(t) for t in terms],
        )
        terms, counts = np.concatenate(terms), np.concatenate(counts)
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        starts = np.flatnonzero(mark_run_starts(terms))
        list_lengths = np.diff(starts, append=len(terms)).astype(documents.dtype)
        return cls(
            np.array(ids),
            lengths,
            terms[starts],
            list_lengths,
            documents[order],
            counts[order],
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))


class TopHits:
    """Collects the top ``k`` documents by score, then smallest id, and tracks the minimum competitive score."""

    def __init__(self, k: int):
        self.k, self.threshold = k, 0.0
        self.doc_ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate documents into the top ``k`` and update the threshold."""
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_k = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_k], scores[top_k]
        if len(top_k) == self.k:
            self.threshold = self.scores[-1]


class Searcher:
    """Searches a shard using each posting's BM25 impact and each long list's maximum impact per block.

    A query's short lists are scanned in full, as bounding them would cost more. Its long lists hold most of its
    postings and are only probed for pivots: documents whose block-max upper bound reaches the threshold.

    Each term contributes its weight times the impact, rounded up to an integer. Integer sums are exact in any order,
    so identical documents get the same score in every shard.
    """

    def __init__(self, shard: Shard, avg_doc_length: float, k1: float, b: float):
        self._shard = shard
        self._k1 = k1
        num_docs = len(shard.doc_ids)
        self._damping = k1 * (1 - b + b * shard.lengths / avg_doc_length)
        self._impacts = self._impact(shard.counts, shard.documents)
        self._lengths = shard.list_lengths.astype(np.intp)
        self._starts = self._lengths.cumsum() - self._lengths

        long_lists = np.argsort(shard.list_lengths, kind="stable")[
            -np.clip(_TABLE_CELLS // num_docs, 1, _LONG_LISTS) :
        ]
        self._long_no = np.full(len(shard.terms), -1, np.int32)
        self._long_no[long_lists] = np.arange(len(long_lists))
        postings = _concat_ranges(self._starts[long_lists], self._lengths[long_lists])
        lists = np.repeat(np.arange(len(long_lists)), self._lengths[long_lists])
        documents = shard.documents[postings]
        self._long_counts = np.zeros((num_docs, len(long_lists)), shard.counts.dtype)
        self._long_counts[documents, lists] = shard.counts[postings]

        self._block_maxima = np.zeros(
            (len(long_lists), -(-num_docs // BLOCK_DOCUMENTS)), np.float32
        )
        cells = lists * self._block_maxima.shape[1] + documents // BLOCK_DOCUMENTS
        starts = np.flatnonzero(mark_run_starts(cells))
        self._block_maxima.put(
            cells[starts],
            np.maximum.reduceat(self._impacts[postings], starts) * _BOUND_SLACK,
        )
        self._list_maxima = self._block_maxima.max(axis=1)
        self.postings_read = 0

    def _impact(self, counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
        counts = counts.astype(float)
        divisors = counts + self._damping.take(documents)
        counts *= self._k1 + 1.0
        return np.divide(counts, np.maximum(divisors, 1.0, out=divisors), out=counts)

    def search(self, terms: np.ndarray, weights: np.ndarray, hits: TopHits) -> None:
        """Collect competitive documents into ``hits``. Terms must be sorted by ascending weight (most common first)."""
        self.search_all(terms, [(np.arange(len(terms)), weights, hits)])

    def search_all(
        self,
        terms: np.ndarray,
        queries: Sequence[tuple[np.ndarray, np.ndarray, TopHits]],
    ) -> None:
        """Batch version of :meth:`search`. Each query specifies its terms as indices into ``terms``."""
        lists = np.minimum(
            np.searchsorted(self._shard.terms, terms), len(self._shard.terms) - 1
        )
        in_shard = self._shard.terms[lists] == terms
        long_list_ids = np.where(in_shard, self._long_no[lists], -1).astype(np.intp)
        starts = self._starts[lists]
        lengths = self._lengths[lists] * (in_shard & (long_list_ids < 0))
        for batch in batched(queries, _QUERY_BATCH_SIZE):
            query_lists = [long_list_ids.take(term_ids) for term_ids, _, _ in batch]
            weight_matrix = np.zeros(
                (len(batch), len(self._block_maxima) + 1), np.float32
            )
            for row, list_ids, (_, weights, _) in zip(
                weight_matrix, query_lists, batch, strict=True
            ):
                row[list_ids] = weights
            # block_bounds[query, block] is an upper bound on the long lists' score for any document in the block.
            block_bounds = weight_matrix[:, :-1] @ self._block_maxima
            for bounds, list_ids, (term_ids, weights, hits) in zip(
                block_bounds, query_lists, batch, strict=True
            ):
                scores = self._read(
                    starts.take(term_ids), lengths.take(term_ids), weights
                )
                is_long = list_ids >= 0
                self._score_pivots(
                    scores, bounds, list_ids[is_long], weights[is_long], hits
                )

    def _score_pivots(
        self,
        scores: np.ndarray,
        block_bounds: np.ndarray,
        lists: np.ndarray,
        weights: np.ndarray,
        hits: TopHits,
    ) -> None:
        """Score pivots against the long ``lists``, highest upper bound first so that the threshold rises early."""
        bounds = scores + block_bounds.repeat(BLOCK_DOCUMENTS)[: len(scores)]
        rounding_margin = len(lists) + 1
        (pivots,) = (bounds > max(hits.threshold - rounding_margin, 0)).nonzero()
        batch_size = _PIVOT_BATCH_SIZE if hits.threshold else hits.k
        if len(pivots) > batch_size:
            pivots = pivots[np.argsort(-bounds[pivots])]
        cumulative_bounds = np.ceil(weights * self._list_maxima.take(lists)).cumsum()
        while len(pivots):
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = min(4 * batch_size, _PIVOT_BATCH_SIZE)
            num_deferred = cumulative_bounds.searchsorted(
                _PASSED_SHARE * hits.threshold
            )
            totals = scores[batch] + self._look_up(
                batch, lists[num_deferred:], weights[num_deferred:]
            )
            if (
                num_deferred
                and (
                    is_candidate := totals
                    >= hits.threshold - cumulative_bounds[num_deferred - 1]
                ).any()
            ):
                totals[is_candidate] += self._look_up(
                    batch[is_candidate], lists[:num_deferred], weights[:num_deferred]
                )
            if (is_competitive := totals >= max(hits.threshold, 1)).any():
                hits.offer(
                    self._shard.doc_ids[batch[is_competitive]], totals[is_competitive]
                )
                pivots = pivots[bounds[pivots] > hits.threshold - rounding_margin]

    def _read(
        self, starts: np.ndarray, lengths: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Scan the given posting ranges and return their score contribution for every document in the shard."""
        postings = _concat_ranges(starts, lengths)
        self.postings_read += len(postings)
        scores = self._impacts.take(postings)
        scores *= weights.repeat(lengths)
        return np.bincount(
            self._shard.documents.take(postings),
            np.ceil(scores, out=scores),
            len(self._damping),
        )

    def _look_up(
        self, documents: np.ndarray, lists: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of the given long lists for each of ``documents``."""
        self.postings_read += len(documents) * len(lists)
        scores = self._impact(
            self._long_counts.take(documents, axis=0).take(lists, axis=1),
            documents[:, None],
        )
        scores *= weights
        return np.ceil(scores, out=scores).sum(axis=1)
