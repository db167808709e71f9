"""Vectorised byte-pair encoding (BPE) using speculative tokenisation and verification.

A token sequence is a word's encoding if and only if every token and every adjacent pair encodes to itself.
The encoder therefore proposes greedy longest matches, validates all pairs in one batch, and falls back to
step-by-step merging only for words with an invalid pair.

Token ids are assigned in creation order: bytes, end-of-word bytes, and then one token per merge. A lower id
therefore also means an earlier merge, so ids double as merge ranks.
"""

import heapq
from collections.abc import Sequence

import numpy as np

BASE_TOKENS = 512
ABSENT = np.iinfo(np.int32).max
_SHORT_WORD = 64


class PairTable:
    """A linear-probing hash table from integer pairs to integers, with vectorised lookups."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        self._bits = (4 * len(entries) + 1).bit_length()
        keys, home_slots = self._keys_and_homes(
            *np.array(list(entries), np.int32).reshape(-1, 2).T
        )
        order = np.argsort(home_slots)
        offsets = np.arange(len(keys))
        slots = np.maximum.accumulate(home_slots[order] - offsets) + offsets
        self._keys = np.full((1 << self._bits) + len(keys) + 1, -1)
        self._values = np.full(len(self._keys), ABSENT, np.int32)
        self._keys[slots], self._values[slots] = (
            keys[order],
            np.array(list(entries.values()), np.int32)[order],
        )

    def _keys_and_homes(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)
        ).view(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``ABSENT`` if the pair is not in the table."""
        keys, slots = self._keys_and_homes(left, right)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._values[slots]


class Merges:
    """An ordered list of BPE merge rules, each combining two earlier tokens.

    Words are passed as a flat array of base tokens and an array of word lengths. An encoding stores each token at
    the position of its first byte, and -1 elsewhere.
    """

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        self._merged = {pair: token for token, pair in enumerate(pairs, BASE_TOKENS)}
        self._table = PairTable(self._merged)
        self._left, self._right = np.array(
            [(-1, -1)] * BASE_TOKENS + list(pairs), np.int32
        ).T.copy()

        # Only tokens that encode to themselves may be proposed, so only those are added to the trie.
        merge_ids = np.arange(BASE_TOKENS, len(self._left), dtype=np.int32)
        is_valid = [True] * BASE_TOKENS + self.compatible(
            self._left[merge_ids], self._right[merge_ids], merge_ids
        ).tolist()
        expansions = [(token,) for token in range(BASE_TOKENS)]
        children = {}
        node_to_token = {token: token for token in range(BASE_TOKENS)}
        for token, (left, right) in enumerate(pairs, BASE_TOKENS):
            expansions.append(expansions[left] + expansions[right])
            is_valid[token] &= is_valid[left] and is_valid[right]
            if is_valid[token]:
                node, *suffix = expansions[token]
                for symbol in suffix:
                    node = children.setdefault(
                        (node, symbol), BASE_TOKENS + len(children)
                    )
                node_to_token[node] = token
        self._trie = PairTable(children)
        self._token_of_node = np.array(
            [node_to_token.get(node, -1) for node in range(BASE_TOKENS + len(children))]
        )
        self._lengths = np.array([len(expansion) for expansion in expansions])

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact BPE encoding of the words."""
        encoding = self.propose(symbols, lengths)
        positions = np.flatnonzero(encoding >= 0)
        tokens = encoding[positions]
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
            positions
        ]
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_invalid = np.zeros(len(lengths), bool)
        is_invalid[
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        is_short_invalid = is_invalid & (lengths <= _SHORT_WORD)
        symbol_mask = np.repeat(is_short_invalid, lengths)
        encoding[symbol_mask] = self._merge_side_by_side(
            symbols[symbol_mask], lengths[is_short_invalid]
        )
        ends = np.cumsum(lengths)
        for word_id in np.flatnonzero(is_invalid & ~is_short_invalid):
            span = slice(ends[word_id] - lengths[word_id], ends[word_id])
            encoding[span] = self._merge_by_heap(symbols[span].tolist())
        return encoding

    def propose(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokenise by greedy longest match. Long words are split into chunks to bound the number of iterations."""
        offsets_in_word = np.arange(len(symbols)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        is_chunk_start = np.append(offsets_in_word % _SHORT_WORD == 0, True)
        proposal = np.full(len(symbols), -1, np.int32)
        starts = np.flatnonzero(is_chunk_start[:-1])
        while len(starts):
            proposal[starts] = nodes = symbols[starts]
            active_starts, depth = starts, 1
            while len(active_starts):
                nodes = self._trie.get(
                    nodes, symbols.take(active_starts + depth, mode="clip")
                )
                matched = np.flatnonzero(
                    (nodes != ABSENT) & ~is_chunk_start[active_starts + depth]
                )
                active_starts = active_starts[matched]
                nodes = nodes[matched]
                depth = depth + 1
                tokens = self._token_of_node[nodes]
                terminal_indices = np.flatnonzero(tokens >= 0)
                proposal[active_starts[terminal_indices]] = tokens[terminal_indices]
            starts = starts + self._lengths[proposal[starts]]
            starts = starts[~is_chunk_start[starts]]
        return proposal

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int = ABSENT
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by a merge with an id below ``rank_limit``.

        The token with the higher id is repeatedly split into its two parts. The resulting boundary pair must not
        merge earlier than the token that was just split. Among merges of equal rank, the leftmost applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._table.get(left, right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= BASE_TOKENS)
            )
            pair_indices = pair_indices[pending]
            left = left[pending]
            right = right[pending]
            split_left = left > right
            rank_limit = np.where(split_left, left, right + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_compatible

    def _merge_side_by_side(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Encode a batch of short words exactly, applying each unfinished word's earliest merge per iteration."""
        encoding = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens))
        while len(lengths):
            ends = np.cumsum(lengths)
            merged = self._table.get(tokens, np.roll(tokens, -1))
            merged[ends - 1] = ABSENT
            best_merges = np.minimum.reduceat(
                merged.astype(np.int64) << 32 | np.arange(len(tokens)), ends - lengths
            )
            has_merge = best_merges >> 32 != ABSENT
            keep_mask = np.repeat(has_merge, lengths)
            encoding[positions[~keep_mask]] = tokens[~keep_mask]
            merge_indices = best_merges[has_merge] & 0xFFFFFFFF
            tokens[merge_indices], keep_mask[merge_indices + 1] = (
                merged[merge_indices],
                False,
            )
            tokens = tokens[keep_mask]
            positions = positions[keep_mask]
            lengths = lengths[has_merge] - 1
        return encoding

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Encode one long word exactly in O(n log n). Each heap entry packs a token id and position into an integer."""
        size = len(tokens)
        tokens.append(-1)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap: list[int] = []

        def push_merge(pos: int) -> None:
            if pos >= 0 and (
                token := self._merged.get((tokens[pos], tokens[next_pos[pos]]))
            ):
                heapq.heappush(heap, token * size + pos)

        for pos in range(size):
            push_merge(pos)
        while heap:
            token, pos = divmod(heapq.heappop(heap), size)
            right_pos = next_pos[pos]
            if self._merged.get((tokens[pos], tokens[right_pos])) == token:
                tokens[pos], tokens[right_pos] = token, -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return tokens[:size]
