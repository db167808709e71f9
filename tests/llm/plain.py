"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def allocate_capped_targets(sizes, weights, max_passes=3):
    """Allocate the total word budget by weight, iteratively capping each source at ``max_passes`` times its size."""
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        budget, total_weight = sum(sizes.values()) - sum(targets.values()), sum(
            weights[source] for source in uncapped
        )
        quotas = {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        capped = {
            src: max_passes * sizes[src]
            for src in uncapped
            if quotas[src] > max_passes * sizes[src]
        }
        if not capped:
            return targets | quotas
        targets |= capped


def shingles(text, shingle_size):
    """Return the set of word shingles in a text."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def similarity_components(rows, shingle_size, threshold):
    """Compare all pairs and return (id, shingle count, smallest id in the connected component, degree) per row."""
    sets = [shingles(row[1], shingle_size) for row in rows]
    threshold = Fraction(str(threshold))
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        smaller, larger = sorted((len(sets[left]), len(sets[right])))
        overlap = (
            smaller * threshold.denominator >= larger * threshold.numerator
            and len(sets[left] & sets[right])
        )
        if overlap and overlap >= threshold * (smaller + larger - overlap):
            degrees.update([left, right])
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    min_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in components
    ]
    return [
        (row[0], len(sets[i]), min_ids[i], degrees[i]) for i, row in enumerate(rows)
    ]


def bm25_hits(rows, queries, k, k1=1.2, b=0.75):
    """Score every document with BM25 and yield (query id, rank, document id, score) for each query's top ``k``."""
    docs = [
        (row[0], tf)
        for row in rows
        if (tf := Counter(re.findall(r"[^\W_]+", (row[1] or "").lower())))
    ]
    mean_length = sum(tf.total() for _, tf in docs) / len(docs)
    length_norms = [k1 * (1 - b + b * tf.total() / mean_length) for _, tf in docs]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    for query_id, text, *_ in queries:
        query_terms, hits = set(re.findall(r"[^\W_]+", (text or "").lower())), []
        for (doc_id, tf), length_norm in zip(docs, length_norms, strict=True):
            if matched := query_terms & tf.keys():
                hits.append(
                    (
                        doc_id,
                        math.fsum(
                            idf[t] * tf[t] * (k1 + 1) / (tf[t] + length_norm)
                            for t in matched
                        ),
                    )
                )
        hits.sort(
            key=lambda hit: (-round(hit[1], 9), -math.inf if hit[0] is None else hit[0])
        )
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def find_secret_spans(text, whole_matches=False):
    """Return (kind, start, end) for each match of a known secret pattern, sorted by start and then pattern order."""
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
