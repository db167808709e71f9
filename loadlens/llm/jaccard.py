"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are deduplicated.
2. Size bands grow with the corpus, so prefix filtering splits them into cells by each set's rarest shingles. Similar
   sets always share a cell (Chaudhuri, Ganti and Kaushik 2006), while common boilerplate adds few candidates.
3. Within tiles of these cells, signature popcounts give an upper bound on each overlap. The remaining candidate
   pairs connect the sets into clusters. Only signatures have been shuffled so far.
4. Each cluster is partitioned by size band again, now with the sorted shingles. Every pair is assigned to one tile,
   and its exact intersection is computed if it passes a finer signature filter.

Each tile has a bounded size and returns a spanning forest and counts instead of pairs. In a large group of near
duplicates most comparisons can be skipped: finding components skips sets that are already connected
(:mod:`loadlens.llm.set_tiles`), and counting links skips sets that are provably similar
(:mod:`loadlens.llm.cliques`).
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.cliques import find_clique_links
from loadlens.llm.frames import named, pack, unpack
from loadlens.llm.set_tiles import ComparisonMode, SetTiles, label_components
from loadlens.llm.shingles import JaccardSimilarity, set_digests
from loadlens.llm.texts import mark_run_starts, sanitize_text, splitmix64, slice_batches
from loadlens.operators.batches import Batches, map_partitions, map_tasks
from loadlens.operators.joins import broadcast_if_small, join_group_stats
from loadlens.runtime import materialize_table, parallelism

CROWDED_SHINGLE = 1024
_PREFIXES_PER_TASK = 750_000
_SLICE_BYTES = 4 << 20
_COUNTER_BITS = 22
_ENTRY = np.dtype([("shingle", "<u8"), ("tag", "<u8"), ("size", "<i4")])
_ROW_KEY = ["doc_id", "text_hash"]


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _COUNTER_BITS)).view(np.int64)


def _summarise_sets(
    likeness: JaccardSimilarity, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Summarise each row's shingle set, identified by the two halves of its digest, ``tag`` and ``check``.

    The first row of each slice also holds the counts of shingles that occur in multiple distinct sets of the slice.
    """
    for batch in slice_batches(batches, _SLICE_BYTES):
        sets = likeness.shingle_sets(batch["text"])
        tags, checks = set_digests(sets)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        distinct_sets = [sets[i] for i in np.unique(tags, return_index=True)[1]]
        shingles, counts = np.unique(np.concatenate(distinct_sets), return_counts=True)
        repeats = pa.record_batch(
            {
                "counter": _counter_index(shingles[counts > 1]),
                "uses": counts[counts > 1],
            }
        )
        offsets = np.append(0, np.full(len(sets), len(repeats))).astype(np.int32)
        yield pa.record_batch(
            {name: batch[name] for name in _ROW_KEY}
            | {
                "tag": tags,
                "check": checks,
                "n_shingles": sizes,
                "band": likeness.bands(sizes),
            }
            | {
                "bitmap": [
                    likeness.bitmap(shingle_set).tobytes() for shingle_set in sets
                ]
            }
            | {"repeats": pa.ListArray.from_arrays(offsets, repeats.to_struct_array())}
        )


def _estimate_shingle_frequencies(summaries: DataFrame) -> np.ndarray:
    """Estimate shingle frequencies in a fixed-size counter array. The estimates affect performance, not results."""
    totals = (
        summaries.selectExpr("inline(repeats)")
        .groupBy("counter")
        .agg(F.sum("uses").alias("uses"))
    )
    table = totals.selectExpr("int(counter)", "float(uses)").toArrow()
    counters = np.zeros(1 << _COUNTER_BITS, np.float32)
    counters[table["counter"].to_numpy()] = table["uses"].to_numpy()
    return counters


def _partition_prefixes(
    likeness: JaccardSimilarity,
    counters: Broadcast,
    crowded: float,
    tasks: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each set's rarest shingles. Frequent shingles are spread across all tasks to avoid skew."""

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        return shingles[
            np.argsort(counters.value[_counter_index(shingles)], kind="stable")[
                : likeness.prefix_length(len(shingles))
            ]
        ]

    for batch in slice_batches(batches, _SLICE_BYTES):
        sets = likeness.shingle_sets(batch["text"])
        tags, distinct_indices = np.unique(set_digests(sets)[0], return_index=True)
        prefixes = [get_prefix(sets[i]) for i in distinct_indices]
        lengths = [len(prefix) for prefix in prefixes]
        entries = np.empty(sum(lengths), _ENTRY)
        entries["shingle"] = np.concatenate(prefixes)
        entries["tag"] = np.repeat(tags.view(np.uint64), lengths)
        entries["size"] = np.repeat([len(sets[i]) for i in distinct_indices], lengths)

        is_frequent = counters.value[_counter_index(entries["shingle"])] > crowded
        task_ids = (
            np.where(is_frequent, entries["tag"], entries["shingle"]) % np.uint64(tasks)
        ).astype(np.int32)
        order = np.argsort(task_ids, kind="stable")
        entries, task_ids = entries.take(order), task_ids[order]
        if len(starts := np.flatnonzero(mark_run_starts(task_ids))):
            payloads = [
                entries[start:stop].tobytes()
                for start, stop in pairwise([*starts, len(task_ids)])
            ]
            yield pa.record_batch({"task_no": task_ids[starts], "entries": payloads})


def _build_candidate_cells(
    likeness: JaccardSimilarity, counters: Broadcast, crowded: float, parcels: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Group sets into cells, each holding the sets from two adjacent size bands that share a prefix shingle.

    Singleton cells are dropped. Cell ids are derived from the members, so near duplicates share few cells despite
    sharing many shingles. A task sees only some of a frequent shingle's sets, so those cells are always kept.
    """
    entries = np.frombuffer(b"".join(parcels["entries"].to_pylist()), _ENTRY)
    order = np.argsort(entries["shingle"])
    shingles = entries["shingle"][order]
    is_run_start = mark_run_starts(shingles)
    is_frequent = counters.value[_counter_index(shingles)] > crowded
    is_shared = is_frequent | ~(is_run_start & np.roll(is_run_start, -1))
    if not is_shared.any():
        return
    entries = entries.take(np.tile(order[is_shared], 2))
    is_frequent = np.tile(is_frequent[is_shared], 2)
    bands = likeness.bands(entries["size"]) + np.repeat([0, 1], len(entries) // 2)
    cells = entries["shingle"] + splitmix64(bands.astype(np.uint64))

    order = np.lexsort((entries["tag"], cells))
    order = order[
        mark_run_starts(cells[order]) | mark_run_starts(entries["tag"][order])
    ]
    entries = entries.take(order)
    is_frequent = is_frequent[order]
    cells = cells[order]
    starts = np.flatnonzero(mark_run_starts(cells))
    cell_sizes = np.diff(starts, append=len(cells))
    cell_ids = np.where(
        is_frequent[starts], cells[starts], np.add.reduceat(entries["tag"], starts)
    )
    is_first = np.zeros(len(cell_ids), bool)
    is_first[np.unique(cell_ids, return_index=True)[1]] = True
    keep_mask = np.repeat(
        is_first & (is_frequent[starts] | (cell_sizes > 1)), cell_sizes
    )
    yield pa.record_batch(
        {
            "cell": np.repeat(cell_ids, cell_sizes)[keep_mask].view(np.int64),
            "tag": entries["tag"][keep_mask].view(np.int64),
            "n_shingles": entries["size"][keep_mask].astype(np.int64),
        }
    )


def _rare_shingle_cells(
    texts: DataFrame, summaries: DataFrame, likeness: JaccardSimilarity
) -> DataFrame:
    counters = _estimate_shingle_frequencies(summaries)
    frequency_threshold = CROWDED_SHINGLE + 4 * float(np.median(counters))
    broadcast_counters = texts.sparkSession.sparkContext.broadcast(counters)
    n_rows, n_shingles = summaries.selectExpr(
        "count(*)", "nvl(sum(n_shingles), 0)"
    ).first()
    n_tasks = max(
        parallelism(texts),
        math.ceil((n_rows + likeness.prefix_length(n_shingles)) / _PREFIXES_PER_TASK),
    )
    partition_prefixes = partial(
        _partition_prefixes, likeness, broadcast_counters, frequency_threshold, n_tasks
    )
    build_cells = partial(
        _build_candidate_cells, likeness, broadcast_counters, frequency_threshold
    )
    prefix_entries = map_partitions(
        texts.select("text"), partition_prefixes, "task_no int, entries binary"
    )
    cells = map_tasks(
        prefix_entries, n_tasks, build_cells, "cell long, tag long, n_shingles long"
    )
    return cells.distinct().withColumn("at_home", F.lit(True))


def _join_on_row_key(rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Join on the document id (null-safe) and the text hash."""
    right_df = broadcast_if_small(
        other_df.withColumnsRenamed({"doc_id": "other_id", "text_hash": "other_hash"})
    )
    return rows.join(
        right_df, F.expr("doc_id <=> other_id AND text_hash = other_hash"), how
    )


def _with_sorted_shingles(
    texts: DataFrame, sets: DataFrame, likeness: JaccardSimilarity
) -> DataFrame:
    """Return the given sets with their shingles as ``payload``. Recomputing is cheaper than storing every set."""

    def compute_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            payloads = [
                shingle_set.tobytes()
                for shingle_set in likeness.shingle_sets(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "payload", pa.array(payloads)
            )

    metadata_cols = ["tag", "n_shingles", "node", "copies"]
    matched_texts = _join_on_row_key(
        texts, sets.select("first.doc_id", "first.text_hash", *metadata_cols), "inner"
    )
    schema = "tag long, n_shingles long, node long, copies long, payload binary"
    return map_partitions(
        matched_texts.select(*metadata_cols, "text").distinct(),
        compute_shingles,
        schema,
    )


def _find_exact_links(
    texts: DataFrame,
    clustered: DataFrame,
    likeness: JaccardSimilarity,
    mode: ComparisonMode,
) -> DataFrame:
    """Find the links within each candidate cluster by comparing the sorted shingles of its sets."""

    def load_shingles(members: DataFrame) -> DataFrame:
        return _with_sorted_shingles(
            texts, clustered.join(members.select("tag"), "tag", "left_semi"), likeness
        )

    # Replicate each set into the next band's cell. Pairs of replicas are already compared in their own band.
    bands = clustered.selectExpr("*", "explode(array(0, 1)) AS step").selectExpr(
        "xxhash64(component, band + step) AS cell",
        "tag",
        "n_shingles",
        "node",
        "step = 0 AS at_home",
    )
    cell_stats = bands.groupBy("cell").agg(
        F.count("*").alias("sets"), F.bool_or("at_home").alias("hosts")
    )
    candidates = join_group_stats(
        bands,
        cell_stats.filter("hosts AND sets > 1"),
        ["cell"],
        "sets",
        spread_by="tag",
    )
    members = candidates.drop("sets", "hosts")
    tiles = SetTiles(likeness, mode, load_shingles)
    if mode is ComparisonMode.CLASSES:
        return tiles.connect(members, clustered)
    clique_links = find_clique_links(clustered, load_shingles, likeness)
    flagged_members = members.join(
        clique_links.selectExpr("one AS node", "true AS settled"), "node", "left"
    )
    return clique_links.union(tiles.compare(flagged_members.fillna({"settled": False})))


def _find_linked_sets(
    texts: DataFrame,
    summaries: DataFrame,
    sets: DataFrame,
    likeness: JaccardSimilarity,
    mode: ComparisonMode,
) -> DataFrame:
    """Return the ``node``, link count (``links``) and component representative (``leader``) of each linked set."""
    signatures = sets.selectExpr(
        "tag", "n_shingles", "node", "copies", "bitmap AS payload"
    )
    cells = _rare_shingle_cells(texts, summaries, likeness)
    candidate_links = SetTiles(
        likeness, ComparisonMode.CANDIDATES, lambda _: signatures
    ).connect(cells, sets)
    clustered = materialize_table(
        sets.drop("bitmap").join(label_components(candidate_links), "node")
    )
    links = materialize_table(_find_exact_links(texts, clustered, likeness, mode))
    counts = links.groupBy(F.col("one").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = materialize_table(
        clustered.select("node", "first")
        .join(counts, "node")
        .join(label_components(links), "node")
    )
    components = linked.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("sets")
    )
    return join_group_stats(
        linked, components, ["component"], "sets", spread_by="node"
    ).select("node", "links", "leader")


def _cluster_texts(
    texts: DataFrame, words: int, threshold: float, mode: ComparisonMode
) -> DataFrame:
    """Return ``n_shingles``, ``n_links`` and, if linked, ``leader`` per (``doc_id``, ``text_hash``, ``text``) row.

    Unless ``mode`` is ``COUNTS``, ``n_links`` only indicates whether a row has any link.
    """
    if words < 1 or not 0.001 <= threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must lie between 0.001 and 1."
        )
    similarity = JaccardSimilarity(
        words, Fraction(threshold).limit_denominator(1_000_000)
    )
    schema = "doc_id long, text_hash long, tag long, check long, n_shingles long, band int, bitmap binary"
    schema += ", repeats array<struct<counter: long, uses: long>>"
    summaries = materialize_table(
        map_partitions(texts, partial(_summarise_sets, similarity), schema)
    )
    nonempty = summaries.filter("n_shingles > 0")

    first_key = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *_ROW_KEY)).alias(
        "first"
    )
    distinct_sets = nonempty.groupBy(
        "tag", "check", "n_shingles", "band", "bitmap"
    ).agg(first_key, F.count("*").alias("copies"))
    sets = materialize_table(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    set_stats = sets.join(
        _find_linked_sets(texts, summaries, sets, similarity, mode), "node", "left"
    ).selectExpr(
        "tag",
        "check",
        "copies",
        "nvl(leader, first) AS leader",
        "nvl(links, 0) + copies - 1 AS n_links",
    )
    set_stats = materialize_table(set_stats.filter("n_links > 0"))
    enriched = join_group_stats(
        nonempty,
        set_stats,
        ["tag", "check"],
        size="copies",
        spread_by="doc_id",
        how="left",
    )
    all_rows = enriched.unionByName(
        summaries.filter("n_shingles = 0"), allowMissingColumns=True
    )
    return all_rows.selectExpr(
        *_ROW_KEY, "n_shingles", "nvl(n_links, 0) AS n_links", "leader"
    )


def _pack_with_row_key(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    text = sanitize_text(text_col)
    return pack(
        docs,
        doc_id=named(id_col).cast("long"),
        text_hash=F.xxhash64(named(text_col)),
        text=text,
    )


def similarity_classes(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (number of other similar rows).

    Texts of any length are read in full, split on ASCII whitespace and lowercased (A to Z only). Two rows are
    linked if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``. ``component_id``
    is the smallest id in the connected component, and is null only if all its ids are null. Null and blank texts
    have no links. Duplicate rows each get a result and link to each other. Other columns are ignored, and empty
    input returns no rows. The input is scanned up to four times, so persist it first if it is expensive to compute.
    """
    clustered = _cluster_texts(
        _pack_with_row_key(docs, text_col, id_col).drop("row"),
        words,
        threshold,
        ComparisonMode.COUNTS,
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "nvl(leader.doc_id, doc_id) AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`similarity_classes`, preserving all columns.

    Ties are broken by text hash, and only one of several duplicate rows is kept. Rows without words are all kept.
    """
    keyed = _pack_with_row_key(docs, text_col, id_col)
    linked = _cluster_texts(
        keyed.drop("row"), words, threshold, ComparisonMode.CLASSES
    ).filter("n_links > 0")
    is_leader = F.expr(
        "any(doc_id <=> leader.doc_id AND text_hash = leader.text_hash) AS leads"
    )
    duplicate_keys = linked.groupBy(*_ROW_KEY).agg(
        is_leader, F.count("*").alias("rows")
    )
    duplicate_keys = materialize_table(duplicate_keys.filter("rows > 1 OR NOT leads"))
    rows = keyed.drop("text")
    deduped = _join_on_row_key(rows, duplicate_keys.select(*_ROW_KEY), "left_anti")
    duplicate_leaders = duplicate_keys.filter("leads").select(*_ROW_KEY)
    if not duplicate_leaders.isEmpty():
        deduped = deduped.unionByName(
            _join_on_row_key(rows, duplicate_leaders, "left_semi").dropDuplicates(
                _ROW_KEY
            )
        )
    return unpack(deduped)
