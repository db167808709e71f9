"""Count the links within a large near-duplicate cluster without pairwise comparisons.

Jaccard distance obeys the triangle inequality, so all sets within half the maximum distance of a centre form a
clique, and each links to all of its documents. The centre need not be a document's set: a majority vote over the
shingles of a few members approximates their source text. The choice of centre affects performance, never results.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.set_tiles import LINKS_SCHEMA
from loadlens.llm.shingles import JaccardSimilarity, overlaps
from loadlens.llm.texts import slice_batches
from loadlens.operators.batches import Batches, map_partitions
from loadlens.operators.joins import join_group_stats
from loadlens.runtime import create_empty_df, materialize_table

CROWD_SETS = 1024
_CONSENSUS_SAMPLE_SIZE = 15


def _decode_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(payload, np.uint64) for payload in column.to_pylist()]


def _compute_consensus_sets(batches: Batches) -> Iterator[pa.RecordBatch]:
    for cluster in (
        batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
    ):
        sampled_sets = _decode_shingle_sets(cluster["voters"].flatten())
        shingles, counts = np.unique(np.concatenate(sampled_sets), return_counts=True)
        if len(centre := shingles[2 * counts > len(sampled_sets)]):
            yield cluster.drop_columns("voters").append_column(
                "centre", pa.array([centre.tobytes()])
            )


def _filter_near_centre(
    likeness: JaccardSimilarity, batches: Batches
) -> Iterator[pa.RecordBatch]:
    centre_similarity = replace(likeness, threshold=(1 + likeness.threshold) / 2)
    for batch in slice_batches(batches, by="payload"):
        sets, member_indices = _decode_shingle_sets(
            batch["payload"]
        ) + _decode_shingle_sets(batch["centre"]), np.arange(batch.num_rows)
        sizes = np.array([len(shingles) for shingles in sets])
        centre_indices = member_indices + batch.num_rows
        is_near_centre = centre_similarity.reached(
            overlaps(sets, member_indices, centre_indices),
            sizes[member_indices] + sizes[centre_indices],
        )
        yield batch.drop_columns(["payload", "centre"]).filter(is_near_centre)


def find_clique_links(
    clustered_df: DataFrame,
    load_shingles: Callable[[DataFrame], DataFrame],
    likeness: JaccardSimilarity,
) -> DataFrame:
    """Return each set in a large cluster's clique as ``one``, with representative ``other`` and its ``links`` count.

    ``clustered_df`` has the ``tag``, ``node`` and ``component`` of each set, and ``load_shingles`` loads the sorted
    shingles for a subset of its rows as ``payload``. Each cluster is processed in blocks of about ``CROWD_SETS`` sets.
    """
    large_clusters_df = (
        clustered_df.groupBy("component")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > CROWD_SETS)
    )
    if large_clusters_df.isEmpty():
        return create_empty_df(clustered_df.sparkSession, LINKS_SCHEMA)
    members_df = join_group_stats(
        clustered_df.select("tag", "node", "component"),
        large_clusters_df,
        ["component"],
        "sets",
        "node",
    )
    shingles_df = materialize_table(
        load_shingles(members_df).join(members_df.drop("tag"), "node")
    )

    ranked_df = shingles_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("component").orderBy("tag"))
    )
    grouped_samples = ranked_df.filter(
        F.col("place") <= _CONSENSUS_SAMPLE_SIZE
    ).groupBy("component", "sets")
    samples_df = grouped_samples.agg(F.collect_list("payload").alias("voters"))
    centres_df = map_partitions(
        samples_df, _compute_consensus_sets, "component long, sets long, centre binary"
    )

    num_blocks_expr = f"(sets div {CROWD_SETS})"
    replicated_centres_df = centres_df.selectExpr(
        "component", "centre", f"explode(sequence(0, {num_blocks_expr} - 1)) AS block"
    )
    salted_df = shingles_df.withColumn("block", F.expr(f"pmod(tag, {num_blocks_expr})"))
    joined_df = salted_df.join(
        replicated_centres_df.hint("merge"), ["component", "block"]
    )
    pairs_df = joined_df.select("component", "node", "copies", "payload", "centre")
    near_centre_df = map_partitions(
        pairs_df,
        partial(_filter_near_centre, likeness),
        "component long, node long, copies long",
    )
    cliques_df = materialize_table(near_centre_df)

    aggregations = [
        F.min("node").alias("other"),
        F.sum("copies").alias("documents"),
        F.count("*").alias("sets"),
    ]
    with_stats_df = join_group_stats(
        cliques_df,
        cliques_df.groupBy("component").agg(*aggregations),
        ["component"],
        "sets",
        "node",
    )
    return with_stats_df.selectExpr(
        "node AS one", "other", "documents - copies AS links"
    ).filter("links > 0")
