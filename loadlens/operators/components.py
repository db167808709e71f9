"""Connected components of an edge list, computed separately for each ``group_no``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.draws import random_key
from loadlens.operators.batches import map_tasks
from loadlens.operators.joins import join_group_stats
from loadlens.runtime import materialize

LOCAL_EDGES = 1_000_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair and return every element's new root, the smallest in its set.

    ``roots`` must hold each element's current root. It may be mutated and should not be reused.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
    return roots


def find_roots(parents: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Return the roots of ``elements``, applying path compression to their entries in ``parents`` in place."""
    roots = parents[elements]
    while ((ancestors := parents[roots]) != roots).any():
        parents[elements] = roots = ancestors
    return roots


def _label_group(table: pa.Table) -> Iterator[pa.RecordBatch]:
    nodes, endpoints = np.unique(
        [table["one"].to_numpy(), table["other"].to_numpy()], return_inverse=True
    )
    roots = union_pairs(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    yield pa.record_batch(
        {
            "group_no": pa.repeat(table["task_no"][0], len(nodes)),
            "node": nodes,
            "component": nodes[roots],
        }
    )


def connected_components(
    edges: DataFrame, num_groups: int = 1, level: int = 0
) -> DataFrame:
    """Label each ``node`` of the edges (``one``, ``other``) with its ``component``, a representative node id.

    While there are too many edges for one task, nodes that select the same neighbour by random priority
    are contracted into one (Łącki, Mirrokni and Włodarczyk 2018). Each contraction level shrinks the graph by a
    constant factor, regardless of its diameter.
    """
    edges = materialize(edges.filter("one != other"))
    if edges.count() <= LOCAL_EDGES:
        schema = "group_no int, node bigint, component bigint"
        return map_tasks(
            edges.withColumnRenamed("group_no", "task_no"),
            num_groups,
            _label_group,
            schema,
        )

    def priority_sql(node: str) -> str:
        return f"named_struct('rank', {random_key(f'contraction {level}', node)}, 'node', {node})"

    adjacency = edges.selectExpr(
        "group_no", "stack(2, one, other, other, one) AS (node, neighbour)"
    )
    leader_agg = f"min(least({priority_sql('node')}, {priority_sql('neighbour')})).node AS picked"
    leaders = materialize(
        adjacency.groupBy("group_no", "node").agg(
            F.expr(leader_agg), F.expr("count(*) AS degree")
        )
    )

    contracted = edges
    for src_col, dst_col in (("one", "other"), ("other", "one")):
        keyed_edges = contracted.withColumnRenamed(src_col, "node")
        joined = join_group_stats(
            keyed_edges, leaders, ["group_no", "node"], size="degree", spread_by=dst_col
        )
        contracted = joined.selectExpr(
            "group_no", f"picked AS {src_col}", dst_col
        ).distinct()
    undirected = contracted.selectExpr(
        "group_no", "least(one, other) AS one", "greatest(one, other) AS other"
    )
    labels = connected_components(undirected.distinct(), num_groups, level + 1)
    return _relabel(leaders, "picked", labels, spread_by="node").selectExpr(
        "group_no", "node", "picked AS component"
    )


def _relabel(
    df: DataFrame, column: str, components: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Isolated nodes keep their own id."""
    node_counts = df.groupBy("group_no", column).agg(F.expr("count(*) AS _uses"))
    lookup = node_counts.join(
        components.withColumnRenamed("node", column), ["group_no", column], "left"
    )
    joined = join_group_stats(
        df, lookup, ["group_no", column], size="_uses", spread_by=spread_by
    )
    return joined.withColumn(column, F.coalesce("component", column)).select(
        *df.columns
    )
