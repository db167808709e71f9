"""An unpruned decision tree over string features, with exact entropy-based splits.

Rows are first aggregated into counts per combination of feature values. Nodes with many combinations are
split level by level using cumulative counts. The subtree of each smaller node is built in a single task.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numeric import arg_max
from loadlens.functions.sql import array, array_over, quote, text
from loadlens.models.examples import MAX_CLASSES
from loadlens.operators.joins import broadcast_if_small, union_by_name
from loadlens.operators.ordering import with_ordered_stats
from loadlens.operators.selection import drop_incomplete
from loadlens.runtime import collect_bounded, materialize, ship_package

SUBTREE_COMBINATIONS = 50_000
_TIE_TOLERANCE = 1e-12
_NODE_SCHEMA = (
    "node_path string, feature_no int, threshold string, counts array<bigint>"
)


def _bits(counts: np.ndarray) -> np.ndarray:
    """Return the entropy multiplied by the row count, given class counts along the last axis."""
    total = counts.sum(axis=-1)
    return total * np.log2(np.maximum(total, 1)) - (
        counts * np.log2(np.maximum(counts, 1))
    ).sum(axis=-1)


def _weighted_entropy_sql(counts: Sequence[str]) -> str:
    total = f"({' + '.join(counts)})"
    return f"({' - '.join(f'{count} * log2(greatest({count}, 1))' for count in [total, *counts])})"


def _find_best_split(codes: np.ndarray, counts: np.ndarray) -> tuple[int, int] | None:
    """Return the best split's feature index and inclusive threshold code, or None if the node is a leaf.

    ``codes`` holds the node's ordinal-encoded feature combinations and ``counts`` their class counts.
    """
    total, candidates = counts.sum(axis=0), []
    for feature_no, column in enumerate(codes.T):
        order = column.argsort()
        boundaries = np.flatnonzero(np.diff(column[order]))
        left_counts = counts[order].cumsum(axis=0)[boundaries]
        split_entropy = (_bits(left_counts) + _bits(total - left_counts)) / total.sum()
        candidates.append(
            np.column_stack(
                [
                    split_entropy,
                    np.full(len(boundaries), feature_no),
                    column[order[boundaries]],
                ]
            )
        )
    split_entropy, feature_nos, threshold_codes = np.vstack(candidates).T
    if not len(split_entropy) or np.count_nonzero(total) == 1:
        return None
    best_index = (split_entropy <= split_entropy.min() + _TIE_TOLERANCE).argmax()
    return int(feature_nos[best_index]), int(threshold_codes[best_index])


def _grow_subtree(combinations: pd.DataFrame) -> pd.DataFrame:
    """Build the subtree for one node's feature combinations and return all its nodes, including the root."""
    values, codes = zip(
        *(
            np.unique(column, return_inverse=True)
            for column in np.stack(combinations["inputs"]).T
        )
    )
    stack = [
        (
            combinations["node_path"].iat[0],
            np.column_stack(codes),
            np.stack(combinations["counts"]),
        )
    ]
    nodes = []
    while stack:
        path, codes, counts = stack.pop()
        if split := _find_best_split(codes, counts):
            feature_no, threshold_code = split
            nodes.append(
                (
                    path,
                    feature_no,
                    values[feature_no][threshold_code],
                    counts.sum(axis=0),
                )
            )
            is_left = codes[:, feature_no] <= threshold_code
            stack += [
                (f"{path}L", codes[is_left], counts[is_left]),
                (f"{path}R", codes[~is_left], counts[~is_left]),
            ]
        else:
            nodes.append((path, None, None, counts.sum(axis=0)))
    nodes_pdf = pd.DataFrame(
        nodes, columns=["node_path", "feature_no", "threshold", "counts"]
    )
    return nodes_pdf.astype({"feature_no": "Int32"})


def _split_level(combinations: DataFrame, num_classes: int) -> DataFrame:
    """Return the best split for each node. Every node must have at least two feature combinations."""
    count_cols = [f"count_{i}" for i in range(num_classes)]
    value_counts_df = materialize(
        combinations.selectExpr(
            "node_path", "counts", "posexplode(inputs) AS (feature_no, threshold)"
        )
        .groupBy("node_path", "feature_no", "threshold")
        .agg(
            *(
                F.expr(f"sum(counts[{i}]) AS {name}")
                for i, name in enumerate(count_cols)
            )
        )
    )
    total_cols = [f"{name}_total" for name in count_cols]
    left_entropy = _weighted_entropy_sql([f"{name}_running" for name in count_cols])
    right_entropy = _weighted_entropy_sql(
        [f"({name}_total - {name}_running)" for name in count_cols]
    )
    candidates_df = materialize(
        with_ordered_stats(
            value_counts_df, ["threshold"], ["node_path", "feature_no"], sums=count_cols
        )
        .where("position < group_rows - 1")
        .selectExpr(
            "node_path",
            f"struct(feature_no, threshold, {array(total_cols)} AS counts) AS split",
            f"({left_entropy} + {right_entropy}) / ({' + '.join(total_cols)}) AS remaining",
        )
    )
    min_entropy_df = broadcast_if_small(
        candidates_df.groupBy("node_path").agg(F.expr("min(remaining) AS least"))
    )
    tied_df = candidates_df.join(min_entropy_df, "node_path").where(
        f"remaining <= least + {_TIE_TOLERANCE}D"
    )
    return (
        tied_df.groupBy("node_path")
        .agg(F.expr("min(split) AS split"))
        .select("node_path", "split.*")
    )


def _grow(combinations: DataFrame, num_classes: int) -> DataFrame:
    """Split large nodes level by level, then build each remaining subtree in a single task."""
    agg_exprs = (
        F.expr("count(*) AS size"),
        F.expr(array_over("sum(counts[{i}])", num_classes) + " AS counts"),
    )
    is_pure = "size(array_remove(counts, 0L)) = 1"
    child_path_expr = (
        "concat(node_path, if(inputs[feature_no] <= threshold, 'L', 'R')) AS node_path"
    )
    upper_node_dfs = []
    subtree_input_dfs = []
    pending_df = combinations
    while True:
        large_nodes_df = broadcast_if_small(
            pending_df.groupBy("node_path")
            .agg(*agg_exprs)
            .where(f"size > {SUBTREE_COMBINATIONS}")
        )
        if large_nodes_df.isEmpty():
            break
        subtree_input_dfs.append(
            pending_df.join(large_nodes_df, "node_path", "left_anti")
        )
        impure_df = pending_df.join(
            large_nodes_df.where(f"NOT {is_pure}"), "node_path", "left_semi"
        )
        splits_df = broadcast_if_small(_split_level(impure_df, num_classes))
        upper_node_dfs += [splits_df, large_nodes_df.where(is_pure).drop("size")]
        pending_df = materialize(
            impure_df.join(splits_df.drop("counts"), "node_path").selectExpr(
                child_path_expr, "inputs", "counts"
            )
        )
    ship_package(combinations.sparkSession)
    return union_by_name(
        [
            union_by_name([*subtree_input_dfs, pending_df])
            .groupBy("node_path")
            .applyInPandas(_grow_subtree, _NODE_SCHEMA),
            *upper_node_dfs,
        ]
    )


def grow_rule_tree(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit a tree and return one row per node with its path from the root ``T``, split and class ``counts``.

    Values up to and including the threshold go to the left child. Ties are broken by the earlier feature,
    then the lower threshold. A node is a leaf only if it is pure or cannot be split.
    """
    complete_df = drop_incomplete(df, [*features, label], keep=())
    counts_df = materialize(
        complete_df.groupBy(*features, label).agg(F.expr("count(*) AS _rows"))
    )
    classes = sorted(
        row[0]
        for row in collect_bounded(
            counts_df.select(label).distinct(), MAX_CLASSES, "classes"
        )
    ) or [""]
    counts_expr = array(
        f"sum(if({quote(label)} = {text(value)}, _rows, 0))" for value in classes
    )
    inputs_expr = F.expr(f"{array(map(quote, features))} AS inputs")
    combinations = counts_df.groupBy(inputs_expr).agg(
        F.expr(f"{counts_expr} AS counts"), F.expr("'T' AS node_path")
    )

    class_counts = [f"counts[{i}]" for i in range(len(classes))]
    class_names = array(map(text, classes))
    return _grow(combinations, len(classes)).selectExpr(
        "node_path",
        f"get({array(map(text, features))}, feature_no) AS feature",
        "threshold",
        f"{' + '.join(class_counts)} AS row_count",
        f"{_weighted_entropy_sql(class_counts)} / ({' + '.join(class_counts)}) AS entropy",
        f"{class_names}[{arg_max('counts')}] AS predicted",
        "array_max(counts) AS correct",
        f"map_from_arrays({class_names}, counts) AS counts",
    )


def rule_lines(nodes_df: DataFrame) -> DataFrame:
    """Format the tree as indented if/else rules, with one ``line`` per node in depth-first order."""
    branch_expr = "CASE right(node_path, 1) WHEN 'L' THEN 'then ' WHEN 'R' THEN 'else ' ELSE '' END"
    split_expr = """format_string('if %s <= "%s"', feature, threshold)"""
    leaf_expr = """format_string('predict "%s" (%d of %d rows)', predicted, correct, row_count)"""
    line_expr = f"concat(repeat('  ', length(node_path) - 1), {branch_expr}, if(feature IS NULL, {leaf_expr}, {split_expr}))"
    return nodes_df.orderBy("node_path").selectExpr(f"{line_expr} AS line")


def leaf_predictions(nodes_df: DataFrame, model_name: str) -> DataFrame:
    """Return the training predictions per leaf and actual class, with row counts in ``copies``."""
    leaves_df = nodes_df.where("feature IS NULL")
    predictions_df = leaves_df.selectExpr(
        f"{text(model_name)} AS model_name",
        "predicted",
        "explode(counts) AS (actual, copies)",
    )
    return predictions_df.where("copies > 0")
