"""Exact deduplication using a three-stage salted aggregation, so that frequent texts do not skew a single task.

Each task first aggregates the identical texts in its own partition. One shuffle then merges the groups by digest
and salt, and a final stage combines the per-salt winners. The full text is part of the grouping key in all three
stages, so the digest only affects partitioning and a hash collision cannot produce a false duplicate.

Only frequent digests get more than one salt. All other groups are complete after the second stage, so nearly
all texts are shuffled only once.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.sql import quote
from loadlens.llm.frames import named, text_or_empty, unpack
from loadlens.runtime import materialize_table

MAX_SALTED_DIGESTS = 1_000_000


def _salt_counts(df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return salt counts for skewed digests. There are fewer than ``MAX_SALTED_DIGESTS``, so they are broadcast."""
    rows_per_salt = max(rows_per_salt, math.ceil(df.count() / MAX_SALTED_DIGESTS))
    salt_counts = df.groupBy("digest").agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    return F.broadcast(materialize_table(salt_counts.filter("salts > 1")))


def _merge_within_salts(df: DataFrame, salt: Column) -> DataFrame:
    """Group duplicates within each salt. Spark's partial and final aggregations form stages one and two."""
    salted = df.withColumn("salt", salt.cast("int"))
    grouped = salted.groupBy("digest", "salt", "content").agg(
        F.collect_list("member").alias("members")
    )
    return grouped.withColumns(
        {
            "winner": F.array_max("members.rank"),
            "group_size": F.size("members").cast("long"),
        }
    )


def _combine_salts(salted_groups: DataFrame) -> DataFrame:
    """Aggregate only the winners and counts across salts, then join the result back to each salt (stage three)."""
    group_stats = salted_groups.groupBy("digest", "content").agg(
        F.max(F.struct("winner", "salt")).alias("best"),
        F.sum("group_size").alias("group_size"),
        F.collect_list("salt").alias("salts"),
    )
    stats_by_salt = group_stats.selectExpr(
        "digest",
        "content",
        "group_size",
        "best.winner",
        "best.salt AS winning_salt",
        "explode(salts) AS salt",
    )
    return salted_groups.drop("winner", "group_size").join(
        stats_by_salt, ["digest", "salt", "content"]
    )


def mark_duplicates(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    rows_per_salt: int = 128,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing any columns of those names.

    Among rows with the same text, only the one with the largest id is marked as kept. Null ids rank lowest. Ties
    are broken by a hash of the other columns, and only one of several identical rows is kept. A null text matches
    the empty string but is returned as null. Texts of any length are compared in full. Empty input returns no rows.
    """
    content = text_or_empty(text_col)
    # The text is stored once per group, so each member only records whether its text was null.
    text_placeholder = F.when(named(text_col).isNotNull(), F.lit(""))
    row = F.struct(*map(named, docs.columns)).withField(
        quote(text_col), text_placeholder
    )
    rank = F.struct(
        named(id_col).alias("id"), F.xxhash64(F.to_json(row)).alias("tie_break")
    )
    member = F.struct(rank.alias("rank"), row.alias("row"))
    hashed = docs.select(
        digest(content).alias("digest"),
        content.alias("content"),
        member.alias("member"),
    )

    skewed_digests = _salt_counts(hashed, rows_per_salt)
    unsalted = _merge_within_salts(
        hashed.join(skewed_digests, "digest", "left_anti"), F.lit(0)
    ).withColumn("winning_salt", F.lit(0))
    salted = _merge_within_salts(
        hashed.join(skewed_digests, "digest"), F.spark_partition_id() % F.col("salts")
    )
    groups = unsalted.unionByName(_combine_salts(materialize_table(salted)))

    winner_index_expr = "if(salt = winning_salt, array_position(members.rank, winner) - 1, -1) AS winning_place"
    resolved_groups = groups.selectExpr(
        "content", "members", "winner.id AS keep_id", "group_size", winner_index_expr
    )
    members = resolved_groups.selectExpr("*", "posexplode(members) AS (place, member)")
    text = F.when(F.col("member.row")[text_col].isNotNull(), F.col("content"))
    output_cols = {
        "row": F.col("member.row").withField(quote(text_col), text),
        "kept": F.expr("place = winning_place"),
    }
    return unpack(members.withColumns(output_cols), "keep_id", "group_size", "kept")
