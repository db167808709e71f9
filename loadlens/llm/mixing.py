"""Build a training data mix that meets per-source word targets, distributed evenly across shuffled shards.

Each pass over a source is hashed into blocks, which gives the source an exact block quota. Quotas are split down a
binary tree over the shards: each node samples its left child's blocks without replacement, which is a multivariate
hypergeometric draw. This matches the distribution of a global block shuffle using only counts. Each shard then
takes a disjoint range of every source's permuted blocks and shuffles its rows locally.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.draws import SEED, random_key, uniform
from loadlens.llm.frames import named, pack, text_or_empty, unpack, with_start_offset
from loadlens.runtime import materialize_table

MAX_SOURCES = 100_000
BROADCAST_BLOCKS = 1_000_000
_MAX_FILLERS = 64
_PRIME = 2**31 - 1


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted and null sources."""
    lookup = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return F.coalesce(
        F.try_element_at(lookup.cast("map<string, double>"), F.col("source")),
        F.lit(float(default)),
    )


def repeating_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]), F.col("source_no") % len(weights)
    )


@dataclass(frozen=True)
class Mix:
    """The mixed ``rows`` and their per-source ``targets`` (``source``, ``source_size``, ``weight``, ``target``)."""

    rows: DataFrame
    targets: DataFrame


def _allocate_budget(
    sources: DataFrame, weight: Column, budget: float, max_passes: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap (water-filling).

    Sources saturate in order of cap / weight. Assuming all earlier sources are saturated gives each source a level:
    the words per unit of weight available to the rest. The redistribution converges to the maximum of these levels.
    """
    source_no = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sources.withColumn("source_no", source_no).withColumns(
        {
            "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
            "cap": F.col("source_size") * float(max_passes),
        }
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    words_left = budget - F.zeroifnull(F.sum("cap").over(preceding_window))
    weight_left = F.sum("weight").over(global_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    levels = weighted.withColumn(
        "level", F.when(F.col("weight") > 0, F.try_divide(words_left, weight_left))
    )
    level = F.zeroifnull(F.max("level").over(global_window))
    return levels.withColumn("target", F.least("cap", level * F.col("weight"))).drop(
        "cap", "level"
    )


def _join_source_stats(rows: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Broadcast join rows to their source's statistics, which have at most ``MAX_SOURCES`` rows."""
    lookup = F.broadcast(source_stats.withColumnRenamed("source", "known_source"))
    return rows.join(lookup, F.col("source").eqNullSafe(F.col("known_source"))).drop(
        "known_source"
    )


def _plan_partial_pass(units: DataFrame, passes: DataFrame) -> DataFrame:
    """Select the keys for each source's final, partial pass: all up to ``last_key``, plus the ``fillers`` after it.

    The remaining gap is filled greedily from the next few documents. The smallest skipped document is then added
    if it brings the total closer to the target.
    """
    partial_units = _join_source_stats(units, passes.filter("rest > 0"))
    offsets = with_start_offset(
        partial_units, F.col("size"), F.col("units"), by=["source_no"]
    )
    cutoffs = (
        offsets.filter("start + size <= rest")
        .groupBy("source_no")
        .agg(F.max("key").alias("last_key"))
    )
    rank = F.row_number().over(Window.partitionBy("source_no").orderBy("key"))
    overflow = (
        offsets.filter("start + size > rest")
        .withColumn("place", rank)
        .filter(F.col("place") <= _MAX_FILLERS)
    )
    candidates = F.sort_array(F.collect_list(F.struct("key", "size"))).alias("offers")
    fillers = """aggregate(
        offers,
        named_struct('gap', gap, 'keys', CAST(array() AS array<bigint>), 'spare', offers[0]),
        (state, offer) -> named_struct(
            'gap', if(offer.size <= state.gap, state.gap - offer.size, state.gap),
            'keys', if(offer.size <= state.gap, concat(state.keys, array(offer.key)), state.keys),
            'spare', if(offer.size > state.gap AND offer.size < state.spare.size, offer, state.spare)),
        state -> if(state.spare.size < 2 * state.gap, concat(state.keys, array(state.spare.key)), state.keys))"""
    gaps = overflow.groupBy("source_no").agg(
        candidates, F.expr("max(rest - start) AS gap")
    )
    return cutoffs.join(
        gaps.selectExpr("source_no", f"{fillers} AS fillers"), "source_no", "full"
    )


def _compute_quotas(
    units: DataFrame, targets: DataFrame, block_words: float
) -> DataFrame:
    """Compute each source's number of full passes, partial pass plan and total block quota."""
    whole_passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast(
        "int"
    )
    passes = targets.withColumn("whole_passes", whole_passes)
    passes = passes.withColumn("rest", F.expr("target - whole_passes * source_size"))
    block_counts = passes.join(
        _plan_partial_pass(units, passes), "source_no", "left"
    ).withColumns(
        {
            "pass_blocks": F.ceil(F.col("source_size") / block_words),
            "rest_blocks": F.ceil(F.col("rest") / block_words),
        }
    )
    return block_counts.withColumn(
        "quota", F.expr("whole_passes * pass_blocks + rest_blocks")
    ).filter("quota > 0")


def hypergeometric(successes: str, population: str, draws: str, key: str) -> str:
    """Build SQL that samples the number of ``successes`` in ``draws`` from a ``population`` without replacement.

    Uses the Gumbel-max trick, computing each count's log probability from that of the previous count. By
    Hoeffding's bound, counts outside the search radius have a probability below 1e-21.
    """
    mean = f"bigint(double({draws}) * {successes} / {population})"
    radius = f"bigint(5 * sqrt(least({draws}, {successes})) + 2)"
    lower_bound = (
        f"greatest(0L, {draws} + {successes} - {population}, {mean} - {radius})"
    )
    upper_bound = f"least({draws}, {successes}, {mean} + {radius})"
    score = f"walk.mass - ln(-ln({uniform('hypergeometric', key, 'n')}))"
    ratio = f"double({successes} - n) * ({draws} - n) / (n + 1) / ({population} - {successes} - {draws} + n + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('mass', 0D, 'best', named_struct('score', double('-inf'), 'n', {lower_bound})),
        (walk, n) -> named_struct(
            'mass', walk.mass + ln({ratio}), 'best', greatest(walk.best, named_struct('score', {score}, 'n', n))),
        walk -> walk.best.n)"""


def split_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Split each ``source_no``'s ``quota`` into ``blocks`` per ``shard``. Shard totals differ by at most one."""
    source_blocks = F.sort_array(
        F.collect_list(F.struct("source_no", F.col("quota").alias("blocks")))
    )
    nodes = quotas.agg(source_blocks.alias("urn")).selectExpr(
        "0 AS shard", f"{shards} AS width", "urn"
    )
    total = "aggregate(urn.blocks, 0L, (total, blocks) -> total + blocks)"
    key = random_key("split", "shard", "width", "ball.source_no", seed=seed)
    # Track how many blocks the left child still needs after sampling from each source.
    remaining_draws = f"""aggregate(
        urn,
        named_struct('pool', {total}, 'wanted', array({total} * (width div 2) div width)),
        (state, ball) -> named_struct('pool', state.pool - ball.blocks, 'wanted', concat(state.wanted, array(
            element_at(state.wanted, -1)
                - {hypergeometric("ball.blocks", "state.pool", "element_at(state.wanted, -1)", key)}))),
        state -> state.wanted)"""

    def build_child(shard: str, width: str, blocks: str) -> str:
        counts = f"transform(urn, (ball, i) -> named_struct('source_no', ball.source_no, 'blocks', {blocks}))"
        return f"named_struct('shard', int({shard}), 'width', int({width}), 'urn', filter({counts}, b -> b.blocks > 0))"

    left = build_child("shard", "width div 2", "wanted[i] - wanted[i + 1]")
    right = build_child(
        "shard + width div 2",
        "width - width div 2",
        "ball.blocks - wanted[i] + wanted[i + 1]",
    )
    for depth in range((shards - 1).bit_length()):
        if depth and depth % 8 == 0:
            nodes = nodes.repartition(1 << depth // 2, "shard")
        sampled = nodes.selectExpr("*", f"{remaining_draws} AS wanted")
        nodes = sampled.selectExpr(
            f"inline(filter(array({left}, {right}), node -> size(node.urn) > 0))"
        )
    return nodes.selectExpr("shard", "inline(urn)")


def _assign_blocks_to_shards(shard_quotas: DataFrame, seed: int) -> DataFrame:
    """Map each block to a shard. Multiplying by a prime larger than the quota permutes a source's block numbers."""
    ranges = shard_quotas.selectExpr(
        "*",
        "sum(blocks) OVER (PARTITION BY source_no ORDER BY shard) AS stop",
        "sum(blocks) OVER (PARTITION BY source_no) AS quota",
    )
    ranks = ranges.repartition("shard").selectExpr(
        "*", "explode(sequence(stop - blocks, stop - 1)) AS rank"
    )
    shift = f"pmod({random_key('shift', 'source_no', seed=seed)}, quota)"
    return ranks.selectExpr(
        "source_no", f"(rank * {_PRIME} + {shift}) % quota AS block", "shard"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    size: Column | None = None,
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id", "text"),
    share: float = 1.0,
    max_passes: float = 3,
    words_per_shard: int = 1 << 25,
    min_shards: int = 32,
    blocks_per_shard: int = 256,
    seed: int = SEED,
) -> Mix:
    """Sample whole documents, splitting a budget of ``share`` times the total word count across sources by ``weight``.

    ``weight`` is an expression over a source's ``source``, ``source_no`` and ``source_size``. ``size`` is a
    per-document expression that defaults to the word count of ``text``. Each source gets at most ``max_passes``
    passes and ends within half a document of its target. The output has one row per document occurrence, with its
    ``shard``, ``slot`` (position in the shard) and ``pass_no``, which overwrite existing columns of those names.
    Sampling hashes the seed and ``key_cols``, so results are deterministic regardless of partitioning.

    Null is treated as a separate source. Null and negative sizes and weights count as 0, and a source with no words
    or zero weight contributes no rows. Duplicate rows all count and are included or excluded together. Empty input
    produces an empty mix. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    rows = pack(
        docs,
        source=named(source_col).cast("string"),
        size=F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        ),
        key=F.xxhash64(F.lit(seed), *map(named, key_cols)),
    )
    units = materialize_table(
        rows.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    sources = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("units")
    )
    source_count, total_words = sources.selectExpr(
        "count(*)", "nvl(sum(source_size), 0)"
    ).first()
    if source_count > MAX_SOURCES:
        raise ValueError(f"Found more than {MAX_SOURCES} sources.")
    budget = float(share * total_words)
    shards = max(min_shards, math.ceil(budget / words_per_shard))
    max_blocks = shards * blocks_per_shard + source_count * math.ceil(max_passes)
    if max_blocks >= _PRIME:
        raise ValueError(
            "Too many blocks: choose larger shards or fewer blocks per shard."
        )

    targets = materialize_table(_allocate_budget(sources, weight, budget, max_passes))
    quotas = materialize_table(
        _compute_quotas(units, targets, max(budget / (shards * blocks_per_shard), 1.0))
    )
    shard_map = _assign_blocks_to_shards(
        materialize_table(split_quotas(quotas, shards, seed)), seed
    )

    copies = "whole_passes + if(key <= last_key OR array_contains(fillers, key), 1, 0)"
    sampled = _join_source_stats(rows, quotas).selectExpr(
        "*", f"posexplode(array_repeat(0, {copies})) AS (pass_no, _)"
    )
    block = "pass_no * pass_blocks + pmod(xxhash64(key, pass_no), if(pass_no < whole_passes, pass_blocks, rest_blocks))"
    keyed = sampled.selectExpr(
        "row", "key", "source_no", "pass_no", f"{block} AS block"
    )
    joined = keyed.join(
        F.broadcast(shard_map) if max_blocks <= BROADCAST_BLOCKS else shard_map,
        ["source_no", "block"],
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("pass_no", "source_no", "key")
    )
    mixed = joined.repartitionById(shards, "shard").withColumn(
        "slot", F.row_number().over(shard_window) - 1
    )
    return Mix(
        unpack(mixed, "shard", "slot", "pass_no"),
        targets.select("source", "source_size", "weight", "target"),
    )
