"""Probabilistic record linkage with frequency-based match weights.

When two rows agree on a value that occurs in one of every 2^b rows, the agreement has a match weight of b bits
(Fellegi and Sunter, 1969). A rare price is therefore strong evidence of a match, while a price of 0 is very weak.
The weights are estimated from the data instead of being set by hand.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from toolscape.limits import max_task_rows, num_sort_partitions
from toolscape.operators.components import find_shared_keys
from toolscape.operators.grouping import find_duplicate_keys
from toolscape.operators.joins import hot_key_condition, lookup_join
from toolscape.sources.scratch import materialize, store

# Added to the row count when estimating frequencies, because every value looks common in a very small dataset.
_SMOOTHING_ROWS = 32


def build_match_edges(
    candidates: DataFrame, population: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build (``node``, ``hub``) edges between nodes in the same ``block`` whose match weight reaches ``needed_bits``.

    ``candidates`` must contain ``node``, ``block``, ``needed_bits`` and ``columns``, with any number of rows per node.
    Value frequencies come from ``population``. A match key is a set of values whose total weight reaches the
    threshold. Rows that share one all match, so each is linked to their minimum node. This connects the same nodes
    as pairwise scoring, at a cost linear in the block size. Each row has many match keys, so they are generated
    and compared within the block's partition, unless the block is too large for a single task.
    """
    spark = candidates.sparkSession
    match_cols = ["proof", "block"]
    hashed = candidates.select(
        "node", "block", "needed_bits", _fingerprints(columns).alias("values")
    )
    with_ids = materialize(
        hashed.distinct().withColumn("row", monotonically_increasing_id())
    )
    weighted = store(_with_match_weights(with_ids, population, columns).drop("row"))
    max_keys_per_row = math.comb(len(columns), len(columns) // 2)
    is_hot_block = hot_key_condition(
        weighted.rows, ["block"], max_task_rows(spark) // max_keys_per_row
    )

    small_blocks = weighted.rows.filter(~is_hot_block & isnotnull("block"))
    small_blocks = small_blocks.repartition(
        num_sort_partitions(spark, weighted.row_count * max_keys_per_row), "block"
    )
    window = Window.partitionBy(*match_cols)
    match_stats = {
        "hub": F.min("node").over(window),
        "claimants": count("*").over(window),
    }
    small_block_edges = (
        _build_match_keys(small_blocks, len(columns))
        .withColumns(match_stats)
        .filter("claimants > 1")
    )
    hot_block_keys = materialize(
        _build_match_keys(weighted.rows.filter(is_hot_block), len(columns))
    )
    hot_block_edges = lookup_join(
        hot_block_keys,
        find_shared_keys(hot_block_keys, match_cols, "node"),
        match_cols,
        "inner",
    )
    return small_block_edges.select("node", "hub").union(
        hot_block_edges.select("node", "hub")
    )


def _fingerprints(columns: Sequence[str]) -> Column:
    """Hash each non-null value together with its column name, and return the hashes as an array."""
    return array_compact(
        array(*(when(isnotnull(name), xxhash64(lit(name), name)) for name in columns))
    )


def _with_match_weights(
    df: DataFrame, population: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``values`` (at most one per column) with ``clues``, a sorted array of (``value``, ``bits``) structs."""
    frequencies = find_duplicate_keys(
        population.select(explode(_fingerprints(columns)).alias("value")), ["value"]
    )
    # A value matters only if two rows agree on it, so assume it occurs at least twice.
    weight = log2(
        (population.count() + _SMOOTHING_ROWS) / coalesce("occurrences", lit(2))
    )
    return (
        lookup_join(
            df.withColumn("value", explode("values")),
            frequencies.filter("occurrences > 2"),
            ["value"],
        )
        .groupBy(*df.drop("values").columns)
        .agg(
            sort_array(collect_list(struct("value", weight.alias("bits")))).alias(
                "clues"
            )
        )
    )


def _build_match_keys(weighted: DataFrame, num_columns: int) -> DataFrame:
    """Return one row per minimal subset of ``clues`` that reaches ``needed_bits``, with its hash as ``proof``."""

    def build_subset_exprs(field: str) -> list[str]:
        return [
            f"IF(bit_get(subset, {i}) = 1, get(clues, {i}).{field}, NULL)"
            for i in range(num_columns)
        ]

    total_weight = " + ".join(
        f"zeroifnull({weight})" for weight in build_subset_exprs("bits")
    )
    return (
        weighted.selectExpr(
            "*", "explode(sequence(1, (1 << size(clues)) - 1)) AS subset"
        )
        .selectExpr(
            "*",
            f"{total_weight} AS total",
            f"least(NULL, {', '.join(build_subset_exprs('bits'))}) AS weakest",
        )
        .filter("total >= needed_bits AND total - weakest < needed_bits")
        .selectExpr(
            "node",
            "block",
            f"xxhash64({', '.join(build_subset_exprs('value'))}) AS proof",
        )
    )
