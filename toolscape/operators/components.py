"""Connected components of graphs of any size and diameter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from toolscape.operators.grouping import find_duplicate_keys
from toolscape.operators.joins import lookup_join
from toolscape.sources.scratch import Stored, materialize, store


def cluster_by_shared_keys(
    df: DataFrame, id_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return ``id_col`` and ``cluster_id``, the minimum ID among rows transitively linked by shared keys.

    Rows that share a key value are represented by their minimum ID, the hub. The graph contains only
    edges between hubs, so a value shared by billions of rows adds a single node.
    """
    hub_cols = [f"_hub_{key}" for key in keys]
    with_hubs = df
    for key, hub_col in zip(keys, hub_cols):
        with_hubs = lookup_join(
            with_hubs,
            find_shared_keys(df, [key], id_col).withColumnRenamed("hub", hub_col),
            [key],
        )
    row_nodes = materialize(
        with_hubs.select(id_col, *hub_cols, coalesce(*hub_cols, id_col).alias("node"))
    )
    components = connected_components(
        row_nodes.select("node", explode(array(*hub_cols)))
    )
    return lookup_join(row_nodes, components, ["node"]).select(
        id_col, coalesce("label", "node").alias("cluster_id")
    )


def find_shared_keys(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the non-null keys shared by multiple rows, with each key's minimum row ID as ``hub``."""
    return find_duplicate_keys(df, keys, hub=F.min(id_col)).drop("occurrences")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``label``, the minimum node ID in its component.

    ``edges`` must have two bigint columns. Nodes with no edge to another node are omitted.

    Randomised contraction (Bögeholz, Brand and Todor, 2020) merges every node into the neighbour
    with the lowest hash. Each iteration removes a constant fraction of the nodes regardless of topology,
    so even a long chain takes O(log n) iterations. Contraction continues until no edges remain, so the
    graph never has to fit in a single task.
    """
    remaining_edges = _deduplicate_edges(edges.toDF("one", "other"))
    mappings = []
    while remaining_edges.row_count:
        mapping = store(
            _label_by_min_neighbour(remaining_edges.rows, seed=len(mappings))
        )
        remaining_edges = _deduplicate_edges(
            _relabel(_relabel(remaining_edges.rows, "one", mapping), "other", mapping)
        )
        mappings.append(mapping)
    if not mappings:
        return remaining_edges.rows.toDF("node", "label")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = store(_relabel(mapping.rows, "label", labels))
    min_nodes = labels.rows.groupBy("label").agg(F.min("node")).toDF("node", "label")
    return _relabel(labels.rows, "label", store(min_nodes))


def _deduplicate_edges(edges: DataFrame) -> Stored:
    ordered = edges.filter("one != other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return store(ordered.distinct())


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("one") < hash_node("other"), col("one")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("label")
    )


def _relabel(df: DataFrame, column: str, labels: Stored) -> DataFrame:
    lookup = labels.narrowed(labels.rows.toDF(column, "_new"))
    return (
        lookup_join(df, lookup, [column])
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )
