"""Locate corruption in replicas of a web archive by comparing Merkle trees.

Each file has its own tree. The leaves are records, each parent of the leaves covers the records that start in
one byte range, and each higher level merges adjacent ranges. A tree is a small table, so each site can hash
its replica locally and transfer only the trees.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    try_element_at,
    when,
)

from toolscape.operators.columns import union_all
from toolscape.operators.joins import lookup_join
from toolscape.sources.scratch import Stored, materialize, store

_NODE_KEYS = ["file", "offset"]
_RECORD_COLUMNS = [*_NODE_KEYS, "length", "sha256", "target_uri"]
_CONTENT_KEYS = ["replica", "file", "sha256"]
# Matches the sentinel leaf that marks the offset where a file became unreadable.
_IS_TRUNCATED = "(length IS NULL)"


@dataclass(frozen=True)
class MerkleTrees:
    """One DataFrame per level, leaves to roots, with ``replica``, ``file``, ``offset``, ``parent`` and ``hash``."""

    replicas: list[str]
    levels: list[DataFrame]


def build_trees(
    replicas: Mapping[str, DataFrame], range_bytes: int = 2**18, fanout: int = 64
) -> MerkleTrees:
    """Build Merkle trees of equal height from the ``record_digests`` of each named replica.

    A node aggregates at most ``fanout`` children, or the records in ``range_bytes`` bytes, so a very large file
    does not become a hot key.
    """
    if fanout < 2 or range_bytes < 1 or not replicas:
        raise ValueError(
            "Trees need a replica, a positive range and a fan-out of at least 2"
        )
    leaf_hash = sha2(
        concat_ws(" ", lit("record"), "offset", "length", "sha256"), 256
    ).alias("hash")
    leaves = (
        records.select(
            lit(name).alias("replica"),
            *_RECORD_COLUMNS,
            leaf_hash,
            expr(f"IF({_IS_TRUNCATED}, 0L, 1L) AS n_records"),
        )
        for name, records in replicas.items()
    )
    nodes = materialize(union_all(leaves))
    max_offset = nodes.agg(F.max("offset")).first()[0] or 0
    levels, range_width = [], range_bytes
    while True:
        levels.append(
            nodes.withColumn("parent", col("offset") - col("offset") % range_width)
        )
        child_hashes = sort_array(collect_list(struct("offset", "hash")))["hash"]
        by_parent = levels[-1].groupBy("replica", "file", "parent")
        parent_nodes = by_parent.agg(
            sha2(concat_ws(" ", lit("range"), child_hashes), 256), F.sum("n_records")
        )
        nodes = materialize(
            parent_nodes.toDF("replica", *_NODE_KEYS, "hash", "n_records")
        )
        if range_width > max_offset:
            return MerkleTrees(list(replicas), [*levels, nodes])
        range_width *= fanout


def compare_roots(trees: MerkleTrees) -> DataFrame:
    """Return the ``root`` hash and ``n_records`` per ``replica`` and ``file``; both are null for a missing file."""
    return _with_expected_version(trees.levels[-1], trees.replicas).selectExpr(
        "replica", "file", "own.hash AS root", "own.n_records"
    )


def find_corrupt_records(trees: MerkleTrees) -> DataFrame:
    """Find the records that differ between replicas, descending only into subtrees with mismatched hashes.

    Returns ``replica``, ``file``, ``status``, ``offset``, ``length`` and ``target_uri``. The expected record at
    an offset is chosen by majority vote, with ties going to the replica listed first. The status is ``altered``,
    ``missing`` or ``unexpected``, or ``displaced`` if the record is intact at another offset in the file, for
    example after bytes were inserted or deleted.

    A truncated file also gets an ``unreadable`` row at the truncation offset and is excluded from voting from
    there on. At earlier offsets it loses ties to fully read files, because corruption can start before the point
    where it is detected.
    """
    frontier = trees.levels[-1]
    for level in reversed(trees.levels[:-1]):
        mismatched_parents = _find_mismatched_nodes(frontier, trees.replicas).toDF(
            "file", "parent"
        )
        frontier = lookup_join(level, mismatched_parents, ["file", "parent"], "semi")
    truncations = store(
        trees.levels[0].filter(_IS_TRUNCATED).select("replica", *_NODE_KEYS)
    )
    with_expected = _with_expected_version(
        frontier.filter(f"NOT {_IS_TRUNCATED}"), trees.replicas, truncations
    )
    mismatches = with_expected.filter("own.hash IS DISTINCT FROM expected.hash")
    status = (
        when(col("own_unmatched") & col("expected_unmatched"), "altered")
        .when(col("own_unmatched"), "unexpected")
        .when(col("expected_unmatched"), "missing")
        .when(isnotnull("expected"), "displaced")
    )
    record = when(col("status") == "unexpected", col("own")).otherwise(col("expected"))
    return (
        _with_unmatched(materialize(mismatches.drop("held")))
        .withColumn("status", status)
        .withColumn("record", record)
        .filter("status IS NOT NULL")
        .select(
            "replica", "file", "status", "offset", "record.length", "record.target_uri"
        )
        .unionByName(
            truncations.rows.withColumn("status", lit("unreadable")),
            allowMissingColumns=True,
        )
    )


def audit_replicas(replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Join ``find_corrupt_records`` with ``compare_roots``, adding one ``intact`` row per uncorrupted file.

    All records of a deleted or emptied file are reported as missing. Duplicate records are distinguished by
    offset, long records are hashed in full, and extra columns are ignored. The result is empty if no replica
    has any records.
    """
    trees = build_trees(replicas)
    roots = materialize(compare_roots(trees))
    corrupt_records = materialize(find_corrupt_records(trees))
    join_keys = ["replica", "file"]
    intact = lookup_join(
        roots.filter("root IS NOT NULL"),
        corrupt_records.select(*join_keys).distinct(),
        join_keys,
        "anti",
    )
    return union_all(
        [
            intact.withColumn("status", lit("intact")),
            lookup_join(corrupt_records, roots, join_keys),
        ]
    )


def _find_mismatched_nodes(nodes: DataFrame, replicas: list[str]) -> DataFrame:
    all_match = (count("*") == len(replicas)) & (F.min("hash") == F.max("hash"))
    return (
        nodes.groupBy(*_NODE_KEYS)
        .agg(all_match.alias("agreed"))
        .filter("NOT agreed")
        .select(*_NODE_KEYS)
    )


def _with_unmatched(mismatches: DataFrame) -> DataFrame:
    """Flag ``own`` and ``expected`` records whose digest count differs between the actual and expected file."""
    digests = mismatches.selectExpr(
        "replica",
        "file",
        "stack(2, own.sha256, 1, expected.sha256, -1) AS (sha256, side)",
    )
    balanced = store(
        digests.groupBy(*_CONTENT_KEYS)
        .agg((F.sum("side") == 0).alias("balanced"))
        .filter("balanced")
    )
    for side in ("own", "expected"):
        joined = lookup_join(
            mismatches.withColumn("sha256", col(side)["sha256"]),
            balanced,
            _CONTENT_KEYS,
        )
        is_unmatched = isnotnull(side) & isnull("balanced")
        mismatches = joined.withColumn(f"{side}_unmatched", is_unmatched).drop(
            "sha256", "balanced"
        )
    return mismatches


def _with_expected_version(
    nodes: DataFrame, replicas: list[str], truncations: Stored | None = None
) -> DataFrame:
    """Return one row per node and replica, with its ``own`` version and the ``expected`` one by majority vote.

    A replica that lacks a node votes for its absence, unless ``truncations`` shows that its file became
    unreadable at or before that offset.
    """
    version_map = map_from_entries(
        collect_list(
            struct("replica", struct(*nodes.drop("replica", *_NODE_KEYS).columns))
        )
    )
    versions = [try_element_at("held", lit(name)) for name in replicas]
    by_node, stop_offsets = nodes.groupBy(*_NODE_KEYS).agg(version_map.alias("held")), [
        lit(None)
    ] * len(replicas)
    if truncations and truncations.row_count:
        by_file = truncations.rows.groupBy("file").agg(
            expr("map_from_entries(collect_list((replica, offset))) AS stops")
        )
        by_node = lookup_join(by_node, by_file, ["file"])
        stop_offsets = [try_element_at("stops", lit(name)) for name in replicas]
    vote_weights = [
        when(col("offset") >= stop_offset, 0).otherwise(1)
        for stop_offset in stop_offsets
    ]

    def build_sort_key(index: int, version: Column) -> Column:
        support = sum(
            version["hash"].eqNullSafe(other["hash"]).cast("int") * w
            for other, w in zip(versions, vote_weights)
        )
        is_complete = stop_offsets[index].isNull().alias("whole")
        priority = lit(-index).alias("trust")
        return struct(
            support.alias("support"), is_complete, priority, version.alias("version")
        )

    expected = array_max(
        array(*(build_sort_key(i, version) for i, version in enumerate(versions)))
    )["version"]
    by_node = by_node.withColumn("expected", expected).drop("stops")
    exploded = by_node.withColumn("replica", explode(lit(replicas)))
    return exploded.withColumn("own", try_element_at("held", col("replica")))
