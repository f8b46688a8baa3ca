"""Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the thresholds sum
to ``distance - m + 1``. Two fingerprints within the distance are then within the threshold on at least one
partition (Qin et al., 2018). Every fingerprint is indexed under all partitions, and probes with the
thresholds that minimise its estimated number of candidates.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    when,
)

from toolscape.llm.tasks import sum_counts
from toolscape.operators.joins import lookup_join
from toolscape.sources.scratch import materialize, store
from toolscape.sources.tables import create_small_table

BITS = 64
# Candidate counts are estimated from exact histograms over partition slices of at most this many bits.
_SLICE_BITS = 11
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
_PROBE_COST = 200
# Target average bucket size, used to choose the number of partitions.
_TYPICAL_BUCKET_SIZE = 64
_BUCKET_KEYS = ["mask", "key"]
_ENTRY_SCHEMA = (
    "mask bigint, key bigint, fingerprint bigint, indexed boolean, probing boolean"
)


def find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, max_bucket: int = 1024
) -> DataFrame:
    """Return edges connecting ``fingerprint`` values within ``max_distance`` bits, directly or transitively.

    The connected components are exact. Fingerprints must be distinct. Buckets with more than ``max_bucket``
    entries are split on their remaining bits by the pigeonhole principle, which loses no matches. Each bucket
    emits a spanning forest instead of all matching pairs.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"The distance must be from 0 to {BITS // 4 - 1} bits")
    fingerprints = distinct_df.select("fingerprint")
    plan = plan_search(fingerprints, max_distance)
    entries = materialize(fingerprints.mapInArrow(plan.entries, _ENTRY_SCHEMA))
    buckets = (
        _split_oversized_buckets(entries, max_distance, max_bucket)
        .groupBy(*_BUCKET_KEYS)
        .agg(
            collect_list(when(col("probing"), col("fingerprint"))).alias("probes"),
            collect_list(when(col("indexed"), col("fingerprint"))).alias("indexed"),
            count("*").alias("entries"),
        )
    )
    candidates = buckets.filter(
        "entries > 1 AND size(probes) > 0 AND size(indexed) > 0"
    ).select("probes", "indexed")
    return candidates.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "one bigint, other bigint",
    )


@dataclass(frozen=True)
class Partition:
    """A group of bit positions, split into slices.

    ``shares[s][v, d]`` is the fraction of fingerprints whose slice ``s`` is at distance ``d`` from value ``v``.
    """

    slices: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def positions(self) -> list[int]:
        return np.concatenate(self.slices).tolist()

    def share_within(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the selectivity for each fingerprint and threshold, assuming independent slices."""
        by_slice = [
            fractions[_pack_bits(bits, positions)]
            for positions, fractions in zip(self.slices, self.shares)
        ]
        return reduce(_convolve, by_slice).cumsum(axis=1)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and the fixed-size statistics used to choose each fingerprint's thresholds."""

    partitions: list[Partition]
    n_fingerprints: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one threshold per fingerprint and partition."""
        bits = unpack_bits(fingerprints)
        costs = np.zeros(
            (len(fingerprints), len(self.partitions), self.max_distance + 2)
        )
        for i, partition in enumerate(self.partitions):
            n_probes = np.cumsum(
                [
                    math.comb(len(partition.positions), radius)
                    for radius in range(self.max_distance + 1)
                ]
            )
            costs[:, i, 1:] = (
                self.n_fingerprints * partition.share_within(bits)
                + _PROBE_COST * n_probes
            )
        return allocate_thresholds(costs)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry for every partition, plus entries for the other buckets it probes."""
        for batch in batches:
            fingerprints = batch.column(0).to_numpy()
            for partition, thresholds in zip(
                self.partitions, self.thresholds(fingerprints).T
            ):
                mask = _build_mask(partition.positions)
                yield _build_entries(mask, 0, fingerprints, probing=thresholds >= 0)
                for radius in range(1, thresholds.max(initial=0) + 1):
                    queries = fingerprints[thresholds >= radius]
                    for flipped in combinations(partition.positions, radius):
                        yield _build_entries(
                            mask,
                            _build_mask(flipped),
                            queries,
                            probing=np.ones(len(queries), bool),
                        )


def plan_search(fingerprints: DataFrame, max_distance: int) -> SearchPlan:
    """Partition the bits and compute their histograms, in two passes over a column of fingerprints."""

    def count_bit_pairs(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = unpack_bits(batch.column(0).to_numpy()).astype(float)
        counts[:-1] += (bits.T @ bits).astype(np.int64).ravel()
        counts[-1] += len(bits)

    *pair_counts, total = sum_counts(
        fingerprints, BITS * BITS + 1, count_bit_pairs
    ).tolist()
    target_partitions = int(BITS / math.log2(max(total / _TYPICAL_BUCKET_SIZE, 2)))
    n_partitions = min(max(target_partitions, max_distance // 2 + 1), max_distance + 2)
    groups = group_correlated_bits(
        np.reshape(pair_counts, (BITS, BITS)) / max(total, 1), n_partitions
    )
    slices_by_partition = [
        np.array_split(group, math.ceil(len(group) / _SLICE_BITS)) for group in groups
    ]
    slices = [positions for partition in slices_by_partition for positions in partition]

    def count_slice_values(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = unpack_bits(batch.column(0).to_numpy())
        for histogram, positions in zip(counts.reshape(len(slices), -1), slices):
            histogram += np.bincount(
                _pack_bits(bits, positions), minlength=len(histogram)
            )

    histograms = iter(
        sum_counts(
            fingerprints, len(slices) << _SLICE_BITS, count_slice_values
        ).reshape(len(slices), -1)
    )
    partitions = [
        Partition(
            partition,
            [
                _totals_by_distance(next(histograms) / max(total, 1), max_distance)
                for _ in partition
            ],
        )
        for partition in slices_by_partition
    ]
    return SearchPlan(partitions, total, max_distance)


def group_correlated_bits(cooccurrence: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Greedily cluster bit positions into evenly sized groups by correlation.

    ``cooccurrence`` holds how often each pair of bits is set together. The grouping concentrates skew in a
    few partitions, which the affected fingerprints can then skip when probing.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned, groups = list(range(BITS)), []
    for remaining_groups in range(n_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the valid thresholds with the lowest total cost for each query.

    ``costs[q, p, t + 1]`` is the cost to query ``q`` of threshold ``t`` on partition ``p``. Thresholds start
    at -1, and exactly ``distance + 1`` units must be allocated among them. Dynamic programming tracks the
    minimum cost of allocating each number of units to the partitions processed so far.
    """
    n_queries, n_partitions, n_states = costs.shape
    min_costs = np.where(np.arange(n_states) == 0, np.zeros((n_queries, 1)), np.inf)
    choices = []
    for partition in range(n_partitions):
        candidate_costs = np.full((n_queries, n_states, n_states), np.inf)
        for units in range(n_states):
            candidate_costs[:, units:, units] = (
                min_costs[:, : n_states - units] + costs[:, partition, units, None]
            )
        choices.append(candidate_costs.argmin(axis=2))
        min_costs = candidate_costs.min(axis=2)
    allocation = np.zeros((n_queries, n_partitions), np.int64)
    for partition in reversed(range(n_partitions)):
        allocation[:, partition] = choices[partition][
            np.arange(n_queries), n_states - 1 - allocation.sum(axis=1)
        ]
    return allocation - 1


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Replicate the entries of oversized buckets into sub-buckets keyed on more bits.

    Repeats until every bucket either fits within ``max_bucket`` or cannot be split further.
    """
    finalised = []
    while True:
        sizes = entries.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("entries"), bool_or("probing").alias("probed")
        )
        oversized = store(
            sizes.filter(
                f"entries > {max_bucket} AND bit_count(~mask) > {max_distance}"
            )
        )
        # Safe to collect: unlike the number of buckets, the number of masks stays small at any scale.
        masks = [row.mask for row in oversized.rows.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, finalised, entries)
        finalised.append(lookup_join(entries, oversized, _BUCKET_KEYS, "anti"))
        splits = [
            (mask, refined)
            for mask in masks
            for refined in _refine_mask(mask, max_distance)
        ]
        refined = broadcast(
            create_small_table(
                entries.sparkSession, splits, "mask bigint, finer bigint"
            )
        )
        probed = lookup_join(
            entries,
            oversized.narrowed(oversized.rows.filter("probed")),
            _BUCKET_KEYS,
            "semi",
        )
        refined_key = expr("key | (fingerprint & finer & ~mask)")
        rebucketed = probed.join(refined, "mask").withColumns(
            {"mask": col("finer"), "key": refined_key}
        )
        entries = materialize(rebucketed.select(entries.columns))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend the mask with each of ``max_distance + 1`` disjoint subsets of the remaining bits.

    Fingerprints within ``max_distance`` match exactly on at least one subset.
    """
    unmasked = [position for position in range(BITS) if not mask >> position & 1]
    return [
        mask | _build_mask(unmasked[i :: max_distance + 1])
        for i in range(max_distance + 1)
    ]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for bucket in zip(*batch.columns):
            probes, indexed = (side.values.to_numpy() for side in bucket)
            distances = np.bitwise_count((probes[:, None] ^ indexed).view(np.uint64))
            probe_indices, match_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(probe_indices):
                forests.append(
                    _spanning_forest(
                        np.stack([probes[probe_indices], indexed[match_indices]])
                    )
                )
        yield pa.record_batch(list(np.hstack(forests)), ["one", "other"])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges from the smallest node of each connected component to every other node in it."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes[root], nodes])[:, nodes[root] != nodes]


def _build_entries(
    mask: int, flip_mask: int, fingerprints: np.ndarray, probing: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "mask": np.full(len(fingerprints), mask, np.int64),
            "key": (fingerprints ^ flip_mask) & mask,
            "fingerprint": fingerprints,
            "indexed": np.full(len(fingerprints), not flip_mask),
            "probing": probing,
        }
    )


def _totals_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value and Hamming distance, sum the histogram over all values at that distance."""
    values = np.arange(len(histogram))
    totals = np.zeros((len(histogram), max_distance + 1))
    totals[:, 0] = histogram
    for bit in range(_SLICE_BITS):
        totals[:, 1:] += totals[values ^ (1 << bit), :-1]
    return totals


def _convolve(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Convolve two distance distributions row by row to get the distribution of their sum."""
    totals = range(one.shape[1])
    return np.stack(
        [(one[:, : total + 1] * other[:, total::-1]).sum(axis=1) for total in totals],
        axis=1,
    )


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _build_mask(positions: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(
        -(1 << position) if position == BITS - 1 else 1 << position
        for position in positions
    )
