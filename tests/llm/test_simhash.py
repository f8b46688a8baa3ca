"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir
from toolscape.llm.pigeonhole import (
    allocate_thresholds,
    unpack_bits,
    group_correlated_bits,
    find_near_duplicate_edges,
    plan_search,
)
from toolscape.llm.queries import simhash_groups
from toolscape.llm.simhash import drop_near_duplicates, near_duplicate_groups
from toolscape.sources.tables import create_small_table


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components_by_value(values, edges) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_edges(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (src, dst)
        for src in values
        for dst in values
        if ((src ^ dst) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    groups = components_by_value(values, brute_force_edges(values, 2))

    def min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, fp in fingerprints
                if doc_id is not None and fp in groups[value]
            ),
            default=None,
        )

    return Counter((doc_id, value, min_doc_id(value)) for doc_id, value in fingerprints)


def skewed_fingerprints() -> list[int]:
    """Generate random fingerprints, a long near-duplicate chain, and a cluster that varies only in the low 20 bits."""
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(300):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values += [values[0] ^ rng.getrandbits(20) for _ in range(1000)]
    return sorted({value - 2**63 for value in values})


def test_sample_document_groups_match_brute_force(spark):
    actual = simhash_groups(spark, sample_dir("sf0.001")).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    )
    assert (
        Counter(
            (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in actual
        )
        == expected
    )


def test_edge_case_and_near_duplicate_groups_match_brute_force(distributed):
    rows = EDGE_CASE_ROWS + [
        (100 + index, f"{generate_text(0, 1500)} ending{index}") for index in range(25)
    ]
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(distributed, rows), "fingerprint")
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_groups(rows)
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 5


@pytest.mark.parametrize(
    ("distance", "max_bucket", "probe_cost"),
    [(0, 1024, 200), (2, 150, 0), (3, 1024, 0)],
)
def test_skewed_buckets_and_wide_probes_preserve_components(
    spark, monkeypatch, distance, max_bucket, probe_cost
):
    monkeypatch.setattr("toolscape.llm.pigeonhole._PROBE_COST", probe_cost)
    values = skewed_fingerprints()
    fingerprints_df = create_small_table(
        spark, [(value,) for value in values], "fingerprint bigint"
    ).coalesce(2)
    edges = find_near_duplicate_edges(fingerprints_df, distance, max_bucket).collect()
    assert components_by_value(values, edges) == components_by_value(
        values, brute_force_edges(values, distance)
    )


def test_dense_cluster_thresholds_are_allocated_to_varying_bits(spark, monkeypatch):
    monkeypatch.setattr("toolscape.llm.pigeonhole._PROBE_COST", 0)
    values = skewed_fingerprints()
    plan = plan_search(
        create_small_table(
            spark, [(value,) for value in values], "fingerprint bigint"
        ).coalesce(2),
        2,
    )
    thresholds = plan.thresholds(np.array(values))
    assert set(thresholds.sum(axis=1)) == {2 - len(plan.partitions) + 1}
    assert Counter(tuple(sorted(row)) for row in thresholds.tolist()).most_common(1)[0][
        0
    ] == (-1, -1, -1, 2)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((50, 3, 5)).cumsum(axis=2)
    candidates = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row_costs, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            candidates, key=lambda allocation: row_costs[range(3), allocation].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = unpack_bits(np.arange(16))[:, np.arange(64) % 4].astype(float)
    groups = group_correlated_bits(bits.T @ bits / 16, 4)
    assert sorted(sorted(group) for group in groups) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "is_first", "count"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        [1, 4, 5, 6, 7, 7, None, -(2**63), 2**63 - 1]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
