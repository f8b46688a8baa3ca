"""Test record linkage against brute-force pairwise scoring and ground-truth product matches."""

import math
import random
import string
from collections import Counter
from itertools import combinations

from tests import brute_force
from tests.support import make_listing, sorted_rows, table
from toolscape.operators import linkage
from toolscape.plans.golden import resolve_products
from toolscape.sources.tables import create_small_table


def test_match_edges_yield_same_components_as_pairwise_scoring(either):
    rng = random.Random(0)
    values = [
        [rng.choice([0, 0, 0, 1, 2, rng.randrange(40), None]) for _ in "abcd"]
        for _ in range(300)
    ]
    blocks = [0 if node < 100 else rng.randrange(40) for node in range(300)]
    value_counts = Counter(cell for row in values for cell in enumerate(row))

    def score_pair(left: int, right: int) -> float:
        matching_cells = set(enumerate(values[left])) & set(enumerate(values[right]))
        return sum(
            math.log2((300 + linkage._SMOOTHING_ROWS) / value_counts[cell])
            for cell in matching_cells
            if cell[1] is not None
        )

    expected_edges = [
        pair
        for pair in combinations(range(300), 2)
        if blocks[pair[0]] == blocks[pair[1]] and score_pair(*pair) >= 7
    ]
    rows = [(node, blocks[node], 7, *values[node]) for node in range(300)]
    candidates_df = create_small_table(
        either,
        rows,
        "node bigint, block int, needed_bits int, a int, b int, c int, d int",
    )
    actual_edges = sorted_rows(
        linkage.build_match_edges(candidates_df, candidates_df, list("abcd"))
    )
    assert expected_edges
    assert brute_force.lowest_connected(
        range(300), actual_edges
    ) == brute_force.lowest_connected(range(300), expected_edges)


def test_product_resolution_meets_precision_and_recall_thresholds(spark):
    # The products and their misspellings are synthetic.
    rng = random.Random(1)
    samplers = {
        "category": lambda: f"category {rng.randrange(60)}",
        "starting": lambda: rng.choice([0.0, float(rng.randrange(5, 60))]),
        "highest": lambda: float(rng.randrange(60, 200)),
        "plans": lambda: rng.randrange(2, 5),
        "rating": lambda: rng.randrange(38, 50) / 10,
        "features": lambda: rng.randrange(5, 35),
    }

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=9))

    def random_attrs(names=samplers) -> dict:
        return {name: samplers[name]() for name in names}

    rows, match_labels = [], []
    for pair_index in range(1000):
        name, site, original_attrs = (
            random_word(),
            f"{random_word()}.example",
            random_attrs(),
        )
        updated_attrs = original_attrs | random_attrs(rng.sample(list(samplers), 2))
        candidate_name, candidate_site, candidate_attrs = [
            (random_word(), site, updated_attrs),
            (name, f"{random_word()}.example", updated_attrs),
            (name[:4] + name[5:], site, updated_attrs),
            (name, f"{random_word()}.example", random_attrs()),
            (random_word(), site, random_attrs()),
        ][pair_index % 5]
        rows.append(make_listing(2 * pair_index, name, website=site, **original_attrs))
        rows.append(
            make_listing(
                2 * pair_index + 1,
                candidate_name,
                website=candidate_site,
                **candidate_attrs,
            )
        )
        match_labels.append(candidate_attrs is updated_attrs)
    _, members_df = resolve_products(
        table(spark, "listings", rows), table(spark, "listing_updates", [])
    )
    product_ids = dict(sorted_rows(members_df.select("source_id", "product_id")))
    confusion_matrix = Counter(
        (is_match, product_ids[2 * n] == product_ids[2 * n + 1])
        for n, is_match in enumerate(match_labels)
    )
    assert (
        confusion_matrix[True, True]
        / (confusion_matrix[True, True] + confusion_matrix[True, False])
        >= 0.95
    )
    assert (
        confusion_matrix[True, True]
        / (confusion_matrix[True, True] + confusion_matrix[False, True])
        >= 0.95
    )
