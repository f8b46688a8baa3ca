"""Test name and product matching against brute-force reference implementations."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.support import make_listing, sorted_rows, sample_dir, update, write_tables
from toolscape.catalog import STARTING_PRICE
from toolscape.plans.golden import golden_product_records
from toolscape.plans.matching import (
    category_spelling_fixes,
    name_variant_groups,
    near_duplicate_names,
    product_clusters,
)
from toolscape.sources.parquet import read_table


def test_name_variants(spark, data_dir):
    listings = brute_force.listings(data_dir)
    expected = [
        (
            rows.listing_id.iloc[0],
            rows.tool_name.iloc[0],
            rows.tool_name.nunique(),
            len(rows),
            rows.category.nunique(),
        )
        for _, rows in listings.groupby(listings.tool_name.map(brute_force.name_key))
        if len(rows) > 1 and rows.tool_name.nunique() > 1
    ]
    assert expected
    assert sorted_rows(name_variant_groups(spark, data_dir)) == sorted(expected)


def test_near_duplicates(spark, data_dir):
    tools = brute_force.tools(data_dir).assign(
        key=lambda df: df.tool_name.map(brute_force.name_key)
    )
    expected = [
        (left.listing_id, right.listing_id, category, left.tool_name, right.tool_name)
        for category, rows in tools[tools.key.str.len() >= 5].groupby("category")
        for left, right in combinations(rows.itertuples(), 2)
        if brute_force.is_one_edit_apart(left.key, right.key)
    ]
    assert expected
    assert sorted_rows(near_duplicate_names(spark, data_dir)) == sorted(expected)


def test_rare_category_variants_map_to_dominant_spelling(spark, tmp_path):
    # The misspellings are synthetic.
    category_counts = {"help-desk": 10, "Help Desk": 2, "helpdsk": 1, "help-disk": 3}
    category_counts |= {"crm": 9, "CRM ": 1, "cry": 1, "-": 9, "": 1}
    categories = [
        category for category, count in category_counts.items() for _ in range(count)
    ] + [None]
    data_dir = write_tables(
        tmp_path,
        listings=[
            make_listing(n, str(n), category=name) for n, name in enumerate(categories)
        ],
    )
    assert sorted_rows(category_spelling_fixes(spark, data_dir)) == [
        ("CRM ", 1, "crm", 9),
        ("Help Desk", 2, "help-desk", 10),
        ("helpdsk", 1, "help-desk", 10),
    ]


def test_clusters(either, data_dir):
    listings = brute_force.listings(data_dir)
    match_keys = (
        listings.tool_name.map(brute_force.name_key),
        listings.website.map(brute_force.website_key),
    )
    edges = (
        pair
        for key in match_keys
        for _, ids in listings.listing_id.groupby(key)
        for pair in pairwise(ids)
    )
    cluster_ids = listings.listing_id.map(
        brute_force.lowest_connected(listings.listing_id, edges)
    )
    expected = zip(
        listings.listing_id, cluster_ids, cluster_ids.map(cluster_ids.value_counts())
    )
    assert sorted_rows(product_clusters(either, data_dir)) == list(expected)


def test_golden_records_merge_only_matching_records(either, tmp_path):
    # The products and their misspellings are synthetic.
    unrelated_attrs = {
        "category": "wallets",
        "starting": 77.0,
        "plans": 1,
        "features": 2,
    }
    listings = [
        make_listing(
            1, "Acmee Desk", website="https://acme.example/help", vertical="business"
        ),
        make_listing(2, "Acme Desk", website="https://acme.example"),
        make_listing(
            3, "ACME desk ", website="http://www.acme.example/", **unrelated_attrs
        ),
        make_listing(4, "Zenith", website="acme.example", rating=9.0),
        make_listing(
            5, "Acme Desk", website="https://namesake.test", **unrelated_attrs
        ),
        make_listing(6, "Parrot", website="https://store.example"),
        make_listing(7, "Walrus", website="https://store.example", **unrelated_attrs),
        make_listing(8, None),
        make_listing(9, None),
    ]
    price_update = update(
        1,
        "Acme Desk",
        "02-01",
        website="https://acme.example",
        starting=12.0,
        rating=8.8,
    )
    updates = [price_update, price_update, update(2, "New", "02-02")]
    data_dir = write_tables(tmp_path / "in", listings=listings, listing_updates=updates)
    golden_records = {
        row.product_id: row
        for row in golden_product_records(either, data_dir, tmp_path).collect()
    }
    assert sorted(golden_records) == [
        *(f"catalog:{n}" for n in (1, 5, 6, 7, 8, 9)),
        "update:2",
    ]
    acme = golden_records["catalog:1"]
    assert (acme.tool_name, acme.category, acme.vertical) == (
        "Acme Desk",
        "crm",
        "Business",
    )
    assert (
        acme[STARTING_PRICE],
        acme.rating,
        acme.listing_count,
        acme.update_count,
    ) == (12, 4.5, 4, 1)


def test_every_record_belongs_to_one_golden_record(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    golden_records = (
        golden_product_records(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("product_id", verify_integrity=True)
    )
    members = read_table(spark, tmp_path / "product_members.parquet").toPandas()
    assert len(members) == len(brute_force.listings(data_dir)) + len(
        brute_force.updates(data_dir)
    )
    assert not members.duplicated(["source", "source_id"]).any()
    assert (
        members.product_id.value_counts().to_dict()
        == (golden_records.listing_count + golden_records.update_count).to_dict()
    )
