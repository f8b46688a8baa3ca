from tests.support import sorted_rows, write_tables
from tests.traffic import WEBSITE_BYTES, LISTING_COUNT, traffic, wide_listings
from toolscape.plans.golden import golden_product_records
from toolscape.sources.parquet import read_table


def test_unmatched_records_are_not_shuffled(cramped, tmp_path):
    tools = wide_listings()
    relisted = [
        tool | {"listing_id": LISTING_COUNT + n, "rating": 3.0}
        for n, tool in enumerate(tools[:40])
    ]
    recategorised = [
        tools[0] | {"listing_id": n * LISTING_COUNT, "category": "erp"}
        for n in (2, 3, 4)
    ]
    data_dir = write_tables(
        tmp_path / "in", listings=[*tools, *relisted, *recategorised]
    )
    with traffic(cramped, tmp_path) as metrics:
        golden_df = golden_product_records(cramped, data_dir, tmp_path / "out")
    assert golden_df.count() == LISTING_COUNT
    merged = sorted_rows(
        golden_df.filter("listing_count > 1").select(
            "product_id", "category", "rating", "listing_count"
        )
    )
    assert merged == sorted(
        [
            ("catalog:0", "erp", 4.5, 5),
            *((f"catalog:{n}", "crm", 3.0, 2) for n in range(1, 40)),
        ]
    )
    members = sorted_rows(
        read_table(cramped, tmp_path / "out" / "product_members.parquet")
    )
    listing_ids = (row["listing_id"] for row in [*tools, *relisted, *recategorised])
    assert members == [
        ("catalog", n, f"catalog:{n % LISTING_COUNT}") for n in listing_ids
    ]
    assert 0 < metrics["shuffled"] < WEBSITE_BYTES
