from tests.support import write_tables
from tests.traffic import WEBSITE_BYTES, LISTING_COUNT, traffic, wide_listings
from toolscape.plans.refresh import refresh_listings
from toolscape.sources.tables import load


def test_refresh_does_not_shuffle_or_copy_listings_with_unique_names(spark, tmp_path):
    tools = wide_listings()
    duplicates = [
        tool | {"listing_id": LISTING_COUNT + n} for n, tool in enumerate(tools[:100])
    ]
    listings = load(
        spark, write_tables(tmp_path / "in", listings=[*duplicates, *tools]), "listings"
    )
    with traffic(spark, tmp_path) as io_bytes:
        result = refresh_listings(listings, tmp_path / "out" / "marts")
    assert sorted(row.listing_id for row in result.clean.rows.collect()) == list(
        range(LISTING_COUNT)
    )
    assert result.counts.duplicates_dropped == 100
    assert 0 < io_bytes["shuffled"] < WEBSITE_BYTES / 2
    assert 0 < io_bytes["written"] < 1.5 * WEBSITE_BYTES
