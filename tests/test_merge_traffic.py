from tests.support import write_tables
from tests.traffic import (
    WEBSITE_BYTES,
    LISTING_COUNT,
    price_increase_updates,
    traffic,
    wide_listings,
)
from toolscape.plans.incremental import incremental_mart_refresh
from toolscape.plans.merging import CurrentCatalog
from toolscape.sources.tables import load
from toolscape.streaming.pricing import stream_pricing_mart


def test_batch_too_large_to_broadcast_does_not_shuffle_unaffected_rows(
    cramped, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        listings=wide_listings(),
        listing_updates=price_increase_updates(),
    )
    catalog = CurrentCatalog(cramped, tmp_path / "catalog")
    catalog.seed(load(cramped, data_dir, "listings"))
    with traffic(cramped, tmp_path) as metrics:
        catalog.merge(0, load(cramped, data_dir, "listing_updates"))
        prices = {
            row.source_id: row.starting_price_usd for row in catalog.read().collect()
        }
    assert prices == {n: 30.0 if n < 210 else 10.0 for n in range(LISTING_COUNT)}
    assert 0 < metrics["shuffled"] < WEBSITE_BYTES / 2


def test_streaming_pricing_mart_shuffles_catalog_once(cramped, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        listings=wide_listings(),
        listing_updates=price_increase_updates(),
    )
    with traffic(cramped, tmp_path) as metrics:
        mart = stream_pricing_mart(cramped, data_dir, tmp_path / "out").collect()
    assert {row.pricing_tier: row.tool_count for row in mart} == {
        "Budget": LISTING_COUNT - 210,
        "Mid-Market": 210,
    }
    assert 0 < metrics["shuffled"] < 1.75 * WEBSITE_BYTES


def test_category_mart_does_not_reshuffle_catalog_per_batch(cramped, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        listings=wide_listings(),
        listing_updates=price_increase_updates(),
    )
    with traffic(cramped, tmp_path) as metrics:
        mart = incremental_mart_refresh(cramped, data_dir, tmp_path / "out").collect()
    assert [
        (row.category, row.tool_count, row.median_starting_price) for row in mart
    ] == [("crm", LISTING_COUNT, 10.0)]
    assert 0 < metrics["shuffled"] < 1.75 * WEBSITE_BYTES
