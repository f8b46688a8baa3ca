"""Catalogue schema and business constants."""

STARTING_PRICE = "starting_price_usd"
HIGHEST_PRICE = "highest_plan_price_usd"

# Listing columns and their Spark types, in file order.
COLUMN_TYPES = {
    "tool_name": "string",
    "category": "string",
    "vertical": "string",
    "free_plan": "boolean",
    "starting_price_usd": "double",
    "highest_plan_price_usd": "double",
    "plan_count": "bigint",
    "rating": "double",
    "features_count": "bigint",
    "website": "string",
}
COLUMNS = tuple(COLUMN_TYPES)
NUMERIC_COLUMNS = tuple(
    name for name, dtype in COLUMN_TYPES.items() if dtype in ("double", "bigint")
)

# Listing validation constraints: allowed verticals, maximum rating and maximum plan price.
VERTICALS = ("Business", "AI", "Crypto")
MAX_RATING = 5.0
MAX_PRICE = 10_000.0

# Quantile boundaries and labels for the rating and feature tiers.
TIER_QUANTILES = (0, 0.33, 0.67, 1)
TIERS = ("Low", "Mid", "High")

# Pricing tier labels and inclusive upper bounds on starting price. The last tier is unbounded.
PRICING_TIERS = ("Free", "Budget", "Mid-Market", "Premium")
PRICING_TIER_LIMITS = (0, 20, 100)
