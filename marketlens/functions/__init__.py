"""Column expressions: date parsing, bands, tiers, ratios, labels and tokens."""

from marketlens.functions.dates import (
    age_years,
    age_years_rounded,
    as_of_column,
    hours_between,
    parse_release_date_refresh,
    parse_release_date_standard,
    utc_date,
    utc_month,
)
from marketlens.functions.labels import (
    engagement_rate,
    free_flag,
    platform_kind,
    platform_label,
    popularity_tier_refresh,
    popularity_tier_standard,
    price_band_refresh,
    price_band_standard,
    rating_ratio,
)
from marketlens.functions.tokens import has_token, split_tokens, trimmed_tokens

__all__ = [
    "age_years",
    "age_years_rounded",
    "as_of_column",
    "engagement_rate",
    "free_flag",
    "has_token",
    "hours_between",
    "parse_release_date_refresh",
    "parse_release_date_standard",
    "platform_kind",
    "platform_label",
    "popularity_tier_refresh",
    "popularity_tier_standard",
    "price_band_refresh",
    "price_band_standard",
    "rating_ratio",
    "split_tokens",
    "trimmed_tokens",
    "utc_date",
    "utc_month",
]
