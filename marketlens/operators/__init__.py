"""DataFrame operators: cleaning, profiling, reports, KPIs, change feed, reviews, skew-safe helpers, price model."""
