"""marketlens: analytics for a game marketplace on Spark.

- ``marketlens.functions``: Column expressions (dates, bands, tiers, labels, tokens).
- ``marketlens.operators``: DataFrame operators (cleaning, profiling, reports, KPIs,
  change feed, reviews, skew-safe helpers, price model).
- ``marketlens.sources``: Parquet tables, CSV sinks and readers, manifests.
- ``marketlens.plans``: the cleaning rule sets, the stacked market report, and the
  runnable jobs in ``marketlens.plans.jobs``.
- ``marketlens.streaming``: Structured Streaming jobs for the change feed and reviews.
"""
