"""Price bands, rating ratios, popularity tiers and platform labels.

Each is a pure Column expression, so it stays inside whole-stage codegen.
The ``standard`` and ``refresh`` variants are the two rule sets the
catalogue jobs use; they differ at band edges and in how tiers are made.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schema import PLATFORMS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_band_standard(price: Column | str, low: float = 10.0, high: float = 50.0) -> Column:
    """Low below ``low``, Medium from ``low`` to ``high`` inclusive, else High."""
    p = _col(price)
    return F.when(p < low, "Low").when((p >= low) & (p <= high), "Medium").otherwise("High")


def price_band_refresh(price: Column | str, low: float = 10.0, high: float = 50.0) -> Column:
    """Right-closed bands: Low up to ``low``, Medium up to ``high``, High above; null stays null."""
    p = _col(price)
    return F.when(p <= low, "Low").when(p <= high, "Medium").when(p > high, "High")


def rating_ratio(positive: Column | str, negative: Column | str) -> Column:
    """Positive ratings per negative one; the positive count itself when there are no negatives."""
    pos, neg = _col(positive), _col(negative)
    return F.when(neg == 0, pos.cast("double")).otherwise(pos.cast("double") / neg)


def popularity_tier_standard(ratio: Column | str, achievements: Column | str) -> Column:
    """First matching rule of ratio and achievement thresholds; Niche when none (or null) match."""
    r, a = _col(ratio), _col(achievements)
    return (
        F.when((r >= 10) & (a > 100), "Elite")
        .when((r >= 5) & (a > 50), "Popular")
        .when((r >= 2) & (a > 20), "Rising")
        .when(r >= 1, "Average")
        .otherwise("Niche")
    )


def popularity_tier_refresh(ratio: Column | str) -> Column:
    """Left-closed ratio bins at 1, 2, 5 and 10; a null ratio has no tier."""
    r = _col(ratio)
    return (
        F.when(r < 1, "Niche")
        .when(r < 2, "Average")
        .when(r < 5, "Rising")
        .when(r < 10, "Popular")
        .when(r >= 10, "Elite")
    )


def free_flag(price: Column | str) -> Column:
    """'Free' at exactly zero, else 'Paid' (a null price is Paid)."""
    return F.when(_col(price) == 0, "Free").otherwise("Paid")


def platform_label(flags: list[tuple[str, str]] = PLATFORMS) -> Column:
    """Names of the true platform flags joined by ', '; 'Other' when none is true."""
    parts = [F.when(F.coalesce(F.col(c).cast("boolean"), F.lit(False)), F.lit(label)) for c, label in flags]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined == "", "Other").otherwise(joined)


def platform_kind(label: Column | str) -> Column:
    """'none' for Other, 'exclusive' for one platform, 'cross-platform' for more."""
    lab = _col(label)
    return (
        F.when(lab == "Other", "none")
        .when(F.size(F.split(lab, ", ")) == 1, "exclusive")
        .otherwise("cross-platform")
    )


def engagement_rate(positive: Column | str, negative: Column | str) -> Column:
    """Positive ratings as a percentage of all ratings: divided first, then times 100.

    The sum is widened to bigint so large counts cannot overflow.
    """
    pos, neg = _col(positive), _col(negative)
    return pos.cast("double") / (pos.cast("long") + neg.cast("long")) * 100
