"""Status bands and display labels used by the planning views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capacity bands: utilisation at or above these ratios is over or near capacity.
OVER_CAPACITY_RATIO = 1.0
NEAR_CAPACITY_RATIO = 0.85
DEFAULT_WEEKLY_CAPACITY_CBM = 25_000.0

# Accuracy bands on WMAPE.
HIGH_UNCERTAINTY_WMAPE = 0.5
WATCH_WMAPE = 0.3


def capacity_status(value: Column, capacity: float = DEFAULT_WEEKLY_CAPACITY_CBM) -> Column:
    """'No threshold' for a capacity <= 0, else over / near / within capacity."""
    if capacity <= 0:
        return F.lit("No threshold")
    ratio = value / F.lit(float(capacity))
    return (F.when(ratio >= OVER_CAPACITY_RATIO, "Over capacity")
            .when(ratio >= NEAR_CAPACITY_RATIO, "Near capacity")
            .otherwise("Within capacity"))


def capacity_status_of(value: Column, capacity: Column) -> Column:
    """Capacity status against a per-row capacity column (same bands as ``capacity_status``)."""
    ratio = value / capacity
    return (F.when(capacity.isNull() | (capacity <= 0), "No threshold")
            .when(ratio >= OVER_CAPACITY_RATIO, "Over capacity")
            .when(ratio >= NEAR_CAPACITY_RATIO, "Near capacity")
            .otherwise("Within capacity"))


def wmape_status(wmape: Column) -> Column:
    """'High uncertainty' from 0.5, 'Watch' from 0.3, else 'Stable'; NULL stays NULL."""
    return (F.when(wmape.isNull(), F.lit(None).cast("string"))
            .when(wmape >= HIGH_UNCERTAINTY_WMAPE, "High uncertainty")
            .when(wmape >= WATCH_WMAPE, "Watch")
            .otherwise("Stable"))


def _rounded(value: Column, decimals: int) -> Column:
    """Decimal text without separators, rounded once, from the binary number itself."""
    return F.replace(F.format_number(value, decimals), F.lit(","), F.lit(""))


def compact_number(value: Column) -> Column:
    """Millions as ``1.23M``, thousands as ``12.3K``, else ``999`` with separators; NULL as ``N/A``."""
    a = F.abs(value)
    return (F.when(value.isNull(), "N/A")
            .when(a >= 1_000_000, F.concat(_rounded(value / 1_000_000, 2), F.lit("M")))
            .when(a >= 1_000, F.concat(_rounded(value / 1_000, 1), F.lit("K")))
            .otherwise(F.format_number(value, 0)))
