"""Rule-based labels: bands and segments.  The first matching rule wins, and a NULL
input falls through to the default, as in a SQL CASE expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the customer report, youngest first; NULL age falls into the last.
AGE_BANDS = ("<20", "20-29", "30-39", "40-49", ">=50")


def age_band(age: Column) -> Column:
    return (
        F.when(age < 20, "<20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise(">=50")
    )


def cost_band(cost: Column, bounds: tuple[int, int, int] = (100, 500, 1000)) -> Column:
    """Unit-cost band: ``<lo``, ``lo-mid`` (both ends included), ``mid-hi`` (``hi``
    included), else ``>hi``, which also takes NULL cost."""
    lo, mid, hi = bounds
    return (
        F.when(cost < lo, f"<{lo}")
        .when(cost.between(lo, mid), f"{lo}-{mid}")
        .when(cost.between(mid, hi), f"{mid}-{hi}")
        .otherwise(f">{hi}")
    )


def customer_segment(
    lifespan: Column,
    spend: Column,
    min_months: int = 12,
    vip_spend: int = 5000,
    as_written: bool = False,
) -> Column:
    """VIP / Regular / New by months of history and total spend.

    ``as_written`` applies the report's literal rule, where Regular needs a lifespan
    of *at most* ``min_months``.
    """
    regular_history = lifespan <= min_months if as_written else lifespan >= min_months
    return (
        F.when((lifespan >= min_months) & (spend > vip_spend), "VIP")
        .when(regular_history & (spend <= vip_spend), "Regular")
        .otherwise("New")
    )


def product_segment(total_sales: Column, high: int = 50000, mid: int = 10000) -> Column:
    """Performance segment; the labels keep their original spelling."""
    return (
        F.when(total_sales > high, "High PerFormance")
        .when(total_sales.between(mid, high), "Mid PerFormance")
        .otherwise("Low Performance")
    )


def versus_average(diff: Column) -> Column:
    """'Above Average' / 'Below Average' by the sign of a difference; zero or NULL
    reads 'Average'."""
    return F.when(diff > 0, "Above Average").when(diff < 0, "Below Average").otherwise("Average")


def customer_name(first: Column, last: Column) -> Column:
    """First name, one blank, last name; a NULL part reads as empty and the blank stays
    (``concat`` would return NULL and ``concat_ws(' ', ...)`` would drop the blank)."""
    return F.concat_ws("", first, F.lit(" "), last)
