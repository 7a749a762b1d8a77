"""Area and rate repair for raw listings.

The quoted rate is read from the price text, never derived from price and
area.  Area is then filled from the title, or from price / rate, and plots
quoted in square yards (rate above 100,000 with a small area) are rescaled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propsift.functions.text import U, WS, col_of, first_group

RATE = rf"{U}₹([0-9]+){WS}*per sqft"
TITLE_AREA = rf"(?iU)(\p{{Nd}}{{3,5}}){WS}*Sq{WS}*-?{WS}*ft"

SMALL_AREA = 100.0
YARD_RATE = 100_000.0
YARD_AREA = 500.0
SQYD_TO_SQFT = 9.0


def quoted_rate(price_raw: Column | str) -> Column:
    """Rupees per square foot quoted in the price text, or null."""
    return first_group(col_of(price_raw), RATE).try_cast("double")


def repair_area_rate(area: Column | str, price: Column | str, title: Column | str, rate: Column | str) -> Column:
    """Struct ``(area, price_per_sqft)`` after the three repair steps, in order."""
    a0, p, t, r = col_of(area), col_of(price).cast("double"), col_of(title), col_of(rate)
    title_area = first_group(t, TITLE_AREA).try_cast("double")
    a1 = F.when((a0.isNull() | (a0 < SMALL_AREA)) & title_area.isNotNull(), title_area).otherwise(a0)
    a2 = F.when(
        (a1.isNull() | (a1 == 0)) & p.isNotNull() & (r > 0), F.bround(F.try_divide(p, r), 0)
    ).otherwise(a1)
    yard = (r > YARD_RATE) & (a2 < YARD_AREA)
    a3 = F.when(yard, a2 * SQYD_TO_SQFT).otherwise(a2)
    r3 = F.when(yard, r / SQYD_TO_SQFT).otherwise(r)
    return F.struct(a3.alias("area"), r3.alias("price_per_sqft"))
