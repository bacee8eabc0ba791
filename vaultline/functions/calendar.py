"""Calendar tiers: recent dates stay daily, older ones roll up to months, the oldest to years.

For a date ``d`` and a reference date ``as_of``: if the years differ by ``years`` or more the
tier is 'year' (January 1 of d's year); otherwise if the calendar months differ by
``months`` or more the tier is 'month' (first of d's month); otherwise 'day' (d itself).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def calendar_tier(d: Column, as_of: date, months: int = 3, years: int = 2) -> Column:
    ref = F.lit(as_of)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.year(ref) - F.year(d) >= years, F.lit("year"))
            .when(_month_index(ref) - _month_index(d) >= months, F.lit("month"))
            .otherwise(F.lit("day")))


def calendar_tier_date(d: Column, as_of: date, months: int = 3, years: int = 2) -> Column:
    tier = calendar_tier(d, as_of, months, years)
    return (F.when(tier == "year", F.trunc(d, "year"))
            .when(tier == "month", F.trunc(d, "month"))
            .otherwise(d))
