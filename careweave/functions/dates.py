"""Financial years and deprivation index editions.

A financial year runs from 1 April to 31 March and is written as an int:
``201920`` is April 2019 to March 2020, ``199900`` is 1999/2000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careweave.functions.util import as_column


def financial_year_number(year: int) -> int:
    """The int form of the financial year starting in calendar ``year``."""
    return year * 100 + (year + 1) % 100


def financial_year(year) -> Column:
    """Column form of :func:`financial_year_number` for an int column."""
    y = as_column(year)
    return (y * 100 + (y + 1) % 100).cast("int")


def financial_year_of_date(date) -> Column:
    """The financial year (int form) in which a date falls; null for null."""
    d = as_column(date)
    start_year = F.year(d) - F.when(F.month(d) < 4, 1).otherwise(0)
    return financial_year(start_year)


def start_year_of(fyear) -> Column:
    """Calendar year in which a financial year starts (``201920`` -> 2019)."""
    return (as_column(fyear) / 100).cast("int")


# Index of multiple deprivation editions, by the first financial year they
# apply to. The 2019 edition also applies to any activity dated in calendar
# 2023, so part of 2022/23 uses it.
DEPRIVATION_EDITIONS = (
    (202324, "IMD19"),
    (201011, "IMD10"),
    (200708, "IMD07"),
)
DEPRIVATION_FALLBACK = "IMD04"
DEPRIVATION_SWITCH_CALENDAR_YEAR = 2023


def deprivation_version(rank, fyear, date) -> Column:
    """Which deprivation edition a rank belongs to.

    Null for a null rank. Otherwise ``IMD19`` from 2023/24 or for a date in
    calendar 2023, then ``IMD10`` from 2010/11, ``IMD07`` from 2007/08 and
    ``IMD04`` before that.
    """
    r, fy, d = as_column(rank), as_column(fyear), as_column(date)
    (y19, v19), (y10, v10), (y07, v07) = DEPRIVATION_EDITIONS
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(fy >= y19, F.lit(v19))
        .when(F.year(d) == DEPRIVATION_SWITCH_CALENDAR_YEAR, F.lit(v19))
        .when(fy >= y10, F.lit(v10))
        .when(fy >= y07, F.lit(v07))
        .otherwise(F.lit(DEPRIVATION_FALLBACK))
    )
