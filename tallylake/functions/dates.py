"""Calendar keys from a date or wall-clock timestamp, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(column: str = "OrderDate") -> Column:
    """Return the calendar day, aliased as ``date``."""
    return F.expr(f"cast(`{column}` AS date) AS date")


def year_of(column: str = "OrderDate") -> Column:
    """Return the calendar year, aliased as ``year``."""
    return F.expr(f"cast(year(`{column}`) AS bigint) AS year")


def year_and_month_of(column: str = "OrderDate") -> list[Column]:
    """Return the calendar year and month (1-12), aliased as ``year`` and ``month``."""
    return [year_of(column), F.expr(f"cast(month(`{column}`) AS bigint) AS month")]


def month_number_of(column: str = "OrderDate") -> Column:
    """Return months since the start of year 0 as ``month_number``, for month differences."""
    return F.expr(f"year(`{column}`) * 12L + month(`{column}`) - 1 AS month_number")
