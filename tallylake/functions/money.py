"""Exact decimal arithmetic for monetary amounts, and the final cast to double."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallylake.schemas import AMOUNT_TYPE


def compute_revenue(quantity_col: str, price_col: str) -> Column:
    """Return quantity times price as an exact decimal, treating a null price as 0."""
    return F.expr(
        f"cast(`{quantity_col}` * coalesce(`{price_col}`, 0) AS {AMOUNT_TYPE})"
    )


def sales_aggregates() -> list[Column]:
    """Return the ``revenue`` and ``quantity`` sums used by every sales table."""
    return [F.expr("sum(revenue) AS revenue"), F.expr("sum(quantity) AS quantity")]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0.

    Dividing high-precision decimals would keep only 6 decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type that dashboards expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.expr(f"cast(`{name}` AS double)") for name in decimal_cols}
    )
