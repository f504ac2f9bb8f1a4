"""Bronze representation of order file columns that are not in the standard schema.

An extra column keeps its header name. Spark treats Parquet column names as case-insensitive, so a
name that is empty or collides with another (ignoring case) gets a suffix. The original name and
occurrence are stored in the column metadata.
"""

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallylake.schemas import BRONZE_ORDER_COLUMNS
from tallylake.sources.csv_records import HeaderColumn

_EXTRA_VALUES_TYPE = (
    "array<struct<column_name: string, occurrence: bigint, value: string>>"
)


def alias_extra_columns(extra_columns: Iterable[HeaderColumn]) -> Iterator[Column]:
    """Yield the ``extra_<n>`` columns from ``parse_orders``, aliased to their Bronze names."""
    used_names = {"", *(name.lower() for name in BRONZE_ORDER_COLUMNS)}
    for index, column in enumerate(extra_columns):
        candidates = (f"{column.name}_{n}" if n > 1 else column.name for n in count(1))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        yield F.col(f"extra_{index}").alias(name, metadata=column._asdict())


def is_extra_column(field: StructField) -> bool:
    """Return whether a field of a Bronze snapshot is an extra column."""
    return field.metadata.keys() >= set(HeaderColumn._fields)


def unpivot_extra_columns(snapshot: DataFrame) -> DataFrame:
    """Unpivot to one row per order and extra column, so snapshots of any schema can be unioned.

    The columns are ``ingestion_date``, ``OrderID``, ``column_name``, ``occurrence`` and ``value``.
    """
    structs = [
        F.struct(
            *(F.lit(field.metadata[key]).alias(key) for key in HeaderColumn._fields),
            F.col("`{}`".format(field.name.replace("`", "``"))).alias("value"),
        )
        for field in snapshot.schema
        if is_extra_column(field)
    ]
    return snapshot.select(
        "ingestion_date",
        "OrderID",
        F.inline(F.array(*structs).cast(_EXTRA_VALUES_TYPE)),
    )
