"""Parse CSV lines into typed order and product records.

Fields are matched by exact header name in each file, so columns may appear in any order, and are
then parsed as the types declared in ``schemas``. No records are rejected here: an unparseable value
becomes null, and its record is flagged with ``bad_cells``.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.cells import (
    null_if_missing,
    parse_id,
    parse_order_date,
    parse_price,
)
from tallylake.functions.csv_syntax import (
    UNCLOSED_QUOTE_SQL,
    split_raw_cells,
    unquote_cell,
)
from tallylake.schemas import (
    BRONZE_ORDER_COLUMNS,
    ORDER_COLUMN_TYPES,
    PRICE_TYPE,
    PRODUCT_COLUMN_TYPES,
)
from tallylake.sources.csv_lines import CsvLines

_STRICT_PARSERS = {"bigint": parse_id, PRICE_TYPE: parse_price}


class HeaderColumn(NamedTuple):
    """A CSV column, identified by its exact header name and the 1-based occurrence of that name."""

    name: str
    occurrence: int = 1

    def place(self) -> Column:
        """Return the column's 0-based index in the header's ``names``, or null if it is absent."""
        indices = F.transform(
            "names", lambda name, index: F.when(name == self.name, index)
        )
        return F.get(F.array_compact(indices), self.occurrence - 1)


@dataclass(frozen=True)
class CsvOptions:
    """Format options for the input CSV files.

    ``multiline``    quoted fields may contain line breaks; if false, every line is one record
    ``date_format``  a Spark datetime pattern for ``OrderDate``, if it is not in ISO format
    ``text_ids``     ID columns that hold strings rather than integers, such as ``{"CustomerID"}``
    """

    multiline: bool = True
    date_format: str | None = None
    text_ids: Collection[str] = ()

    def types(self, column_types: dict[str, str]) -> dict[str, str]:
        """Return ``column_types`` with the ``text_ids`` columns typed as strings."""
        return {
            name: "string" if name in self.text_ids else dtype
            for name, dtype in column_types.items()
        }

    @property
    def product_id_type(self) -> str:
        return self.types(PRODUCT_COLUMN_TYPES)["ProductID"]


def _with_raw_fields(lines: CsvLines, columns: dict[str, HeaderColumn]) -> DataFrame:
    """Extract ``columns`` as strings and flag records with too many fields or an unclosed quote."""
    indices = {name: column.place() for name, column in columns.items()}
    is_malformed = (
        f"array_size(_cells) > _width OR array_contains(_cells, {UNCLOSED_QUOTE_SQL})"
    )
    return (
        lines.with_header_facts(indices | {"_width": F.array_size("names")})
        .withColumn("_cells", F.expr(split_raw_cells("line_text")))
        .withColumns({name: F.expr(f"get(_cells, {name})") for name in columns})
        .withColumns({name: F.expr(unquote_cell(name)) for name in columns})
        .withColumns(
            {name: null_if_missing(name) for name in columns}
            | {"bad_cells": F.expr(is_malformed)}
        )
        .drop("_cells", "_width")
    )


def _parse_typed_columns(raw_df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Parse the ID and price columns, and flag records in which any of them fails to parse."""
    strict_columns = [
        name for name, dtype in column_types.items() if dtype in _STRICT_PARSERS
    ]
    parsed_df = raw_df.withColumns(
        {
            f"_{name}": _STRICT_PARSERS[column_types[name]](name)
            for name in strict_columns
        }
    )
    failure_conditions = [
        f"{name} IS NOT NULL AND _{name} IS NULL" for name in strict_columns
    ]
    typed_columns = {name: F.expr(f"_{name}") for name in strict_columns}
    updates = typed_columns | {
        "bad_cells": F.expr(" OR ".join(["bad_cells", *failure_conditions]))
    }
    return parsed_df.withColumns(updates).drop(*(f"_{name}" for name in strict_columns))


def find_extra_order_columns(lines: CsvLines) -> list[HeaderColumn]:
    """Return the columns of order files that are neither standard nor assigned at ingestion.

    A first line without ``OrderDate`` is not a valid order header, and its file is rejected anyway.
    """
    columns_sql = """inline(transform(names, (name, place) -> named_struct(
        'name', name,
        'occurrence', array_size(filter(slice(names, 1, place + 1), other -> other = name)),
        'place', place)))"""
    is_standard = F.col("name").isin(*BRONZE_ORDER_COLUMNS) & (F.col("occurrence") == 1)
    extras_df = (
        lines.headers.filter("array_contains(names, 'OrderDate')")
        .selectExpr(columns_sql)
        .filter(~is_standard)
        .groupBy("name", "occurrence")
        .agg(F.min("place").alias("place"))
        .select("place", "name", "occurrence")
    )
    return [HeaderColumn(*column) for _, *column in sorted(extras_df.collect())]


def parse_orders(
    lines: CsvLines,
    options: CsvOptions = CsvOptions(),
    extra_columns: Sequence[HeaderColumn] = (),
) -> DataFrame:
    """Parse the order columns, adding ``bad_cells`` and ``extra_columns`` as ``extra_<n>``.

    An unparseable ``OrderDate`` becomes null but does not set ``bad_cells``.
    """
    columns = {name: HeaderColumn(name) for name in ORDER_COLUMN_TYPES}
    columns |= {f"extra_{index}": column for index, column in enumerate(extra_columns)}
    orders = _parse_typed_columns(
        _with_raw_fields(lines, columns), options.types(ORDER_COLUMN_TYPES)
    )
    parsed_df = orders.withColumn(
        "OrderDate", parse_order_date("OrderDate", options.date_format)
    )
    return parsed_df.withColumnRenamed("record_no", "OrderID")


def parse_products(lines: CsvLines, options: CsvOptions = CsvOptions()) -> DataFrame:
    """Parse ``ProductID``, ``ProductName`` and ``Price`` from ``lines``, and add ``bad_cells``."""
    columns = {name: HeaderColumn(name) for name in PRODUCT_COLUMN_TYPES}
    return _parse_typed_columns(
        _with_raw_fields(lines, columns), options.types(PRODUCT_COLUMN_TYPES)
    )
