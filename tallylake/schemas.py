"""Table schemas for the data lake.

Monetary values are decimals up to and including Silver, so sums do not depend on the order of
addition. They are cast to double only in final outputs.
"""

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(38,4)"

# Column types of the order and catalogue files, keyed by header name.
ORDER_COLUMN_TYPES = {
    "CustomerID": "bigint",
    "EmployeeID": "bigint",
    "OrderDate": "timestamp_ntz",
    "ShipperID": "bigint",
    "products": "string",
}
PRODUCT_COLUMN_TYPES = {
    "ProductID": "bigint",
    "ProductName": "string",
    "Price": PRICE_TYPE,
}

# Metadata key that stores the product id type of a Bronze table's basket column.
ID_TYPE_KEY = "product_id_type"

# Source orders have no id, so these columns form the composite key for detecting duplicates.
ORDER_CONTENT_COLUMNS = tuple(ORDER_COLUMN_TYPES)

BRONZE_ORDER_COLUMNS = (
    *ORDER_COLUMN_TYPES,
    "OrderID",
    "ingestion_ts",
    "ingestion_date",
)
ITEM_COLUMNS = ("OrderID", "OrderDate", "CustomerID", "ProductID", "Quantity")
LINE_DETAIL_COLUMNS = (
    "OrderDate",
    "CustomerID",
    "ProductID",
    "ProductName",
    "Quantity",
    "Price",
    "Revenue",
)
LINE_COLUMNS = ("OrderID", *LINE_DETAIL_COLUMNS)


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
