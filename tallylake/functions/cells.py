"""Strict parsers for CSV cell values. Invalid input returns null instead of raising an error.

Spark's built-in casts are too permissive (they accept ``2024`` as a timestamp), so each parser
validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.schemas import PRICE_TYPE

# Strings that spreadsheets and dataframe libraries use to represent missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"\A *(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TIMEZONE_PATTERN})?)? *\z"


def null_if_missing(column: str) -> Column:
    """Return the value of ``column``, or null if it exactly matches one of ``MISSING_MARKERS``."""
    markers_sql = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"CASE WHEN `{column}` NOT IN ({markers_sql}) THEN `{column}` END")


def parse_id(column: str) -> Column:
    """Parse a 64-bit integer from digits, allowing an optional sign and surrounding spaces."""
    quoted_col = f"`{column}`"
    return F.expr(
        f"CASE WHEN {quoted_col} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({quoted_col} AS bigint) END"
    )


def parse_price(column: str) -> Column:
    """Parse a decimal with up to 14 integer digits, rounding half away from zero to four places."""
    quoted_col = f"`{column}`"
    # Check extreme exponents as doubles first: casting 1e-999999999 to a decimal stalls the task.
    return F.expr(f"""
        CASE
            WHEN {quoted_col} NOT RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
            WHEN abs(try_cast({quoted_col} AS double)) < 1e-5 THEN 0
            WHEN abs(try_cast({quoted_col} AS double)) <= 1e14 THEN try_cast({quoted_col} AS {PRICE_TYPE})
        END""")


def parse_order_date(column: str, date_format: str | None = None) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``, ignoring any time zone offset.

    ``date_format`` is a Spark datetime pattern for exports in a non-ISO format.
    """
    if date_format:
        options = {"timestampNTZFormat": date_format, "sep": "\x1f"}
        # Unlike try_to_timestamp, from_csv does not convert through the session time zone.
        return F.from_csv(F.trim(column), "parsed timestamp_ntz", options)["parsed"]
    quoted_col = f"`{column}`"
    return F.expr(f"""
        CASE
            WHEN {quoted_col} NOT RLIKE r'{_TIMESTAMP_PATTERN}' THEN NULL
            WHEN NOT contains({quoted_col}, ':') THEN try_cast({quoted_col} AS timestamp_ntz)
            ELSE try_cast(regexp_replace({quoted_col}, r'{_TIMEZONE_PATTERN}', '') AS timestamp_ntz)
        END""")
