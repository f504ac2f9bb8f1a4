"""Window functions that Spark lacks, for series with one row per calendar day."""


def rolling_median(value: str, window: str) -> str:
    """Return SQL for the lower median of ``value`` over a window frame, null if it has no values."""
    values = f"collect_list({value}) OVER ({window})"
    return f"get(sort_array({values}), (array_size({values}) - 1) div 2)"
