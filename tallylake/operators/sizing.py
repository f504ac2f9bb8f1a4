"""Partitioning and broadcast heuristics. They use plan statistics and trigger no Spark job."""

from pyspark.sql import DataFrame

# Below this size, task scheduling overhead outweighs the work itself.
MIN_BYTES_PER_TASK = 1 << 20
# This much Parquet expands 10-30x when its rows are sorted or hashed in memory.
HELD_BY_A_TASK_BYTES = 4 << 20
HELD_BY_A_TASK_ROWS = 500_000
MAX_TASKS = 100_000


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df``."""
    scans = _get_optimized_plan(df).collectLeaves()
    return sum(
        _estimate_plan_bytes(scans.apply(index)) for index in range(scans.size())
    )


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The planner starts from the size of the files, and assumes that filters and grouping remove
    nothing. Store a table first if they remove much.
    """
    return (
        _estimate_plan_bytes(_get_optimized_plan(df))
        <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def estimate_fanout_partitions(df: DataFrame) -> int:
    """Estimate the partition count ahead of a row fan-out, which AQE cannot anticipate."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions_by_size = min(
        _estimate_scan_bytes(df) // MIN_BYTES_PER_TASK, get_shuffle_partitions(df)
    )
    return max(cores, partitions_by_size)


def estimate_partitions_by_size(df: DataFrame) -> int:
    """Estimate the partition count needed to sort or group ``df`` with fixed memory per task.

    Unlike the session's shuffle partitions, this scales with the size of the input files.
    """
    scan_bytes = _estimate_scan_bytes(df)
    if scan_bytes >= _get_sql_conf(df).defaultSizeInBytes():
        return estimate_fanout_partitions(df)
    return _clamp_partition_count(df, scan_bytes // HELD_BY_A_TASK_BYTES)


def estimate_partitions_by_rows(df: DataFrame, rows: int) -> int:
    """Like ``estimate_partitions_by_size``, for a fan-out to a known number of narrow ``rows``."""
    return _clamp_partition_count(df, rows // HELD_BY_A_TASK_ROWS)


def _clamp_partition_count(df: DataFrame, num_partitions: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, min(num_partitions, MAX_TASKS)
    )


def estimate_block_bits(df: DataFrame) -> int:
    """Return 10 to 20 bits, such that 2**bits scales with the square root of the input size.

    Splitting a DataFrame into 2**bits blocks, or blocks of 2**bits rows, keeps both the blocks and
    their summary small.
    """
    return min(max(_estimate_scan_bytes(df).bit_length() // 2 - 1, 10), 20)


def repartition_small_scan(scan: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a scan that has far fewer splits than cores, ahead of expensive per-row work.

    A larger scan is returned unchanged, so the shuffle only ever moves a few megabytes per core.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    max_scan_bytes = cores / 2 * _get_sql_conf(scan).filesOpenCostInBytes()
    if MIN_BYTES_PER_TASK < _estimate_scan_bytes(scan) < max_scan_bytes:
        return scan.repartition(cores, *partition_columns)
    return scan
