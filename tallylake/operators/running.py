"""Row numbers, running sums and running maxima over groups too large for one task.

A plain window sorts a whole group in one task. Here each group is split into ordered blocks of
bounded size. The window runs within each block and is combined with the aggregate of the preceding
blocks, which comes from a summary with one row per block.

The input is read twice, once for the summary, so it should be a scan or a materialized table. The
``groups`` and ``block_columns`` columns must not be null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.sizing import estimate_block_bits, repartition_small_scan
from tallylake.storage import materialize


class CumulativeAggregate(NamedTuple):
    """SQL templates for an aggregate and for combining two nullable partial results."""

    aggregate: str
    combine: str


SUM = CumulativeAggregate("sum({0})", "coalesce({0} + {1}, {0}, {1})")
MAX = CumulativeAggregate("max({0})", "greatest({0}, {1})")


def with_running_aggregates(
    df: DataFrame,
    exprs: dict[str, str],
    agg: CumulativeAggregate,
    block_columns: Sequence[str],
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within ``groups``, ordered by ``block_columns``, then ``order_by``.

    ``exprs`` maps each output column to the SQL expression that it aggregates.
    """
    keys = [*groups, *block_columns]
    start = Window.unboundedPreceding
    preceding_blocks = (
        Window.partitionBy(*groups).orderBy(*block_columns).rowsBetween(start, -1)
    )
    within_block = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(start, 0)

    def aggregate(expr: str) -> Column:
        return F.expr(agg.aggregate.format(expr))

    block_summary = df.groupBy(*keys).agg(
        *(aggregate(exprs[name]).alias(name) for name in exprs)
    )
    prefix_aggregates = block_summary.select(
        *keys,
        *(aggregate(name).over(preceding_blocks).alias(f"_{name}") for name in exprs),
    )
    return (
        repartition_small_scan(df, *keys)
        .withColumns(
            {name: aggregate(exprs[name]).over(within_block) for name in exprs}
        )
        .join(prefix_aggregates, keys, "left")
        .withColumns(
            {name: F.expr(agg.combine.format(f"_{name}", name)) for name in exprs}
        )
        .drop(*(f"_{name}" for name in exprs))
    )


def _with_line_blocks(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*", f"shiftright(line_no, {estimate_block_bits(lines)}) AS _block"
    )


def with_running_aggregates_per_file(
    lines: DataFrame,
    exprs: dict[str, str],
    agg: CumulativeAggregate,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates ordered by ``line_no``, resetting for each ``file_name``."""
    group_columns = [*groups, "file_name"]
    aggregated = with_running_aggregates(
        _with_line_blocks(lines), exprs, agg, ["_block"], ["line_no"], group_columns
    )
    return aggregated.drop("_block")


def with_row_numbers_in_file_order(
    lines: DataFrame, name: str = "OrderID", groups: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows 1..N without gaps, by ``file_name``, then ``line_no``."""
    block_columns = ["file_name", "_block"]
    numbered = with_running_aggregates(
        _with_line_blocks(lines), {name: "1"}, SUM, block_columns, ["line_no"], groups
    )
    return numbered.drop("_block")


def with_global_running_sums(
    df: DataFrame, exprs: dict[str, str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add global running sums in the total order ``order_by``, using range partitions as blocks."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    # Materialize the blocks, since each evaluation would sample different range boundaries.
    return with_running_aggregates(
        materialize(partitioned, "ranges"), exprs, SUM, ["_block"], order_by
    ).drop("_block")
