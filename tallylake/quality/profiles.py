"""Column-level profiling of each delivery, to detect schema and data drift early."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.cells import null_if_missing
from tallylake.functions.csv_syntax import split_raw_cells, unquote_cell
from tallylake.operators.frames import union_all
from tallylake.operators.hot_keys import skew_join
from tallylake.sinks.files import replace_folders
from tallylake.sources.csv_lines import CsvLines

PROFILE_SCHEMA = (
    "run_id bigint, dataset string, column_name string, drift string, records bigint, "
    "missing bigint, distinct_values bigint, top_value string, top_count bigint, max_length bigint"
)


def _compute_value_stats(lines: CsvLines, columns: DataFrame) -> DataFrame:
    cells = (
        lines.rows.filter("is_record")
        .selectExpr(
            "part",
            "line_no",
            f"posexplode({split_raw_cells('line_text')}) AS (place, value)",
        )
        .withColumn("value", F.expr(unquote_cell("value")))
        .filter(null_if_missing("value").isNotNull())
    )
    return (
        skew_join(cells, columns, ["part", "place"], "inner", spread_by=["line_no"])
        .groupBy("run_id", "column_name", "value")
        .count()
        .groupBy("run_id", "column_name")
        .agg(
            F.expr("sum(count) AS filled"),
            F.expr("count(*) AS distinct_values"),
            F.expr("min(struct(-count, value)).value AS top_value"),
            F.expr("max(count) AS top_count"),
            F.expr("bigint(max(length(value))) AS max_length"),
        )
    )


def _detect_schema_drift(columns: DataFrame, runs: DataFrame) -> DataFrame:
    """Label columns as added, kept or dropped in each run, relative to the previous run."""
    # The unpartitioned window is safe: it has only one row per run.
    next_run = (
        F.lead("run_id").over(Window.orderBy("run_ts", "run_id")).alias("next_run")
    )
    unpivot_expr = "stack(2, run_id, true, next_run, false) AS (run_id, is_own)"
    return (
        columns.select("run_id", "column_name")
        .distinct()
        .join(
            runs.join(columns, "run_id", "left_semi").select("run_id", next_run),
            "run_id",
        )
        .selectExpr("column_name", unpivot_expr)
        .filter("run_id IS NOT NULL")
        .groupBy("run_id", "column_name")
        .agg(
            F.expr(
                "if(every(is_own), 'added', if(any(is_own), 'kept', 'dropped')) AS drift"
            )
        )
    )


def profile_columns(lines: CsvLines, runs: DataFrame) -> DataFrame:
    """Profile one dataset per ``run_id`` and ``column_name``, from ``lines`` keyed by ``run_id``.

    ``drift`` is ``added``, ``kept`` or ``dropped`` relative to the previous run that included this
    dataset. ``missing`` counts the run's ``records`` with no value in the column. The other metrics
    cover non-missing values; ties for ``top_value`` go to the smallest value.
    """
    columns = (
        lines.headers.selectExpr("*", "posexplode(names) AS (place, column_name)")
        .filter("array_position(names, column_name) = place + 1")
        .drop("header", "names")
    )
    record_counts = lines.rows.groupBy("run_id").agg(
        F.expr("count_if(is_record) AS records")
    )
    return (
        _detect_schema_drift(columns, runs)
        .join(record_counts, "run_id")
        .join(_compute_value_stats(lines, columns), ["run_id", "column_name"], "left")
        .fillna(0, ["filled", "distinct_values", "top_count"])
        .selectExpr("* EXCEPT (filled)", "records - filled AS missing")
    )


def write_profiles(datasets: dict[str, CsvLines], runs: DataFrame, path: str) -> int:
    """Write column profiles partitioned by ``run_id``, overwriting only those of ``runs``."""
    profiles = union_all(
        profile_columns(lines, runs).withColumn("dataset", F.lit(name))
        for name, lines in datasets.items()
    )
    return replace_folders(profiles, path, "run_id")
