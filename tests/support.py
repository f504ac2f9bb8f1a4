"""Shared test helpers."""

import json
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb

from tallylake import cross_checks

DUCKDB_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_duckdb(data_dir, statement):
    """Run a SQL statement in DuckDB and return the result as a pandas DataFrame."""
    return (
        connect_duckdb(data_dir).sql(cross_checks.expand_sql_template(statement)).df()
    )


def sort_rows(records):
    """Sort rows with nulls first, ignoring small floating-point differences."""

    def sort_key(value):
        return value is not None, (
            float(f"{value:.11g}") if isinstance(value, float) else value
        )

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_close(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-12)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, statement):
    """Assert that a DataFrame's column names, types and rows match the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(cross_checks.expand_sql_template(statement))
    types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
    assert_close(df.collect(), expected.fetchall())


def make_basket_json(*items):
    """Serialize (product, quantity) pairs as a JSON array of line items."""
    return json.dumps(
        [{"ProductID": product, "Quantity": quantity} for product, quantity in items]
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    attempts = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())
