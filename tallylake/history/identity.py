"""Stable order identities across snapshots, since ``OrderID`` can change between them.

An order is identified by the ``first_date`` and ``first_order_id`` of its first appearance. Its
``change`` in a snapshot is one of:

``same``       its content is in the previous snapshot; duplicates are matched in ID order
``corrected``  it differs only in date, or only in basket, from exactly one removed order, and is
               that order's only such match
``new``        anything else, including an order that reappears after a gap
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.operators.running import SUM, with_running_aggregates
from tallylake.operators.sizing import estimate_block_bits
from tallylake.schemas import ORDER_CONTENT_COLUMNS
from tallylake.sinks.files import replace_folders
from tallylake.sources.snapshots import Snapshots
from tallylake.storage import Workspace, workspace

IDENTITY_SCHEMA = "ingestion_date date, OrderID bigint, first_date date, first_order_id bigint, change string"


def _hash_columns(columns: Iterable[str]) -> Column:
    string_values = F.struct(
        *(F.col(name).cast("string").alias(name) for name in columns)
    )
    return F.unhex(F.md5(F.to_json(string_values, {"ignoreNullFields": "false"})))


def _fingerprint_orders(orders: DataFrame, scratch: Workspace) -> DataFrame:
    """Return each order's ``content`` hash, ``copy`` number and partial hashes (``parts``).

    Each partial hash excludes one correctable column, so a correction to that column preserves it.
    """
    partial_hashes = [
        _hash_columns(name for name in ORDER_CONTENT_COLUMNS if name != excluded_col)
        for excluded_col in ("OrderDate", "products")
    ]
    digests = orders.select(
        "OrderID",
        _hash_columns(ORDER_CONTENT_COLUMNS).alias("content"),
        F.array(*partial_hashes).alias("parts"),
        F.shiftright("OrderID", estimate_block_bits(orders)).alias("block"),
    )
    digests = scratch.store(digests, "digests")
    return with_running_aggregates(
        digests, {"copy": "1"}, SUM, ["block"], ["OrderID"], ["content"]
    ).drop("block")


def _match_corrections(unmatched: DataFrame) -> DataFrame:
    """Map each corrected ``OrderID`` to the identity of the order it replaces (``takes_over``)."""
    candidates = unmatched.selectExpr(
        "OrderID", "earlier.identity", "explode(coalesce(parts, earlier.parts)) AS part"
    )
    match_stats = candidates.groupBy("part").agg(
        F.expr("count(identity) AS vanished"),
        F.expr("min(identity) AS one_vanished"),
        F.expr("count(OrderID) AS appeared"),
        F.expr("min(OrderID) AS one_appeared"),
    )
    return (
        skew_join(
            candidates,
            match_stats.filter("vanished > 0 AND appeared > 0"),
            ["part"],
            "inner",
        )
        .groupBy("OrderID", "identity")
        .agg(
            F.expr("sum(nvl2(OrderID, vanished, appeared)) AS candidates"),
            F.expr("coalesce(OrderID, min(one_appeared)) AS successor"),
            F.expr("coalesce(identity, min(one_vanished)) AS takes_over"),
        )
        .filter("candidates = 1")
        .groupBy("successor", "takes_over")
        .count()
        .filter("count = 2")
        .selectExpr("successor AS OrderID", "takes_over")
    )


def _resolve_identities(
    fingerprints: DataFrame, previous: DataFrame, scratch: Workspace
) -> DataFrame:
    """Add each order's ``change`` type and inherited ``identity``, which is null for new orders."""
    identity_sql = "struct(first_date, first_order_id) AS identity"
    lookup = previous.selectExpr(
        "content", "copy", f"struct({identity_sql}, parts) AS earlier"
    )
    joined = scratch.store(
        fingerprints.join(lookup, ["content", "copy"], "full"), "paired"
    )
    corrections = _match_corrections(
        joined.filter("OrderID IS NULL OR earlier IS NULL")
    )
    return (
        joined.filter("OrderID IS NOT NULL")
        .join(corrections, "OrderID", "left")
        .selectExpr(
            *fingerprints.columns,
            "coalesce(earlier.identity, takes_over) AS identity",
            "nvl2(earlier, 'same', nvl2(takes_over, 'corrected', 'new')) AS change",
        )
    )


def add_snapshot(orders: DataFrame, snapshot_date: date, path: str) -> int:
    """Add an ``orders`` snapshot to the identity table at ``path`` and return the rows written.

    Snapshots must be added in date order. Adding a snapshot is idempotent. The table stores order
    digests, so earlier order snapshots are not reread and baskets are not shuffled.
    """
    history = Snapshots(orders.sparkSession, path)
    with workspace(orders.sparkSession, "identities") as scratch:
        df = _fingerprint_orders(orders, scratch)
        new_identity = F.struct(
            F.lit(snapshot_date).alias("first_date"),
            F.col("OrderID").alias("first_order_id"),
        )
        if previous_date := history.latest_date(
            not_after=snapshot_date - timedelta(days=1)
        ):
            df = _resolve_identities(df, history.read(previous_date), scratch)
            df = df.withColumn("identity", F.coalesce("identity", new_identity))
        else:
            df = df.withColumns({"identity": new_identity, "change": F.lit("new")})
        identities = df.select(
            "*", "identity.*", F.lit(snapshot_date).alias("ingestion_date")
        ).drop("identity")
        return replace_folders(identities, path, "ingestion_date")
