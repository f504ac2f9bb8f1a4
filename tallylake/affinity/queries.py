"""Affinity queries over the exported orders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.affinity import itemsets, network, similarity
from tallylake.sources import tables

# Two products are strongly linked if they co-occur in at least 10% of each product's orders.
STRONG_LINK_CONDITION = "orders_both * 10 >= greatest(orders_a, orders_b)"


def _load_product_sets(spark: SparkSession, data_dir: str) -> itemsets.ProductSets:
    return itemsets.build_product_sets(tables.orders(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    return itemsets.compute_association_rules(_load_product_sets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products frequently ordered together, as candidates for bundles."""
    return itemsets.mine_frequent_itemsets(_load_product_sets(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the products sold into connected components of strong co-purchase links."""
    sets = _load_product_sets(spark, data_dir)
    products = sets.rows.selectExpr("explode(products) AS ProductID").distinct()
    return network.find_connected_components(
        products, itemsets.compute_association_rules(sets).filter(STRONG_LINK_CONDITION)
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph built from ``product_pairs``."""
    return network.compute_page_rank(
        product_pairs(spark, data_dir), weight="orders_both"
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs whose product sets have a Jaccard similarity of at least 0.5."""
    return similarity.similar_ranges(tables.items(spark, data_dir))
