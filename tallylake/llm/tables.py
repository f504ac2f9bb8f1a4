"""Read the corpus tables in a data directory.

``documents``  doc_id, text, lang, source, n_chars
``labels``     doc_id, quality, toxic: 0/1 labels for a subset of the documents
``benchmark``  item_id, text: evaluation items that must be excluded from training data
``pages``      page_id, url, html: crawled web pages
"""

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without transforming it."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
