"""Writers for Parquet and CSV directories, SQL databases, and incrementally updated tables."""
