"""Storage locations of the lake's layers and published tables."""

from dataclasses import dataclass

from tallylake.sinks.databases import CatalogDatabase, Database


@dataclass(frozen=True)
class Lake:
    """Bronze, Silver and Gold paths under ``root``, on any file system accessible to Spark."""

    root: str

    @property
    def bronze_orders(self) -> str:
        return f"{self.root}/bronze/orders"

    @property
    def bronze_products(self) -> str:
        return f"{self.root}/bronze/products"

    @property
    def silver(self) -> str:
        """Partition-style path, so Spark can replace the largest table without copying it."""
        return f"{self.root}/silver/table=order_lines"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def output(self) -> str:
        """Default directory for published tables."""
        return f"{self.root}/output"


@dataclass(frozen=True)
class Outlet:
    """Publish target for the dashboard: Parquet and CSV under ``root``, and a SQL ``database``."""

    root: str
    database: Database

    @classmethod
    def in_catalog(cls, root: str, name: str = "sales") -> "Outlet":
        """Create a target whose SQL tables are in the Spark catalog and stored under ``root``."""
        return cls(root, CatalogDatabase(name, f"{root}/{name}.db"))

    @property
    def parquet(self) -> str:
        return f"{self.root}/parquet"

    def csv_path(self, dataset: str) -> str:
        return f"{self.root}/csv/{dataset}.csv"


def parquet_path(base_dir: str, dataset: str) -> str:
    """Return the path of ``dataset`` in a Gold or published Parquet directory."""
    return f"{base_dir}/{dataset}.parquet"
