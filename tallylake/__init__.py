"""Sales analytics on Spark that builds dashboard tables from order and catalogue CSV files."""

from tallylake.errors import DeliveryRefused, FaultyBaskets, InputMissing
from tallylake.plans.lake import Lake, Outlet
from tallylake.plans.refresh import refresh
from tallylake.sinks.databases import CatalogDatabase, JdbcDatabase
from tallylake.sources.csv_records import CsvOptions
from tallylake.sources.snapshots import Snapshots

__all__ = [
    "CatalogDatabase",
    "CsvOptions",
    "DeliveryRefused",
    "FaultyBaskets",
    "InputMissing",
    "JdbcDatabase",
    "Lake",
    "Outlet",
    "Snapshots",
    "refresh",
]
