"""Reading the input tables of the lake by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this package reads, each stored as ``<data_dir>/<name>.parquet``.
LISTING_SNAPSHOTS = "listing_snapshots"
LANDING_LINES = "landing_lines"
API_RESPONSES = "api_responses"
INDEX_PAGES = "index_pages"
PROPERTY_DETAILS = "property_details"
PROPERTY_CHANGES = "property_changes"
ROOM_ITEMS = "room_items"
ROOM_CHANGES = "room_changes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_SNAPSHOTS)
