"""End-to-end jobs: raw batches to silver, and silver to the warehouse.

``build_silver_incremental`` appends every pending raw batch to the six
silver tables. Each table is partitioned by ``batch_id`` (the batch's load
time) and written with dynamic partition overwrite, properties last. The set
of already loaded listing ids is read from the properties table excluding
the batches being written, so a run that failed between two writes can be
retried with the same input and produces the same tables as a clean run.

``build_warehouse`` publishes staging and intermediate views, rebuilds the
postcode price mart as a table, gathers its statistics and runs the data
tests, reporting their rows without stopping the build.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions import text as T
from hearthlake.operators.latest import top_per_key
from hearthlake.plans import silver as SV
from hearthlake.plans import warehouse as W
from hearthlake.session import materialize, new_run_folder
from hearthlake.sources.lake import partition_values, read_partitioned, write_partitions
from hearthlake.sources.tables import listing_snapshots

log = logging.getLogger(__name__)

BATCH_ID = "batch_id"

# Sort order of each stored silver table within its files.
SORT_KEYS = {
    "properties": ["id"],
    "rooms": ["property_id", "room_index"],
    "images": ["property_id", "image_index"],
    "agents": ["agent_id"],
    "locations": ["postcode"],
    "energy": ["property_id"],
}


def silver_table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def read_silver(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    return read_partitioned(spark, silver_table_path(root, table), [BATCH_ID])


def build_silver_incremental(
    spark: SparkSession, raw: DataFrame, silver_root: str, cluster: bool = False
) -> DataFrame:
    """Append the new listings of every batch in ``raw`` to the silver tables
    under ``silver_root`` and return (ingested_at, table_name, rows_appended)
    for each batch and table that received rows.

    ``cluster`` range-partitions each table by batch before writing; use it
    for a backfill of many large batches, where it keeps a few files per
    batch. A daily run holds one batch and does not need it.

    The report has one row per batch and table, so it is bounded by the
    number of batches and is returned as a small local table.
    """
    sightings = raw.select(SV.KEY, SV.BATCH)
    stored = silver_table_path(silver_root, "properties")
    stored_since = min(partition_values(spark, stored, BATCH_ID), default=None)
    if stored_since is None:
        kept = SV.first_batch_rows(raw)
    else:
        # Both the pending batches and the first batch of each listing come from
        # these two columns; a stream's rows would be read whole for each.
        sightings = sightings.persist(StorageLevel.MEMORY_AND_DISK)
        pending = sightings.select(F.col(SV.BATCH).alias(BATCH_ID)).distinct()
        props = spark.read.schema(f"id string, {BATCH_ID} string").parquet(stored)
        seen = (
            props.join(pending, BATCH_ID, "left_anti")
            .select(F.col("id").alias(SV.KEY))
            .distinct()
        )
        kept = SV.first_batch_rows(raw, seen, stored_since, sightings)
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    batches = max(1, kept.select(SV.BATCH).distinct().count())
    # Exact, since it may track every batch.
    rows_per_batch = F.expr(f"approx_top_k({BATCH_ID}, {batches}, {batches})").alias("batches")

    def write(name: str) -> list:
        table = SV.BUILDERS[name](kept).withColumn(BATCH_ID, F.col(SV.BATCH_COLUMN[name]))
        written = Observation()
        write_partitions(
            table, silver_table_path(silver_root, name), [BATCH_ID], SORT_KEYS[name], cluster=cluster,
            observe=(written, rows_per_batch),
        )
        return [(r["item"], name, r["count"]) for r in written.get["batches"] if r["item"]]

    try:
        children = [n for n in SV.TABLE_ORDER if n != "properties"]
        # The child tables are independent jobs over the same cached rows and
        # run concurrently; properties, which marks a batch as loaded, is
        # written only after all of them succeeded.
        with ThreadPoolExecutor(max_workers=len(children)) as pool:
            rows = [r for part in pool.map(write, children) for r in part]
        rows += write("properties")
    finally:
        kept.unpersist()
        sightings.unpersist()
    return spark.createDataFrame(rows, "ingested_at string, table_name string, rows_appended bigint")


def build_silver_incremental_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all raw listing batches into a fresh silver lake and report the
    rows appended per batch and table."""
    root = new_run_folder(spark, "silver")
    return build_silver_incremental(spark, listing_snapshots(spark, data_dir), root)


# --------------------------------------------------------------- warehouse

MART_TABLE = "postcode_avg_price"


def publish_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Rebuild the table ``name`` from ``df``, gather its statistics and return it."""
    location = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(location)
    # Pointing the table at the new files leaves no moment without it.
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    return spark.table(name)


def build_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    silver_root: str,
    warehouse_root: str,
    mart_table: str = MART_TABLE,
    run_date=None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish the warehouse models and rebuild the mart.

    Staging views are ``staged_listings``, whose ``snapshot_date`` is the load
    date, and ``silver_<table>`` for each silver table; that of the rooms
    carries the run's date (``run_date``, default today in UTC).
    Returns the mart table and each data test's offending rows, written in
    full under ``warehouse_root/checks`` (an empty table is a pass).
    """
    import datetime as dt

    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    staged = W.stage_properties(raw)
    staged.createOrReplaceTempView("staged_listings")
    silver = {}
    for table in SV.TABLE_ORDER:
        df = read_silver(spark, silver_root, table)
        if df is None:
            raise FileNotFoundError(f"silver table {table} is missing under {silver_root}")
        silver[table] = df
        if table == "rooms":
            df = df.withColumn("snapshot_date", F.lit(run_date).cast("date"))
        df.createOrReplaceTempView(f"silver_{table}")

    base = W.property_base(staged)
    history = W.price_history(staged)
    models = {
        "property_base": base,
        "price_history": history,
        "room_sizes": SV.room_sizes(silver["rooms"]),
        "agent_dim": SV.agent_dim(silver["agents"]),
        "location_dim": SV.location_dim(silver["locations"]),
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)

    # The mart and the data tests share one reduction of the raw rows.
    versions = W.history_from_candidates(materialize(W.version_candidates(staged)))
    mart = W.postcode_avg_price(
        W.history_with_postcode(versions, W.postcode_base(W.postcode_candidates(staged)))
    )
    published = publish_table(spark, mart, warehouse_root, mart_table)

    checks = {
        "check_history_key_unique": W.check_history_key_unique(versions),
        "check_history_id_present": W.check_history_id_present(versions),
        "check_base_columns": W.check_columns(spark, base),
    }
    results = {}
    for name, df in checks.items():
        path = f"{warehouse_root.rstrip('/')}/checks/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        found = spark.read.parquet(path)
        results[name] = found
        failures = found.count()
        if failures:
            log.warning("data test %s failed: %d rows in %s", name, failures, path)
    return published, results


def build_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and then the warehouse from the raw listing table; the
    result is the rebuilt postcode price mart."""
    root = new_run_folder(spark, "warehouse")
    raw = listing_snapshots(spark, data_dir)
    build_silver_incremental(spark, raw, f"{root}/silver")
    mart, _ = build_warehouse(spark, raw, f"{root}/silver", f"{root}/marts")
    return mart


# ------------------------------------------------------- keyed store shape

PROPERTY_DETAILS_COLUMNS = [
    ("id", "string"), ("listed_title", "string"), ("location", "string"), ("bedroom", "bigint"),
    ("price", "bigint"), ("latitude", "double"), ("house_name", "string"), ("house_number", "string"),
    ("country", "string"), ("postcode", "string"), ("longitude", "double"), ("bathroom", "bigint"),
    ("reception", "bigint"), ("floorarea_min", "bigint"), ("accomadation_summary", "string"),
    ("status", "string"), ("address", "string"), ("ingested_at", "string"),
]


def conform_property_details(raw: DataFrame) -> DataFrame:
    """Raw listing rows cast into the 18-column keyed property details shape:
    the latest row per listing id (by load time, then load date), sorted by id."""
    source = {
        "id": F.col("prop_key"),
        "listed_title": F.col("prop_title"),
        "location": F.col("prop_area"),
        "bedroom": F.col("prop_bedroom"),
        "price": F.col("prop_price"),
        "latitude": F.col("prop_latitude"),
        "house_name": F.col("prop_address_house_name"),
        "house_number": F.col("prop_address_house_number"),
        "country": F.col("prop_address_country"),
        "postcode": F.col("prop_address_postcode"),
        "longitude": F.col("prop_longitude"),
        "bathroom": F.col("prop_bathroom"),
        "reception": F.col("prop_reception"),
        "floorarea_min": F.col("prop_floorarea_min"),
        "accomadation_summary": T.clean_summary("prop_accomadation_summary"),
        "status": F.col("prop_status"),
        "address": F.col("page_display_address"),
        "ingested_at": F.col("ingested_at"),
    }
    shaped = raw.where(F.col("prop_key").isNotNull()).select(
        *[source[name].cast(typ).alias(name) for name, typ in PROPERTY_DETAILS_COLUMNS],
        F.col("load_date").alias("__load_date"),
    )
    names = [n for n, _ in PROPERTY_DETAILS_COLUMNS]
    latest = top_per_key(shaped, ["id"], ["ingested_at", "__load_date"], names)
    return latest.select(*names).orderBy("id")


def conform_property_details_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_property_details(listing_snapshots(spark, data_dir))
