"""Warehouse models over the raw listing table.

The raw table holds one row per listing sighting in a daily batch. The models
here are lazy ``DataFrame -> DataFrame`` functions; Catalyst inlines them into
one plan when the mart is built, prunes the scan to the columns they use and
runs the averages as partial plus final aggregation.

    staged rows -> property_base (latest row per listing, CRM id and path)
                -> price_history (first sighting of each price/status state)
    price_history + property_base -> history_with_postcode -> postcode_avg_price
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions import text as T
from hearthlake.operators.history import close_intervals, consecutive_versions, first_per_state
from hearthlake.operators.latest import top_per_key
from hearthlake.sources.tables import listing_snapshots

# Base model columns: (output name, source column) in output order.
BASE_RENAMES = [
    ("prop_id", "prop_key"),
    ("path", "path"),
    ("crm_id", "prop_crm_id"),
    ("latitude", "prop_latitude"),
    ("longitude", "prop_longitude"),
    ("slug", "prop_slug"),
    ("address", "page_display_address"),
]
BASE_TAIL = [
    ("area", "prop_area"),
    ("building_type", "prop_building_0"),
    ("floorarea_type", "prop_floorarea_type"),
    ("publish_flag", "prop_status"),
]
BASE_NUMBERS = [
    ("bedrooms", "prop_bedroom"),
    ("bathrooms", "prop_bathroom"),
    ("property_type", "prop_reception"),
]

# Columns that the models read besides those of the silver tables.
NUMBER_COLUMNS = {
    "prop_price": "bigint", "prop_bedroom": "bigint", "prop_bathroom": "bigint", "prop_reception": "bigint",
    "prop_latitude": "double", "prop_longitude": "double",
}
TEXT_COLUMNS = [
    "prop_crm_id", "prop_slug", "page_display_address", "prop_area", "prop_building_0", "prop_floorarea_type",
    "prop_status", "prop_price_qualifier", "prop_extras_modified_on", "prop_extras_created_on", "prop_listing_history_agent",
]

HISTORY_COLUMNS = ["property_id", "price", "price_qualifier", "status", "valid_from", "valid_to"]


def stage_properties(snapshots: DataFrame, snapshot_date=None) -> DataFrame:
    """Staged property rows: the raw rows plus ``snapshot_date``.

    ``snapshot_date`` defaults to each row's ``load_date``; pass a date to
    stamp every row with one run date instead.
    """
    if snapshot_date is None:
        value = F.col("load_date")
    elif isinstance(snapshot_date, (dt.date, str)):
        value = F.lit(snapshot_date).cast("date")
    else:
        value = snapshot_date
    return snapshots.withColumn("snapshot_date", value)


BASE_KEYS = ["prop_key", "prop_crm_id", "path"]
BASE_ORDER = ["ingested_at", "load_date", "prop_extras_modified_on", "page_display_address", "prop_status"]
BASE_PAYLOAD = sorted(
    {src for _, src in BASE_RENAMES + BASE_TAIL + BASE_NUMBERS}
    | {"prop_extras_created_on", "prop_listing_history_agent"}
    | set(BASE_ORDER)
)


def base_candidates(staged: DataFrame) -> DataFrame:
    """The current raw row per (listing id, CRM id, path), nulls equal.

    The current row has the greatest ``ingested_at`` (text), then load date,
    modification time, display address and status (nulls least). Applying
    this again to a union of its own outputs gives the same answer, so
    results for separate batches can be merged.
    """
    return top_per_key(staged, BASE_KEYS, BASE_ORDER, BASE_PAYLOAD)


def base_from_candidates(latest: DataFrame) -> DataFrame:
    """Base model columns, with town and postcode parsed from the address."""
    addr = F.col("page_display_address")
    return latest.select(
        *[F.col(src).alias(name) for name, src in BASE_RENAMES],
        T.town_from_address(addr).alias("town"),
        T.postcode_from_address(addr).alias("postcode"),
        *[F.col(src).alias(name) for name, src in BASE_TAIL],
        T.calendar_date("prop_extras_created_on").alias("created_date"),
        *[F.col(src).cast("bigint").alias(name) for name, src in BASE_NUMBERS],
        F.col("prop_listing_history_agent").alias("agent_id"),
    )


def property_base(staged: DataFrame) -> DataFrame:
    """One current row per (listing id, CRM id, path) with renamed attributes
    and town and postcode parsed from the display address."""
    return base_from_candidates(base_candidates(staged))


def postcode_candidates(staged: DataFrame) -> DataFrame:
    """The current row per (listing id, CRM id, path) carrying only the
    ordering columns, which include the display address. It picks the same
    rows as :func:`base_candidates` for everything the postcode mart reads,
    with a much narrower scan and aggregation buffer."""
    return top_per_key(staged, BASE_KEYS, BASE_ORDER, BASE_ORDER)


def postcode_base(latest: DataFrame) -> DataFrame:
    """(prop_id, crm_id, path, postcode) from current-row candidates."""
    return latest.select(
        F.col("prop_key").alias("prop_id"),
        F.col("prop_crm_id").alias("crm_id"),
        "path",
        T.postcode_from_address("page_display_address").alias("postcode"),
    )


def version_candidates(staged: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """The first sighting of each distinct (listing, price, status), nulls
    equal: least ``date_col``, then load time, then qualifier (nulls first).
    Re-applying it to a union of its outputs merges separate batches."""
    return first_per_state(
        staged,
        entity="prop_key",
        state=["prop_price", "prop_status"],
        order=[date_col, "ingested_at", "prop_price_qualifier"],
        carried=[],
    )


def history_from_candidates(firsts: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Versions closed the day before the listing's next version starts."""
    versions = firsts.select(
        F.col("prop_key").alias("property_id"),
        F.col("prop_price").cast("bigint").alias("price"),
        F.col("prop_price_qualifier").alias("price_qualifier"),
        F.col("prop_status").alias("status"),
        F.col(date_col).cast("date").alias("valid_from"),
    )
    closed = close_intervals(versions, "property_id", "valid_from", ["price", "status"])
    return closed.select(*HISTORY_COLUMNS)


def price_history(staged: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Type-2 history of price and status.

    The first sighting of each distinct (listing, price, status) is a version
    starting on its ``date_col``; it ends the day before the listing's next
    version starts. A return to an earlier state is no new version.
    """
    return history_from_candidates(version_candidates(staged, date_col), date_col)


def price_history_consecutive(staged: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Price and status history with a new version at every change between
    consecutive sightings, so A, B, A gives three versions."""
    rows = staged.where(F.col("prop_key").isNotNull())
    versions = consecutive_versions(
        rows,
        entity="prop_key",
        state=["prop_price", "prop_status"],
        order=[date_col, "ingested_at", "prop_price", "prop_status"],
        carried="prop_price_qualifier",
        start="valid_from",
    )
    closed = close_intervals(versions, "prop_key", "valid_from", ["__seq"])
    return closed.select(
        F.col("prop_key").alias("property_id"),
        F.col("prop_price").cast("bigint").alias("price"),
        F.col("prop_price_qualifier").alias("price_qualifier"),
        F.col("prop_status").alias("status"),
        F.col("valid_from").cast("date").alias("valid_from"),
        "valid_to",
        "__seq",
    )


def history_with_postcode(history: DataFrame, base: DataFrame) -> DataFrame:
    """Every version joined to its listing's base rows; versions without a
    base row (null id included) are kept with null path and postcode. A
    listing with two base rows doubles its versions."""
    b = base.select(F.col("prop_id"), "crm_id", "path", "postcode")
    joined = history.join(b, history["property_id"] == b["prop_id"], "left")
    return joined.select(
        "property_id", "price", "status", "valid_from", "valid_to", "crm_id", "path", "postcode"
    )


def postcode_avg_price(joined: DataFrame) -> DataFrame:
    """Mean price per postcode over every version, past and present; null
    prices are ignored and a null postcode is one group."""
    return joined.groupBy("postcode").agg(F.avg("price").cast("double").alias("average_price"))


def listings_as_of(history: DataFrame, as_of) -> DataFrame:
    """The version of each listing valid on ``as_of``."""
    day = F.lit(as_of).cast("date")
    valid = (
        F.col("property_id").isNotNull()
        & (F.col("valid_from") <= day)
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
    )
    return history.where(valid).select("property_id", "price", "price_qualifier", "status", "valid_from")


def listing_price_changes(consecutive: DataFrame) -> DataFrame:
    """Each change of price between consecutive versions of a listing, with
    the percentage change (null from a price of 0)."""
    from pyspark.sql import Window

    w = Window.partitionBy("property_id").orderBy("__seq")
    prev = consecutive.withColumn("old_price", F.lag("price").over(w))
    changes = prev.where(
        F.col("old_price").isNotNull() & F.col("price").isNotNull() & (F.col("old_price") != F.col("price"))
    )
    pct = F.when(
        F.col("old_price") != 0,
        (F.col("price") - F.col("old_price")).cast("double") / F.col("old_price") * 100.0,
    )
    return changes.select(
        "property_id",
        F.col("valid_from").alias("changed_on"),
        "old_price",
        F.col("price").alias("new_price"),
        pct.alias("change_pct"),
    )


# ---------------------------------------------------------------- checks

def check_history_key_unique(history: DataFrame) -> DataFrame:
    """Keys ``<listing id>-<start date>`` held by more than one version."""
    key = F.concat(F.col("property_id"), F.lit("-"), F.date_format("valid_from", "yyyy-MM-dd"))
    return (
        history.select(key.alias("key_text"))
        .where(F.col("key_text").isNotNull())
        .groupBy("key_text")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where("versions > 1")
    )


def check_history_id_present(history: DataFrame) -> DataFrame:
    """Versions without a listing id."""
    return history.where(F.col("property_id").isNull()).select("price", "status", "valid_from", "valid_to")


BASE_REQUIRED_COLUMNS = ["property_id", "slug", "postcode"]


def check_columns(spark: SparkSession, df: DataFrame, required=BASE_REQUIRED_COLUMNS) -> DataFrame:
    """Required column names missing from ``df`` (exact, case-sensitive).

    Only the schema is inspected; no rows are read.
    """
    present = set(df.columns)
    missing = [(c,) for c in required if c not in present]
    return spark.createDataFrame(missing, "missing_column string")


def address_parse_report(base: DataFrame) -> DataFrame:
    """Base rows whose display address cannot give a sound town and postcode."""
    addr = F.col("address")
    problem = (
        F.when(addr.isNull(), "no_address")
        .when(F.size(F.split(addr, ",", -1)) < 3, "few_parts")
        .when(F.col("postcode") == "", "empty_postcode")
    )
    return base.select("prop_id", "crm_id", "path", "address", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


# ------------------------------------------------------- table entry points

def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_properties(listing_snapshots(spark, data_dir))


def property_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_base(_staged(spark, data_dir))


def price_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_history(_staged(spark, data_dir))


def price_history_consecutive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_history_consecutive(_staged(spark, data_dir)).drop("__seq")


def history_with_postcode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return history_with_postcode(price_history(staged), property_base(staged))


def postcode_avg_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship mart: mean asking price per postcode over all price versions."""
    staged = _staged(spark, data_dir)
    base = postcode_base(postcode_candidates(staged))
    return postcode_avg_price(history_with_postcode(price_history(staged), base))


AS_OF_DAY = "2025-04-01"


def listings_as_of_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DAY) -> DataFrame:
    return listings_as_of(price_history_table(spark, data_dir), as_of)


def listing_price_changes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_price_changes(price_history_consecutive(_staged(spark, data_dir)))


def check_history_key_unique_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_history_key_unique(price_history_table(spark, data_dir))


def check_history_id_present_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_history_id_present(price_history_table(spark, data_dir))


def check_base_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_columns(spark, property_base_table(spark, data_dir))


def address_parse_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_parse_report(property_base_table(spark, data_dir))
