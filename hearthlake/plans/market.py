"""Market analyses: comparable listings, price index, relisting gaps, and the
wide table of listings behind the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.functions import text as T
from hearthlake.operators.latest import top_per_key
from hearthlake.operators.nearest import nearest_on_globe
from hearthlake.plans.analytics import listing_identity_clusters
from hearthlake.plans.jobs import publish_table
from hearthlake.plans import silver as SV
from hearthlake.plans.warehouse import listing_price_changes, price_history_consecutive, stage_properties
from hearthlake.session import new_run_folder
from hearthlake.sources.tables import listing_snapshots

KEY = "prop_key"
COMPARABLES = 5


def comparable_listings(rows: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """The ``k`` nearest other listings with as many bedrooms, with their price.

    Each listing counts with its latest row; those without a price, a bedroom
    count or sound coordinates are left out.
    """
    order = ["load_date", "ingested_at", "prop_price", "prop_bedroom", "prop_latitude", "prop_longitude"]
    latest = top_per_key(rows.where(F.col(KEY).isNotNull()), [KEY], order, order[2:])
    lat, lon = F.col("prop_latitude"), F.col("prop_longitude")
    sound = F.col("prop_price").isNotNull() & F.col("prop_bedroom").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
    kept = latest.where(sound & ~((lat == 0) & (lon == 0)))
    near = nearest_on_globe(kept, k, KEY, "prop_bedroom", "prop_latitude", "prop_longitude")
    prices = kept.select(F.col(KEY).alias("neighbour"), F.col("prop_price").cast("bigint").alias("price"))
    return near.join(prices, "neighbour").select(
        F.col("id").alias("property_id"), "rank", F.col("neighbour").alias("comparable_id"), "distance_km", "price"
    )


def monthly_medians(rows: DataFrame) -> DataFrame:
    """(town, month_start, bedrooms, listings, median_price) over the last priced
    row of each listing in each month."""
    priced = rows.where(
        F.col(KEY).isNotNull() & F.col("prop_bedroom").isNotNull() & F.col("page_display_address").isNotNull() & (F.col("prop_price") >= 1)
    )
    month = priced.withColumn("month_start", F.trunc("load_date", "month"))
    order = ["load_date", "ingested_at", "prop_price", "prop_bedroom", "page_display_address"]
    kept = top_per_key(month, [KEY, "month_start"], order, order[2:])
    town = F.coalesce(T.town_from_address("page_display_address"), F.lit(""))
    return kept.groupBy(town.alias("town"), "month_start", F.col("prop_bedroom").alias("bedrooms")).agg(
        F.count(F.lit(1)).alias("listings"), F.median("prop_price").alias("median_price")
    )


def price_index(medians: DataFrame) -> DataFrame:
    """(town, month_start, listings, price_index), 100 in a town's first month.

    Each month is linked to the town's previous one over the bedroom counts that
    both have, weighted with the listings of the earlier month, so that a
    change in the mix of listings alone does not move the index.
    """
    towns = medians.groupBy("town", "month_start").agg(F.sum("listings").alias("listings"))
    by_month = Window.partitionBy("town").orderBy("month_start")
    months = towns.withColumn("before", F.lag("month_start").over(by_month))
    old = medians.select("town", F.col("month_start").alias("before"), "bedrooms", F.col("listings").alias("weight"), F.col("median_price").alias("old_price"))
    steps = medians.drop("listings").join(months.select("town", "month_start", "before"), ["town", "month_start"]).join(old, ["town", "before", "bedrooms"])
    links = steps.groupBy("town", "month_start").agg(
        (F.sum(F.col("weight") * F.col("median_price")) / F.sum(F.col("weight") * F.col("old_price"))).alias("link")
    )
    linked = months.join(links, ["town", "month_start"], "left")
    index = 100 * F.product(F.coalesce("link", F.lit(1.0))).over(by_month)
    return linked.select("town", "month_start", "listings", index.alias("price_index"))


def relisting_price_gaps(rows: DataFrame) -> DataFrame:
    """For listings of a home that was withdrawn before under another id, the old
    and the new asking price.

    An as-of join within each home: ends and starts of its listings stand in one
    order of days, and every start takes the last unsold end before it, so no
    pairs of a home's listings are formed.
    """
    keyed = rows.where(F.col(KEY).isNotNull())
    days = keyed.groupBy(F.col(KEY).alias("property_id")).agg(F.min("load_date").alias("first_day"), F.max("load_date").alias("last_day"))
    state = F.struct("price", "status")
    versions = price_history_consecutive(stage_properties(keyed)).groupBy("property_id").agg(
        F.min_by(state, "__seq").alias("first"), F.max_by(state, "__seq").alias("last")
    )
    homes = listing_identity_clusters(rows).where("cluster_size > 1").select("property_id", "cluster_id")
    listings = homes.join(days, "property_id").join(versions, "property_id")

    unsold = ~F.coalesce(F.lower(F.trim("last.status")) == "sold", F.lit(False))
    events = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(0).alias("kind"), F.col("first.price").alias("price")),
        F.struct(F.col("last_day").alias("day"), F.lit(1).alias("kind"), F.col("last.price").alias("price")),
    )
    ordered = listings.select("cluster_id", "property_id", unsold.alias("unsold"), F.inline(events))
    # Starts come before ends of the same day; of several ends the least id comes last.
    so_far = Window.partitionBy("cluster_id").orderBy("day", "kind", F.col("property_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    end = F.when((F.col("kind") == 1) & F.col("unsold"), F.struct("property_id", "day", "price"))
    matched = ordered.withColumn("old", F.last(end, ignorenulls=True).over(so_far)).where("kind = 0 and old is not null")
    return matched.select(
        F.col("property_id").alias("relisted_id"), F.col("old.property_id").alias("withdrawn_id"), "cluster_id",
        F.col("old.day").alias("withdrawn_on"), F.col("day").alias("relisted_on"),
        F.col("old.price").alias("old_price"), F.col("price").alias("new_price"), (F.col("price") - F.col("old.price")).alias("price_gap"),
    )


def listing_big_table(rows: DataFrame) -> DataFrame:
    """One row per listing: days seen, latest state, price course, and how many
    rooms and photos it has, with the summed floor area of the measured rooms.

    Each part is reduced to one row per listing before the parts are joined.
    """
    keyed = rows.where(F.col(KEY).isNotNull())
    order = [
        "load_date", "ingested_at", "prop_price", "prop_status", "page_display_address", "prop_bedroom",
        "prop_extras_extras_field_p_ber_rating", "prop_crm_negotiator_id_name",
    ]
    last = F.max(F.struct(*order)).alias("last")
    state = keyed.groupBy(F.col(KEY).alias("property_id")).agg(F.min("load_date").alias("first_seen"), last)
    versions = price_history_consecutive(stage_properties(keyed))
    first = versions.where("__seq = 1").select("property_id", F.col("price").alias("first_price"))
    changes = listing_price_changes(versions).groupBy("property_id").agg(F.count(F.lit(1)).alias("price_changes"))
    kept = SV.first_batch_rows(rows)
    sizes = SV.room_sizes(SV.rooms(kept)).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("rooms"), F.sum(F.col("length_m") * F.col("width_m")).alias("room_area_m2")
    )
    photos = SV.images(kept).groupBy("property_id").agg(F.count(F.lit(1)).alias("images"))
    wide = state
    for part in (first, changes, sizes, photos):
        wide = wide.join(part, "property_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return wide.select(
        "property_id", "first_seen", F.col("last.load_date").alias("last_seen"),
        T.town_from_address("last.page_display_address").alias("town"), T.postcode_from_address("last.page_display_address").alias("postcode"),
        F.col("last.prop_status").alias("status"), "first_price", F.col("last.prop_price").cast("bigint").alias("price"), count("price_changes"),
        F.col("last.prop_bedroom").cast("bigint").alias("bedrooms"), count("rooms"), "room_area_m2", count("images"),
        F.col("last.prop_extras_extras_field_p_ber_rating").alias("energy_rating"), F.col("last.prop_crm_negotiator_id_name").alias("agent_name"),
    )


# ------------------------------------------------------- table entry points

def listing_big_table_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table of listings, published anew."""
    return publish_table(spark, listing_big_table(listing_snapshots(spark, data_dir)), new_run_folder(spark, "market"), "listing_big_table")


def comparable_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparable_listings(listing_snapshots(spark, data_dir))


def price_index_by_town_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index over the monthly medians, which are kept as a table."""
    path = new_run_folder(spark, "market") + "/monthly_medians"
    monthly_medians(listing_snapshots(spark, data_dir)).write.parquet(path)
    return price_index(spark.read.parquet(path))


def relisting_price_gaps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return relisting_price_gaps(listing_snapshots(spark, data_dir))
