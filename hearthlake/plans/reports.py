"""Reports over the raw listing sightings.

Each report is one or two aggregations. They group by the report's own key
with Spark's partial (map-side) aggregation, so a listing or agent that
appears in a large share of rows is pre-reduced in every input partition;
windows are only used over already-aggregated rows whose count per key is
bounded (emails per agent); where a group can be large (ids sharing one
address) the group size is an aggregation joined back instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.functions import text as T
from hearthlake.operators.latest import top_per_key
from hearthlake.sources.tables import listing_snapshots

KEY = "prop_key"
AGENT = "prop_crm_negotiator_id_id"
EMAIL = "prop_crm_negotiator_id_email"


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(KEY).isNotNull())


def listing_lifespans(rows: DataFrame) -> DataFrame:
    """Per listing: first and last day, sightings, batches, prices and paths."""
    return _keyed(rows).groupBy(F.col(KEY).alias("property_id")).agg(
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("ingested_at").alias("batches"),
        F.countDistinct("prop_price").alias("prices"),
        F.countDistinct("path").alias("paths"),
    )


def daily_listing_counts(rows: DataFrame) -> DataFrame:
    """Per landing day: rows, listings, listings first seen that day, batches
    and rows without an id."""
    per_day = rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(KEY).alias("listings"),
        F.countDistinct("ingested_at").alias("batches"),
        F.sum(F.col(KEY).isNull().cast("bigint")).alias("null_ids"),
    )
    firsts = _keyed(rows).groupBy(KEY).agg(F.min("load_date").alias("load_date"))
    new = firsts.groupBy("load_date").agg(F.count(F.lit(1)).alias("new_listings"))
    out = per_day.join(new, "load_date", "left")
    return out.select(
        "load_date", "row_count", "listings",
        F.coalesce("new_listings", F.lit(0)).cast("bigint").alias("new_listings"),
        "batches", "null_ids",
    )


def _priced_sightings(rows: DataFrame) -> DataFrame:
    """Distinct (listing, day, price, postcode) for rows with id and price."""
    priced = rows.where(F.col(KEY).isNotNull() & F.col("prop_price").isNotNull())
    return priced.select(
        KEY, "load_date", "prop_price", T.postcode_from_address("page_display_address").alias("postcode")
    ).distinct()


def postcode_price_by_month(rows: DataFrame) -> DataFrame:
    """Monthly listings, mean, least and greatest asking price per postcode."""
    d = _priced_sightings(rows).withColumn("month_start", F.trunc("load_date", "month"))
    return d.groupBy("postcode", "month_start").agg(
        F.countDistinct(KEY).alias("listings"),
        F.avg("prop_price").alias("avg_price"),
        F.min("prop_price").alias("min_price"),
        F.max("prop_price").alias("max_price"),
    )


def current_status_by_town(rows: DataFrame) -> DataFrame:
    """Listings per town and current status from each listing's latest row."""
    latest = top_per_key(
        _keyed(rows), [KEY], ["ingested_at", "load_date", "prop_status"], ["page_display_address", "prop_status"]
    )
    return latest.groupBy(
        T.town_from_address("page_display_address").alias("town"),
        T.status_key("prop_status").alias("status"),
    ).agg(F.count(F.lit(1)).alias("listings"))


def agent_listing_counts(rows: DataFrame) -> DataFrame:
    """Listings, sightings and first and last day per agent id."""
    return rows.where(F.col(AGENT).isNotNull()).groupBy(F.col(AGENT).alias("agent_id")).agg(
        F.countDistinct(KEY).alias("listings"),
        F.count(F.lit(1)).alias("sightings"),
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
    )


def agent_email_changes(rows: DataFrame) -> DataFrame:
    """For agents seen with two or more emails: when each email was used."""
    pairs = rows.where(F.col(AGENT).isNotNull() & F.col(EMAIL).isNotNull()).groupBy(
        F.col(AGENT).alias("agent_id"), F.col(EMAIL).alias("email")
    ).agg(
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
    )
    emails = F.count(F.lit(1)).over(Window.partitionBy("agent_id"))
    return pairs.withColumn("__emails", emails).where("__emails >= 2").drop("__emails")


def energy_index_by_rating(rows: DataFrame) -> DataFrame:
    """Listings and energy index spread per energy rating."""
    d = _keyed(rows).select(
        T.strip_ws(F.upper("prop_extras_extras_field_p_ber_rating")).alias("rating"),
        KEY,
        T.number_from_text("prop_extras_extras_field_p_epi").alias("epi"),
    ).distinct()
    return d.groupBy("rating").agg(
        F.countDistinct(KEY).alias("listings"),
        F.min("epi").alias("epi_min"),
        F.avg("epi").alias("epi_avg"),
        F.max("epi").alias("epi_max"),
    )


def duplicate_address_listings(rows: DataFrame) -> DataFrame:
    """Listing ids sharing one normalised display address."""
    d = rows.where(F.col(KEY).isNotNull() & F.col("page_display_address").isNotNull())
    per_id = d.groupBy(
        T.address_key("page_display_address").alias("address_key"), F.col(KEY).alias("property_id")
    ).agg(F.min("load_date").alias("first_seen"))
    shared = per_id.groupBy("address_key").agg(F.count(F.lit(1)).alias("__ids")).where("__ids >= 2")
    return per_id.join(shared.select("address_key"), "address_key", "left_semi")


def days_to_sale_agreed(rows: DataFrame) -> DataFrame:
    """Days from a listing's first sighting to its first 'sale agreed' one."""
    agreed = F.when(T.status_key("prop_status") == "sale agreed", F.col("load_date"))
    d = _keyed(rows).groupBy(F.col(KEY).alias("property_id")).agg(
        F.min("load_date").alias("first_seen"), F.min(agreed).alias("first_agreed")
    )
    return d.withColumn("days_to_agreed", F.datediff("first_agreed", "first_seen").cast("int"))


def approx_distinct_listings_per_day(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listings per landing day (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return rows.groupBy("load_date").agg(
        F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_listings")
    )


def approx_price_quantiles_by_postcode(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile asking price per postcode; the
    rank error is at most 1/accuracy of the group size."""
    d = _priced_sightings(rows)
    q = F.percentile_approx("prop_price", [0.5, 0.9], accuracy)
    out = d.groupBy("postcode").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("postcode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def top_agents(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agents with the most sightings.

    Counting per agent is a partial aggregation whose output has one row per
    agent, so exact counts cost no more than a sketch here; the top ``k`` is
    taken without a global sort (TakeOrderedAndProject).
    """
    counts = rows.where(F.col(AGENT).isNotNull()).groupBy(F.col(AGENT).alias("agent_id")).agg(
        F.count(F.lit(1)).alias("est_sightings")
    )
    return counts.orderBy(F.desc("est_sightings"), F.asc("agent_id")).limit(k)


INACTIVE_STATUSES = ["sold", "sale agreed"]


def stale_listings(rows: DataFrame, stale_days: int = 30) -> DataFrame:
    """Listings still on the market (latest status, trimmed and lower-cased,
    neither sold nor sale agreed) whose last sighting is more than
    ``stale_days`` days before the newest load date of the table: likely
    withdrawn without a status change."""
    keyed = _keyed(rows)
    latest = top_per_key(keyed, [KEY], ["ingested_at", "load_date", "prop_status"], ["prop_status"])
    last_seen = keyed.groupBy(KEY).agg(F.max("load_date").alias("last_seen"))
    newest = rows.select(F.max("load_date")).scalar()
    d = latest.join(last_seen, KEY).select(
        F.col(KEY).alias("property_id"),
        T.status_key("prop_status").alias("status"),
        "last_seen",
        F.datediff(newest, F.col("last_seen")).alias("days_unseen"),
    )
    active = F.col("status").isNull() | ~F.col("status").isin(*INACTIVE_STATUSES)
    return d.where(active & (F.col("days_unseen") > stale_days))


def price_cuts_by_month(rows: DataFrame) -> DataFrame:
    """Per month: listings seen, listings with a price cut or a price rise
    between consecutive versions that month, and the share cut."""
    from hearthlake.plans.warehouse import listing_price_changes, price_history_consecutive, stage_properties

    changes = listing_price_changes(price_history_consecutive(stage_properties(rows)))
    moves = changes.groupBy(F.trunc("changed_on", "month").alias("month_start")).agg(
        F.countDistinct(F.when(F.col("new_price") < F.col("old_price"), F.col("property_id"))).alias("listings_cut"),
        F.countDistinct(F.when(F.col("new_price") > F.col("old_price"), F.col("property_id"))).alias("listings_raised"),
    )
    seen = _keyed(rows).groupBy(F.trunc("load_date", "month").alias("month_start")).agg(
        F.countDistinct(KEY).alias("listings_seen")
    )
    out = seen.join(moves, "month_start", "left").select(
        "month_start",
        "listings_seen",
        F.coalesce("listings_cut", F.lit(0)).cast("bigint").alias("listings_cut"),
        F.coalesce("listings_raised", F.lit(0)).cast("bigint").alias("listings_raised"),
    )
    return out.withColumn("cut_share", F.col("listings_cut") / F.col("listings_seen"))


def time_on_market_by_town(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per town of each listing's latest sighting: listings that reached
    'sale agreed', and the mean, least, greatest and approximate median of
    their days from first sighting to sale agreed."""
    latest = top_per_key(
        _keyed(rows), [KEY], ["ingested_at", "load_date", "prop_status"], ["page_display_address"]
    ).select(F.col(KEY).alias("property_id"), T.town_from_address("page_display_address").alias("town"))
    agreed = days_to_sale_agreed(rows).where(F.col("days_to_agreed").isNotNull())
    d = agreed.join(latest, "property_id")
    return d.groupBy("town").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("days_to_agreed").alias("avg_days"),
        F.min("days_to_agreed").alias("min_days"),
        F.max("days_to_agreed").alias("max_days"),
        F.percentile_approx("days_to_agreed", 0.5, accuracy).alias("median_days"),
    )


# ------------------------------------------------------- table entry points

def _table(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(listing_snapshots(spark, data_dir))

    run.__name__ = f"{fn.__name__}_table"
    run.__doc__ = fn.__doc__
    return run


listing_lifespans_table = _table(listing_lifespans)
daily_listing_counts_table = _table(daily_listing_counts)
postcode_price_by_month_table = _table(postcode_price_by_month)
current_status_by_town_table = _table(current_status_by_town)
agent_listing_counts_table = _table(agent_listing_counts)
agent_email_changes_table = _table(agent_email_changes)
energy_index_by_rating_table = _table(energy_index_by_rating)
duplicate_address_listings_table = _table(duplicate_address_listings)
days_to_sale_agreed_table = _table(days_to_sale_agreed)
approx_distinct_listings_per_day_table = _table(approx_distinct_listings_per_day)
approx_price_quantiles_by_postcode_table = _table(approx_price_quantiles_by_postcode)
approx_top_agents_table = _table(top_agents)
stale_listings_table = _table(stale_listings)
price_cuts_by_month_table = _table(price_cuts_by_month)
time_on_market_by_town_table = _table(time_on_market_by_town)
