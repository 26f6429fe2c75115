"""Listing analytics: relisting clusters, copied descriptions and a price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions import text as T
from hearthlake.operators.graph import connected_components, star_edges
from hearthlake.operators.latest import top_per_key
from hearthlake.operators.reshape import slot_columns
from hearthlake.operators.similarity import similar_pairs
from hearthlake.sources.tables import listing_snapshots

KEY = "prop_key"


def listing_identity_clusters(rows: DataFrame) -> DataFrame:
    """Listing ids linked by a shared CRM id or photo etag, grouped into
    connected components; the cluster id is the least id in the cluster."""
    keyed = rows.where(F.col(KEY).isNotNull())
    etags = [cols["etag"] for cols in slot_columns(rows.columns, "prop_images").values() if "etag" in cols]
    values = F.array(
        F.struct(F.lit("crm").alias("kind"), F.col("prop_crm_id").alias("value")),
        *[F.struct(F.lit("etag").alias("kind"), F.col(c).alias("value")) for c in etags],
    )
    memberships = keyed.select(F.col(KEY).alias("node"), F.inline(values)).where(F.col("value").isNotNull())
    memberships = memberships.select("node", F.struct("kind", "value").alias("group"))
    nodes = keyed.select(F.col(KEY).alias("node")).distinct()
    comps = connected_components(nodes, star_edges(memberships))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("property_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def latest_descriptions(rows: DataFrame) -> DataFrame:
    """Each listing's description from its row with the greatest load time
    (ties to the greatest text); listings without one are left out."""
    keyed = rows.where(F.col(KEY).isNotNull())
    latest = top_per_key(keyed, [KEY], ["ingested_at", "prop_description"], ["prop_description"])
    return latest.where(F.col("prop_description").isNotNull())


def similar_descriptions(rows: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of listings whose descriptions are near-duplicates (Jaccard of
    5-word shingles of at least ``threshold``)."""
    return similar_pairs(latest_descriptions(rows), KEY, "prop_description", threshold)


# ------------------------------------------------------------ price model

BER_RATING = "prop_extras_extras_field_p_ber_rating"
SIZES = ["prop_bedroom", "prop_bathroom", "prop_floorarea_min"]
NUMERIC_FEATURES = [*SIZES, "energy_class"]
# A region's price level counts the overall mean as so many more listings.
PRIOR_LISTINGS = 1
UNKNOWN = "unknown"


def region(postcode: F.Column) -> F.Column:
    """What neighbouring postcodes share: the routing key of a full code
    (``D04 X2Y3`` gives ``D04``), else the name without a leading ``Co.``."""
    name = F.regexp_replace(F.upper(postcode), r"^CO\.? ", "")
    return F.regexp_replace(name, r"^([A-Z][0-9][0-9W]) [A-Z0-9]{4}$", "$1")


def model_rows(rows: DataFrame) -> DataFrame:
    """Latest priced row per listing with its features and its split: ids
    whose MD5 ends in 0 or 1 are held out for testing."""
    priced = rows.where(F.col(KEY).isNotNull() & F.col("prop_price").isNotNull())
    payload = SIZES + ["prop_building_0", BER_RATING, "page_display_address", "prop_price"]
    latest = top_per_key(priced, [KEY], ["ingested_at", "load_date"], payload)
    return latest.select(
        F.col(KEY).alias("property_id"),
        *[F.col(c).cast("double").alias(c) for c in SIZES],
        F.when(F.coalesce("prop_building_0", F.lit("")) == "", UNKNOWN).otherwise(F.col("prop_building_0")).alias("building_type"),
        # Ratings run from A1 to G; the letter gives the class.
        F.when(F.upper(BER_RATING).rlike("^[A-G]"), F.ascii(F.upper(BER_RATING))).cast("double").alias("energy_class"),
        F.coalesce(T.postcode_from_address("page_display_address"), F.lit("")).alias("postcode"),
        F.col("prop_price").cast("double").alias("price"),
        F.substring(F.md5(F.col(KEY)), -1, 1).isin("0", "1").alias("is_test"),
    )


def asking_price_model(rows: DataFrame, reg: float = 0.01) -> DataFrame:
    """Ridge regression of log price on rooms, floor area, building type,
    energy class and the price level around the postcode, fitted on the training ids
    and applied to the held-out ids.

    The level is the mean log price of the region's other training listings,
    so that the number of regions has no bound. Missing numbers
    take the training median; unseen categories share one extra slot. The fit
    is Spark ML's distributed least squares, so its cost grows with rows, not
    with a driver-side copy of the data.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = model_rows(rows).withColumn("label", F.log("price")).withColumn("region", region(F.col("postcode")))
    # A price of 0 means that none was given.
    learned = ~F.col("is_test") & (F.col("price") > 0)
    overall = data.where(learned).agg(F.avg("label")).first()[0]
    regions = data.where(learned).groupBy("region").agg(F.sum("label").alias("logs"), F.count("label").alias("listings"))
    own = F.when(learned, F.col("label")).otherwise(0.0)
    others = F.coalesce("listings", F.lit(0)) - learned.cast("int")
    level = (F.coalesce("logs", F.lit(0.0)) - own + PRIOR_LISTINGS * F.lit(overall)) / (others + PRIOR_LISTINGS)
    data = data.join(regions, "region", "left").withColumn("region_level", level)
    train = data.where(learned)
    test = data.where("is_test")
    filled = [f"{c}_filled" for c in NUMERIC_FEATURES]
    stages = [
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=filled, strategy="median"),
        StringIndexer(inputCol="building_type", outputCol="building_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="building_index", outputCol="building", handleInvalid="keep"),
        VectorAssembler(inputCols=[*filled, "building", "region_level"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select("property_id", F.exp("prediction").alias("predicted_price"))


# ------------------------------------------------------- table entry points

def listing_identity_clusters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_identity_clusters(listing_snapshots(spark, data_dir))


def similar_descriptions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_descriptions(listing_snapshots(spark, data_dir))


def asking_price_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return asking_price_model(listing_snapshots(spark, data_dir))
