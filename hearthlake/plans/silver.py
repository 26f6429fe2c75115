"""Silver tables: the raw listing batches split into six tidy tables.

A batch is every raw row sharing one ``ingested_at``; batches run in text
order of that value. Only a listing's first batch reaches silver: its rows in
later batches (price changes included) never do, and rows without a listing
id count only in the very first batch. The six tables are

    properties  the kept rows without address parts, plus full address,
                coordinates and a cleaned accommodation summary
    rooms       one row per listing and numbered room slot
    images      one row per listing and image slot, nine listed fields
    agents      one row per agent id and batch
    locations   distinct address parts and coordinates per batch
    energy      energy rating fields and a parsed energy index per row

Because a listing's kept rows all sit in one batch, every table computed over
all kept rows at once equals the union of the per-batch appends; the batch
job in :mod:`hearthlake.plans.jobs` relies on that to write all pending
batches with one job per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions import text as T
from hearthlake.operators.reshape import explode_slots, slot_columns, unpivot_slots
from hearthlake.sources.tables import listing_snapshots

KEY = "prop_key"
BATCH = "ingested_at"

ROOM_FAMILY = "prop_room_details"
IMAGE_FAMILY = "prop_images"

# Room slot fields: (silver column, slot field, type).
ROOM_FIELDS = [
    ("room_name", "name", "string"),
    ("dimensions", "dimensions", "string"),
    ("dimensions_alt", "dimensions_alt", "string"),
    ("room_description", "description", "string"),
]

# The nine image fields kept in silver: (silver column, slot field, type).
IMAGE_FIELDS = [
    ("src_url", "src_url", "string"),
    ("full_url", "url", "string"),
    ("caption", "caption", "string"),
    ("image_order", "order", "bigint"),
    ("etag", "etag", "string"),
    ("reapit_etag", "reapit_etag", "string"),
    ("last_modified", "last_modified", "string"),
    ("created_at", "created_at", "string"),
    ("updated_at", "updated_at", "string"),
]

LOCATION_COLUMNS = [
    ("house_number", "prop_address_house_number"),
    ("address_line1", "prop_address_address1"),
    ("address_line2", "prop_address_address2"),
    ("address_line3", "prop_address_address3"),
    ("address_line4", "prop_address_address4"),
    ("country", "prop_address_country"),
    ("postcode", "prop_address_postcode"),
    ("latitude", "prop_latitude"),
    ("longitude", "prop_longitude"),
]

ENERGY_FIELD = "prop_extras_extras_field_"

TABLE_ORDER = ["rooms", "images", "agents", "locations", "energy", "properties"]

# Columns the silver tables read, with their types; a batch that lacks one
# (a field absent from every record) gets it as nulls.
REQUIRED_COLUMNS = [
    (KEY, "string"), (BATCH, "string"), ("load_date", "date"), ("path", "string"),
    ("prop_latitude", "double"), ("prop_longitude", "double"), ("prop_accomadation_summary", "string"),
    ("prop_crm_negotiator_id_id", "string"), ("prop_crm_negotiator_id_name", "string"),
    ("prop_crm_negotiator_id_email", "string"), ("prop_extras_created_on", "string"),
    *[(src, "string") for _, src in LOCATION_COLUMNS if src.startswith("prop_address_")],
    *[(ENERGY_FIELD + f, "string") for f in ("p_ber_rating", "p_ber_number", "p_epi", "rating_value")],
]


def first_batch_rows(
    rows: DataFrame,
    seen_ids: DataFrame | None = None,
    stored_since: str | None = None,
    sightings: DataFrame | None = None,
) -> DataFrame:
    """Rows that belong to their listing's first batch.

    ``seen_ids`` are ids that other batches have loaded already; their rows
    are left out. Rows with a null listing id are kept only from the
    earliest batch of all: the least one in ``rows``, unless batches were
    loaded before. Then ``stored_since`` names the earliest of them, and
    without it no such row is kept. ``sightings`` are the ids and batches of
    ``rows``, if the caller holds them apart.

    The first batch per id is a partial aggregation, from which the seen ids are
    removed, and the rows are matched to it by a semi join on (id, batch), so a listing that is seen very often
    spreads over one join key per batch instead of one hot key. Null ids are
    matched like others, so that whole rows are read only once.
    """
    sightings = rows if sightings is None else sightings
    firsts = sightings.groupBy(F.col(KEY).alias("__key")).agg(F.min(BATCH).alias("__first"))
    # Taken from the same aggregation, whose shuffle serves both.
    in_earliest = F.col(BATCH) == firsts.select(F.min("__first")).scalar()
    if seen_ids is not None:
        firsts = firsts.join(seen_ids.select(F.col(KEY).alias("__key")), "__key", "left_anti")
        in_earliest &= F.col(BATCH) <= F.lit(stored_since)
    candidates = rows.where(F.col(KEY).isNotNull() | in_earliest)
    first_of_id = F.col(KEY).eqNullSafe(F.col("__key")) & (F.col(BATCH) == F.col("__first"))
    kept = candidates.join(firsts, first_of_id, "left_semi")
    return kept.select(KEY, BATCH, *[c for c in rows.columns if c not in (KEY, BATCH)])


def properties(kept: DataFrame) -> DataFrame:
    """Kept rows without address parts, with ``id``, full address, coordinates
    and the cleaned summary; other columns pass unchanged."""
    full = T.full_address(
        "prop_address_house_number", "prop_address_address1",
        "prop_address_address2", "prop_address_address3",
    )
    lead = [
        F.col(KEY).alias("id"),
        F.col("load_date"),
        F.col(BATCH),
        F.col("path"),
        full.alias("full_address"),
        F.col("prop_latitude").alias("latitude"),
        F.col("prop_longitude").alias("longitude"),
        T.clean_summary("prop_accomadation_summary").alias("prop_accomadation_summary"),
    ]
    taken = {"load_date", BATCH, "path", "prop_accomadation_summary"}
    rest = [
        c for c in kept.columns
        if c not in taken and not c.startswith("prop_address_")
    ]
    return kept.select(*lead, *rest)


def _children(kept: DataFrame, family: str, fields, index_name: str) -> DataFrame:
    """Per listing id (null one group) and slot: each field's least non-null
    value over the id's kept rows."""
    slots = slot_columns(kept.columns, family)
    wanted = {f for _, f, _ in fields}
    slots = {n: {f: c for f, c in cols.items() if f in wanted} for n, cols in slots.items()}
    slots = {n: cols for n, cols in slots.items() if cols}
    if not slots:
        empty = kept.limit(0).select(
            F.col(KEY), F.col(BATCH), F.lit(None).cast("bigint").alias(index_name),
            *[F.lit(None).cast(t).alias(o) for o, _, t in fields],
        )
        return empty.withColumnRenamed(KEY, "property_id")
    aggs = [F.min(c).alias(c) for cols in slots.values() for c in cols.values()]
    grouped = kept.groupBy(KEY).agg(F.min(BATCH).alias(BATCH), *aggs)
    rows = explode_slots(grouped, [KEY, BATCH], slots, fields, index_name)
    return rows.withColumnRenamed(KEY, "property_id")


def rooms(kept: DataFrame) -> DataFrame:
    r = _children(kept, ROOM_FAMILY, ROOM_FIELDS, "room_index")
    return r.select("property_id", "room_index", *[o for o, _, _ in ROOM_FIELDS], BATCH)


def images(kept: DataFrame) -> DataFrame:
    r = _children(kept, IMAGE_FAMILY, IMAGE_FIELDS, "image_index")
    cols = [F.col(o).cast("string").alias(o) for o, _, _ in IMAGE_FIELDS]
    return r.select("property_id", "image_index", *cols, BATCH)


def agents(kept: DataFrame) -> DataFrame:
    """One row per batch and agent id; name and email come from the least
    (name, email) pair, nulls first."""
    agent = "prop_crm_negotiator_id_id"
    pair = F.min(
        F.struct(
            F.col("prop_crm_negotiator_id_name").alias("n"),
            F.col("prop_crm_negotiator_id_email").alias("e"),
        )
    ).alias("p")
    out = kept.where(F.col(agent).isNotNull()).groupBy(BATCH, agent).agg(pair)
    return out.select(
        F.col(agent).alias("agent_id"),
        F.col("p.n").alias("agent_name"),
        F.col("p.e").alias("agent_email"),
        F.col(BATCH).alias("loaded_at"),
    )


def locations(kept: DataFrame) -> DataFrame:
    """Distinct address parts and coordinates per batch; no listing id."""
    return kept.select(
        *[F.col(src).alias(name) for name, src in LOCATION_COLUMNS], F.col(BATCH).alias("loaded_at")
    ).distinct()


def energy(kept: DataFrame) -> DataFrame:
    """Energy fields per kept row with a listing id; ``epi`` parsed from text."""
    return kept.where(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("property_id"),
        F.col(ENERGY_FIELD + "p_ber_rating").alias("pber_rating"),
        F.col(ENERGY_FIELD + "p_ber_number").alias("pber_number"),
        T.number_from_text(ENERGY_FIELD + "p_epi").alias("epi"),
        F.col(ENERGY_FIELD + "rating_value").alias("rating_value"),
        F.col("prop_extras_created_on").alias("recorded_at"),
        F.col(BATCH).alias("loaded_at"),
    )


BUILDERS = {
    "rooms": rooms,
    "images": images,
    "agents": agents,
    "locations": locations,
    "energy": energy,
    "properties": properties,
}

# Column holding each table's batch (load time).
BATCH_COLUMN = {
    "properties": BATCH,
    "rooms": BATCH,
    "images": BATCH,
    "agents": "loaded_at",
    "locations": "loaded_at",
    "energy": "loaded_at",
}


# ----------------------------------------------------------- derived views

def room_sizes(silver_rooms: DataFrame) -> DataFrame:
    """Length and width in metres parsed from each room's dimension text."""
    dims = F.col("dimensions")
    return silver_rooms.select(
        "property_id",
        "room_index",
        "room_name",
        T.parse_metres(T.dimension_part(dims, 1)).alias("length_m"),
        T.parse_metres(T.dimension_part(dims, 2)).alias("width_m"),
        dims.alias("dimensions_original"),
        "room_description",
    )


def room_parse_failures(sizes: DataFrame) -> DataFrame:
    """Rooms with dimension text that yields no length, no width or neither."""
    has_text = F.col("dimensions_original").isNotNull() & (T.strip_ws("dimensions_original") != "")
    missing = (
        F.when(F.col("length_m").isNull() & F.col("width_m").isNull(), "both")
        .when(F.col("length_m").isNull(), "length")
        .when(F.col("width_m").isNull(), "width")
    )
    return sizes.where(has_text).select(
        "property_id", "room_index", "dimensions_original", missing.alias("missing")
    ).where(F.col("missing").isNotNull())


def agent_dim(silver_agents: DataFrame) -> DataFrame:
    """Distinct (agent id, name, email) across batches."""
    return silver_agents.select("agent_id", "agent_name", "agent_email").distinct()


def location_dim(silver_locations: DataFrame) -> DataFrame:
    """Distinct (county, town, postcode) with a hashed surrogate key."""
    d = silver_locations.select(
        F.col("address_line3").alias("county"),
        F.col("address_line2").alias("town"),
        F.col("postcode"),
    ).distinct()
    return d.withColumn("location_sk", T.surrogate_key("county", "town", "postcode"))


def changed_listing_rows(rows: DataFrame) -> DataFrame:
    """Rows whose (price, status, qualifier) state is new compared with the
    listing's nearest earlier batch; every state of its first batch counts.

    This is the option that lets price changes reach silver. States are
    reduced per (id, batch) by aggregation; windows over an id's states then
    number its batches and look for the same state in the one before.
    """
    from pyspark.sql import Window

    state = ["prop_price", "prop_status", "prop_price_qualifier"]
    keyed = rows.where(F.col(KEY).isNotNull())
    states = keyed.groupBy(KEY, BATCH, *state).agg(F.min("load_date").alias("load_date"))
    numbered = states.withColumn("__n", F.dense_rank().over(Window.partitionBy(KEY).orderBy(BATCH)))
    last = F.lag("__n").over(Window.partitionBy(KEY, *state).orderBy("__n"))
    new_states = numbered.withColumn("__last", last).where("__last is null or __last < __n - 1")
    return new_states.select(
        F.col(KEY).alias("property_id"),
        BATCH,
        "load_date",
        F.col("prop_price").cast("bigint").alias("price"),
        F.col("prop_status").alias("status"),
        F.col("prop_price_qualifier").alias("price_qualifier"),
    )


def slot_fields_long(rows: DataFrame) -> DataFrame:
    """Image and room slot columns as long rows (family, index, field, value)."""
    families = {
        "images": slot_columns(rows.columns, IMAGE_FAMILY),
        "room_details": slot_columns(rows.columns, ROOM_FAMILY),
    }
    long = unpivot_slots(rows.select(F.col(KEY).alias("property_id"), "*"), ["property_id", BATCH], families)
    return long.select("property_id", BATCH, "family", "slot_index", "field", "value")


# ------------------------------------------------------- table entry points

def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_batch_rows(listing_snapshots(spark, data_dir))


def silver_properties_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return properties(_kept(spark, data_dir))


def silver_rooms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms(_kept(spark, data_dir))


def silver_images_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return images(_kept(spark, data_dir))


def silver_agents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return agents(_kept(spark, data_dir))


def silver_locations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations(_kept(spark, data_dir))


def silver_energy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy(_kept(spark, data_dir))


def room_sizes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_sizes(silver_rooms_table(spark, data_dir))


def room_parse_failures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_parse_failures(room_sizes_table(spark, data_dir))


def agent_dim_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_dim(silver_agents_table(spark, data_dir))


def location_dim_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_dim(silver_locations_table(spark, data_dir))


def changed_listing_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_listing_rows(listing_snapshots(spark, data_dir))


def slot_fields_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return slot_fields_long(listing_snapshots(spark, data_dir))
