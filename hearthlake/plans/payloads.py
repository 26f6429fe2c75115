"""Fetched listing payloads: screening, flattening, landing and child tables.

Each response body is parsed once (see
:mod:`hearthlake.functions.json_values`) into parallel arrays of dotted
paths, JSON values, JSON types and texts. The queries below work on those
arrays with Spark's own functions: a path-to-text map gives the address
columns, rooms and images of each row without any shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions import json_values as J
from hearthlake.functions import text as T
from hearthlake.session import materialize, new_run_folder, ship_package
from hearthlake.sources.lake import write_ndjson_days, write_partitions
from hearthlake.sources.tables import API_RESPONSES, read_table

DATA = "result.pageContext.propertyData"
ADDRESS = f"{DATA}.address"
ADDRESS_MEMBERS = [
    "house_name", "house_number", "address1", "address2", "address3", "address4", "country", "postcode",
]

ROOM_MEMBERS = [
    ("room_name", "name"),
    ("dimensions", "dimensions"),
    ("dimensions_alt", "dimensionsAlt"),
    ("room_description", "description"),
]

IMAGE_MEMBERS = [
    ("src_url", "srcUrl"),
    ("full_url", "url"),
    ("caption", "caption"),
    ("image_order", "order"),
    ("etag", "etag"),
    ("reapit_etag", "reapit_etag"),
    ("last_modified", "last-modified"),
    ("created_at", "createdAt"),
    ("updated_at", "updatedAt"),
]


def read_responses(responses: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Responses with ``__b`` = the screened and flattened body; ``fields``
    limits the outputs built (reason and root are always there)."""
    ship_package(responses.sparkSession)
    if fields is not None:
        fields = tuple(dict.fromkeys(("reason", "root", *fields)))
    return responses.withColumn("__b", J.body_reader(fields)(F.col("status"), F.col("body")))


# Outputs each kind of query reads.
LEAF_TEXTS = ("paths", "texts")
LEAF_VALUES = ("paths", "values_json", "types")
LINE_TEXTS = ("paths", "texts", "arrays", "objects")
ELEMENT_TEXTS = ("paths", "texts", "types", "arrays")


def screen_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``__b`` = (reason, root) only: enough to list refusals
    without building the flattened arrays."""
    ship_package(responses.sparkSession)
    return responses.withColumn("__b", J.screen_bodies(F.col("status"), F.col("body")))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def rejected_responses(read: DataFrame, *more: Column) -> DataFrame:
    """Responses the landing job refuses, with the first reason that applies
    and the columns ``more``."""
    return read.where(F.col("__b.reason").isNotNull()).select(
        "response_id", "url", "status", F.col("__b.reason").alias("reason"), *more
    )


def accepted(read: DataFrame) -> DataFrame:
    return read.where(F.col("__b.reason").isNull())


def landing_records(read: DataFrame) -> DataFrame:
    """One flat record (path -> leaf as a JSON object text) per accepted response."""
    return accepted(read).select(
        "response_id", utc_date("fetched_at").alias("fetch_date"), "url", F.col("__b.record").alias("record")
    )


def flatten_payloads(read: DataFrame) -> DataFrame:
    """One row per leaf of every parsable 200 body."""
    parsed = read.where(F.col("__b.root").isNotNull())
    zipped = F.arrays_zip(
        F.col("__b.paths").alias("path"),
        F.col("__b.values_json").alias("value_json"),
        F.col("__b.types").alias("json_type"),
    )
    return parsed.select("response_id", F.inline(zipped))


def _objects(read: DataFrame) -> DataFrame:
    """Parsable 200 bodies whose top-level value is an object, with a
    path -> text map of their leaves."""
    obj = read.where(F.col("__b.root") == "object")
    return obj.withColumn("__m", F.map_from_arrays(F.col("__b.paths"), F.col("__b.texts")))


def _member(path: str) -> Column:
    return F.try_element_at(F.col("__m"), F.lit(path))


def payload_address_columns(read: DataFrame) -> DataFrame:
    """The address members as ``address_*`` columns and a loosely cleaned summary."""
    return _objects(read).select(
        "response_id",
        *[_member(f"{ADDRESS}.{m}").alias(f"address_{m}") for m in ADDRESS_MEMBERS],
        T.clean_summary_loose(_member(f"{DATA}.accomadation_summary")).alias("summary_clean"),
    )


def address_line_names(read: DataFrame) -> list[str]:
    """Member names ``address<digits>`` found in any payload's address, whatever
    they hold, ordered by their number (a small distinct set)."""
    pattern = rf"^{re.escape(ADDRESS)}\.(address[0-9]+)$"
    names = (
        _objects(read)
        .select(F.explode(F.concat("__b.paths", "__b.arrays", "__b.objects")).alias("p"))
        .where(F.col("p").rlike(pattern))
        .select(F.regexp_extract("p", pattern, 1).alias("n"))
        .distinct()
        .collect()
    )
    return sorted((r.n for r in names), key=lambda n: (int(n[len("address"):]), n))


def payload_address_line(read: DataFrame) -> DataFrame:
    """The numbered address lines joined with ', ', empty places kept. A line
    that holds an object or array has no text of its own and stays empty."""
    names = address_line_names(read)
    parts = [F.coalesce(_member(f"{ADDRESS}.{n}"), F.lit("")) for n in names]
    line = F.concat_ws(", ", *parts) if parts else F.lit("")
    return _objects(read).select("response_id", line.alias("address_line"))


def _elements(
    read: DataFrame, array_name: str, members: list[tuple[str, str]], index_name: str, digits: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (response, element) of the array ``DATA.<array_name>`` that
    has a non-null listed member; members become columns as text (other scalars
    as JSON text, integral numbers of the columns ``digits`` as plain digits).
    An object whose keys happen to be numbers is no array and gives no row.

    A response's elements are put together inside its own row, so nothing is
    shuffled. Its leaves are picked out once, then grouped by element.
    """
    array_path = f"{DATA}.{array_name}"
    names = "|".join(re.escape(m) for _, m in members)
    pattern = rf"^{re.escape(array_path)}\.(0|[1-9][0-9]*)\.({names})$"
    leaves = F.arrays_zip(
        F.col("__b.paths").alias("path"), F.col("__b.texts").alias("text"), F.col("__b.types").alias("kind")
    )
    picked = F.transform(
        F.filter(leaves, lambda leaf: leaf.path.rlike(pattern)),
        lambda leaf: F.struct(
            F.regexp_extract(leaf.path, pattern, 1).cast("bigint").alias("place"),
            F.regexp_extract(leaf.path, pattern, 2).alias("name"),
            leaf.text.alias("text"), leaf.kind.alias("kind"),
        ),
    )

    def member(own: Column, out: str, name: str) -> Column:
        leaf = F.get(F.filter(own, lambda x: x["name"] == name), F.lit(0))
        text = leaf["text"]
        if out in digits:
            whole = (leaf["kind"] == "number") & text.rlike(r"^-?[0-9]+\.0+$")
            text = F.when(whole, F.regexp_replace(text, r"\.0+$", "")).otherwise(text)
        return text.alias(out)

    rows = _objects(read).where(F.array_contains("__b.arrays", array_path))
    rows = rows.select("response_id", _member(f"{DATA}._id").alias("property_id"), picked.alias("__leaves"))
    places = F.array_distinct(F.transform("__leaves", lambda x: x["place"]))
    elements = rows.select("response_id", "property_id", "__leaves", F.explode(places).alias(index_name)).select(
        "response_id", "property_id", index_name, F.filter("__leaves", lambda x: x["place"] == F.col(index_name)).alias("__own")
    )
    return elements.select(
        "response_id", "property_id", index_name, *[member(F.col("__own"), out, name) for out, name in members]
    ).where(F.coalesce(*[out for out, _ in members]).isNotNull())


def payload_rooms(read: DataFrame) -> DataFrame:
    """One row per room element of each nested payload."""
    return _elements(read, "room_details", ROOM_MEMBERS, "room_index")


def payload_images(read: DataFrame) -> DataFrame:
    """One row per image element with the nine listed members."""
    return _elements(read, "images", IMAGE_MEMBERS, "image_index", digits=("image_order",))


def land_listing_payloads(spark: SparkSession, responses: DataFrame, landing_root: str) -> DataFrame:
    """Screen and flatten responses, write the accepted records as NDJSON in
    one folder per fetch date (a rerun replaces that date) and return them as
    (response_id, fetch_date, url, record). Refused responses are written
    beside them, also per fetch date, with their reason.

    Bodies are parsed once, into a table that all three results read.
    """
    read = materialize(read_responses(responses, ("record",)).select("response_id", "url", "status", "fetched_at", "__b"))
    records = landing_records(read)
    write_ndjson_days(records, f"{landing_root}/records", "record", "fetch_date")
    refused = rejected_responses(read, utc_date("fetched_at").alias("fetch_date"))
    write_partitions(refused, f"{landing_root}/rejected", ["fetch_date"])
    return records


# ------------------------------------------------------- table entry points

def _read(spark: SparkSession, data_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    return read_responses(read_table(spark, data_dir, API_RESPONSES), fields)


def land_listing_payloads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every accepted response under a fresh landing folder; returns
    (response_id, fetch_date, url, record) for the landed lines."""
    return land_listing_payloads(spark, read_table(spark, data_dir, API_RESPONSES), new_run_folder(spark, "landing"))


def rejected_responses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_responses(screen_responses(read_table(spark, data_dir, API_RESPONSES)))


def flatten_payloads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_payloads(_read(spark, data_dir, LEAF_VALUES))


def payload_address_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_address_columns(_read(spark, data_dir, LEAF_TEXTS))


def payload_address_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_address_line(_read(spark, data_dir, LINE_TEXTS))


def payload_rooms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_rooms(_read(spark, data_dir, ELEMENT_TEXTS))


def payload_images_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_images(_read(spark, data_dir, ELEMENT_TEXTS))
