"""Edge cases of the text expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthlake.functions import text as T


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first().r


def test_full_address(spark):
    df = spark.createDataFrame(
        [("4", "Elm Road", "Northside", "Brannock"), (None, "Elm Road", "Northside", "Brannock")],
        "a string, b string, c string, d string",
    )
    got = [r.x for r in df.select(T.full_address("a", "b", "c", "d").alias("x")).collect()]
    assert got == ["4 Elm Road, Northside, Brannock", None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("• Garden\r\n\r\n•\tParking ", "Garden, Parking"),
        (" • Garden", "• Garden"),
        ("a\n•\nb", "a, , b"),
        ("", ""),
        (None, None),
        ("x \n y\t", "x, y"),
    ],
)
def test_clean_summary(spark, text, expected):
    assert one(spark, T.clean_summary, text) == expected


@pytest.mark.parametrize("text,expected", [(" • Garden", "Garden"), (None, ""), ("", "")])
def test_clean_summary_loose(spark, text, expected):
    assert one(spark, T.clean_summary_loose, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("88.25 kWh/m²/yr", 88.25),
        ("88.25 kWh/m2/yr", 88.252),
        ("-5", 5.0),
        ("1.2.3", None),
        ("Exempt", None),
        (None, None),
    ],
)
def test_number_from_text(spark, text, expected):
    assert one(spark, T.number_from_text, text) == expected


@pytest.mark.parametrize(
    "addr,town,postcode",
    [
        ("4 Elm Road, Northside, Brannock 9, D09 X000", "Northside", "D09 X000"),
        ("4 Elm Road, Northside", "Northside", "Northside"),
        ("Elm House", "", "Elm House"),
        ("a, b,", "b", ""),
        (None, None, None),
    ],
)
def test_town_and_postcode(spark, addr, town, postcode):
    assert one(spark, T.town_from_address, addr) == town
    assert one(spark, T.postcode_from_address, addr) == postcode


@pytest.mark.parametrize(
    "dims,length,width",
    [
        ("4.25m × 3.1m", 4.25, 3.1),
        ("425 X 310", 4.25, 3.1),
        ("4m x 3m", 0.04, 0.03),
        ("4,25 x 3,1", 4.25, 0.31),
        ("4.2 x 3.1 x 2.4", 4.2, 3.1),
        ("4.2m max x 3.1m", 4.2, None),
        ("1.005 x 1.2.3", 1.0, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_room_dimensions(spark, dims, length, width):
    assert one(spark, lambda c: T.parse_metres(T.dimension_part(c, 1)), dims) == length
    assert one(spark, lambda c: T.parse_metres(T.dimension_part(c, 2)), dims) == width


def test_surrogate_key_joins_with_dash(spark):
    df = spark.createDataFrame([("a-b", "c", "d"), ("a", "b-c", "d"), (None, "c", "d")], "x string, y string, z string")
    keys = [r.k for r in df.select(T.surrogate_key("x", "y", "z").alias("k")).collect()]
    assert keys[0] == keys[1] != keys[2]
    import hashlib

    assert keys[2] == hashlib.md5(f"{T.SURROGATE_NULL}-c-d".encode()).hexdigest()


def test_calendar_date_ignores_offset(spark):
    assert one(spark, T.calendar_date, "2025-07-18T23:30:00-05:00") == dt.date(2025, 7, 18)


def test_link_to_json_url_replaces_every_occurrence(spark):
    site = "https://www.homefinder.example"
    def f(c):
        return T.link_to_json_url(c, site)

    assert one(spark, f, f"{site}/a/") == f"{site}/page-data/a/page-data.json"
    assert one(spark, f, "https://other.example/x") == "https://other.example/xpage-data.json"


def test_address_key(spark):
    assert one(spark, T.address_key, " 4  Elm   Road,, NORTHSIDE ,Brannock ") == "4 elm road, northside, brannock"
