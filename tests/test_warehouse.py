"""Warehouse models against independently written DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from table_helpers import assert_same_rows

from hearthlake.plans import warehouse as W
from hearthlake.plans import warehouse_sql as S

CASES = [
    (W.postcode_avg_price_table, S.POSTCODE_AVG_PRICE),
    (W.property_base_table, S.PROPERTY_BASE),
    (W.price_history_table, S.PRICE_HISTORY),
    (W.price_history_consecutive_table, S.PRICE_HISTORY_CONSECUTIVE),
    (W.history_with_postcode_table, S.HISTORY_WITH_POSTCODE),
    (W.listings_as_of_table, S.LISTINGS_AS_OF),
    (W.listing_price_changes_table, S.LISTING_PRICE_CHANGES),
    (W.check_history_key_unique_table, S.CHECK_HISTORY_KEY_UNIQUE),
    (W.check_history_id_present_table, S.CHECK_HISTORY_ID_PRESENT),
    (W.address_parse_report_table, S.ADDRESS_PARSE_REPORT),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_matches_sql(spark, build, sql, scale):
    from table_helpers import sf_dir

    d = sf_dir(scale)
    df = build(spark, d)
    if scale == "odd" and build is W.property_base_table:
        # Rows tying on every ordering column may differ elsewhere; either may
        # win, so compare the columns the ordering determines.
        cols = "prop_id, path, crm_id, address, town, postcode, publish_flag"
        df = df.selectExpr(*cols.split(", "))
        sql = f"select {cols} from ({sql})"
    assert_same_rows(df, sql, d)


def test_base_columns_check_reports_key_name(spark, small_dir):
    rows = W.check_base_columns_table(spark, small_dir).collect()
    assert [r.missing_column for r in rows] == ["property_id"]


def _rows(spark, rows):
    schema = (
        "prop_key string, prop_price bigint, prop_status string, prop_price_qualifier string, "
        "load_date date, ingested_at string"
    )
    return spark.createDataFrame(rows, schema)


def test_history_return_to_earlier_state(spark):
    d = dt.date
    rows = [
        ("a", 100, "For Sale", None, d(2025, 1, 1), "2025-01-01T00"),
        ("a", 120, "For Sale", None, d(2025, 1, 5), "2025-01-05T00"),
        ("a", 100, "For Sale", None, d(2025, 1, 9), "2025-01-09T00"),
    ]
    staged = W.stage_properties(_rows(spark, rows))
    hist = sorted(W.price_history(staged).collect(), key=lambda r: r.valid_from)
    assert [(r.price, r.valid_from, r.valid_to) for r in hist] == [
        (100, d(2025, 1, 1), d(2025, 1, 4)),
        (120, d(2025, 1, 5), None),
    ]
    cons = sorted(W.price_history_consecutive(staged).collect(), key=lambda r: r.valid_from)
    assert [r.price for r in cons] == [100, 120, 100]
    assert cons[-1].valid_to is None


def test_two_prices_same_day_break_the_key(spark):
    d = dt.date
    rows = [
        ("a", 100, "For Sale", None, d(2025, 1, 1), "t1"),
        ("a", 110, "For Sale", None, d(2025, 1, 1), "t1"),
    ]
    staged = W.stage_properties(_rows(spark, rows))
    hist = W.price_history(staged)
    bad = W.check_history_key_unique(hist).collect()
    assert [(r.key_text, r.versions) for r in bad] == [("a-2025-01-01", 2)]
    first = sorted(hist.collect(), key=lambda r: r.price)[0]
    assert first.valid_to < first.valid_from


def test_mart_counts_every_version_and_every_base_row(spark):
    history = spark.createDataFrame(
        [("a", 100, "s", None, None), ("a", 200, "s", None, None), ("b", 600, "s", None, None)],
        "property_id string, price bigint, status string, valid_from date, valid_to date",
    )
    base = spark.createDataFrame(
        [("a", "c", "/a", "P1"), ("b", "c", "/b", "P1")],
        "prop_id string, crm_id string, path string, postcode string",
    )
    mart = W.postcode_avg_price(W.history_with_postcode(history, base)).collect()
    assert [(r.postcode, r.average_price) for r in mart] == [("P1", 300.0)]
    base2 = base.union(spark.createDataFrame([("b", "c", "/b2", "P1")], base.schema))
    mart2 = W.postcode_avg_price(W.history_with_postcode(history, base2)).collect()
    assert mart2[0].average_price == 375.0
