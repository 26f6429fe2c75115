"""The daily run and the listing column names."""

from __future__ import annotations

import tempfile

import pytest

from hearthlake.functions.names import snake_name
from hearthlake.plans import daily
from hearthlake.sources.tables import read_table


@pytest.mark.parametrize(
    "path,name",
    [
        ("result.pageContext.propertyData._id", "prop_key"),
        ("result.pageContext.propertyData.extras.extrasField.pBERRating", "prop_extras_extras_field_p_ber_rating"),
        ("result.pageContext.propertyData.crm_negotiator_id.ID", "prop_crm_negotiator_id_id"),
        ("result.pageContext.propertyData.images.3.last-modified", "prop_images_3_last_modified"),
        ("result.pageContext.propertyData.images.0.srcUrl", "prop_images_0_src_url"),
        ("result.pageContext.propertyData.room_details.2.dimensionsAlt", "prop_room_details_2_dimensions_alt"),
        ("result.pageContext.display_address", "page_display_address"),
        ("staticQueryHashes.1", "static_query_hash_1"),
        ("componentChunkName", "component_chunk_name"),
        ("result.pageContext.propertyData.listingHistory.agent", "prop_listing_history_agent"),
    ],
)
def test_snake_names(path, name):
    assert snake_name(path) == name


def test_daily_run_stages(spark, tiny_dir):
    lake = tempfile.mkdtemp(prefix="daily-test-")
    report = daily.daily_run(
        spark,
        read_table(spark, tiny_dir, "index_pages"),
        read_table(spark, tiny_dir, "api_responses"),
        read_table(spark, tiny_dir, "landing_lines"),
        lake,
        run_ts="2025-07-07T00:00:00+00:00",
    ).collect()
    assert [r.stage for r in report] == ["collect", "land", "load_raw", "silver"]
    assert all(r.status == "ok" for r in report)
    props = spark.read.parquet(f"{lake}/silver/properties")
    assert props.count() == report[-1].rows - sum(
        spark.read.parquet(f"{lake}/silver/{t}").count() for t in ["rooms", "images", "agents", "locations", "energy"]
    )


def test_daily_run_stops_at_failed_stage(spark, tiny_dir):
    lake = tempfile.mkdtemp(prefix="daily-test-")
    broken = read_table(spark, tiny_dir, "api_responses").drop("body")
    report = daily.daily_run(
        spark, read_table(spark, tiny_dir, "index_pages"), broken,
        read_table(spark, tiny_dir, "landing_lines"), lake,
    ).collect()
    assert [(r.stage, r.status) for r in report] == [("collect", "ok"), ("land", "failed")]


def test_every_landing_key_names_a_listing_column(small_dir):
    import json

    from table_helpers import duckdb_rows

    keys = set()
    for (line,) in duckdb_rows("select line from landing_lines", small_dir):
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            keys |= set(value)
    columns = {r[0] for r in duckdb_rows("describe listing_snapshots", small_dir)}
    assert keys
    assert {k: snake_name(k) for k in keys if snake_name(k) not in columns} == {}
