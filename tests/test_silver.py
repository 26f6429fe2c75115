"""Silver tables and their derived models against DuckDB SQL."""

from __future__ import annotations

import pytest
from table_helpers import assert_same_rows, sf_dir

from hearthlake.plans import silver as SV
from hearthlake.plans import silver_sql as S

PROPERTY_COLUMNS = [
    "id", "load_date", "ingested_at", "path", "full_address", "latitude", "longitude",
    "prop_accomadation_summary",
]

CASES = [
    (SV.silver_rooms_table, S.SILVER_ROOMS),
    (SV.silver_images_table, S.SILVER_IMAGES),
    (SV.silver_agents_table, S.SILVER_AGENTS),
    (SV.silver_locations_table, S.SILVER_LOCATIONS),
    (SV.silver_energy_table, S.SILVER_ENERGY),
    (SV.room_sizes_table, S.ROOM_SIZES),
    (SV.agent_dim_table, S.AGENT_DIM),
    (SV.location_dim_table, S.LOCATION_DIM),
    (SV.changed_listing_rows_table, S.CHANGED_LISTING_ROWS),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_matches_sql(spark, build, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(build(spark, d), sql, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_properties_matches_sql(spark, scale):
    d = sf_dir(scale)
    df = SV.silver_properties_table(spark, d)
    assert not [c for c in df.columns if c.startswith("prop_address_")]
    assert_same_rows(df.select(*PROPERTY_COLUMNS), S.SILVER_PROPERTIES, d)


def test_slot_fields_long_round_trip(spark, small_dir):
    """Grouping the long rows back by row, family and slot restores every
    non-null slot value, and nothing else."""
    from pyspark.sql import functions as F

    from hearthlake.sources.tables import listing_snapshots

    raw = listing_snapshots(spark, small_dir).withColumn("__row", F.monotonically_increasing_id())
    raw = raw.cache()
    slot_cols = [c for c in raw.columns if c.startswith(("prop_images_", "prop_room_details_"))]
    expected = raw.select(
        "__row",
        F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in slot_cols]),
            F.array(*[F.col(c).cast("string") for c in slot_cols]),
        )).alias("name", "value"),
    ).where("value is not null")
    long = SV.slot_fields_long(raw.drop("__row").withColumn("__row", F.col("ingested_at")))
    got = long.select(
        F.concat(F.lit("prop_"), "family", F.lit("_"), F.col("slot_index").cast("string"),
                 F.lit("_"), "field").alias("name"),
        "value",
    )
    assert got.count() == expected.count()
    assert got.groupBy("name", "value").count().exceptAll(
        expected.groupBy("name", "value").count()
    ).count() == 0
    raw.unpersist()


def test_whole_rows_are_not_shuffled_by_listing_alone(spark):
    """Else all rows of a listing that is seen very often meet in one task."""
    import re

    rows = spark.createDataFrame([("a", "t2", "x"), ("b", "t2", "x"), ("b", "t3", "x")], "prop_key string, ingested_at string, wide string")
    seen = spark.createDataFrame([("a",)], "prop_key string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = SV.first_batch_rows(rows, seen, "t1")
        plan = kept._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert [tuple(r) for r in kept.select("prop_key", "ingested_at").collect()] == [("b", "t2")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_listing = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(prop_key#\d+, \d+\)", plan)
    assert by_listing and not any("wide#" in columns for columns in by_listing)


def test_whole_rows_are_read_once(spark, tmp_path):
    """A stream's micro-batch is read whole whichever columns are asked for."""
    import re

    path = str(tmp_path / "rows")
    spark.createDataFrame([("a", "t1", "x"), (None, "t1", "x")], "prop_key string, ingested_at string, wide string").write.parquet(path)
    kept = SV.first_batch_rows(spark.read.parquet(path))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", kept._jdf.queryExecution().executedPlan().toString())
    assert len([columns for columns in scans if "wide#" in columns]) == 1
    assert kept.count() == 2


@pytest.mark.parametrize("apart", [False, True])
@pytest.mark.parametrize("seen,since,expected", [
    (None, None, [("", "t1"), ("a", "t1"), ("a", "t1"), ("b", "t2"), (None, "t1")]),
    (["a", None], "t1", [("", "t1"), ("b", "t2"), (None, "t1")]),
    (["a"], "t0", [("", "t1"), ("b", "t2")]),
    (["a"], None, [("", "t1"), ("b", "t2")]),
])
def test_null_empty_and_repeated_ids(spark, apart, seen, since, expected):
    """Null is no listing and differs from the empty id; repeats in a batch stay."""
    rows = spark.createDataFrame(
        [("a", "t1"), ("a", "t1"), ("a", "t2"), ("", "t1"), ("", "t2"), ("b", "t2"), (None, "t1"), (None, "t2")],
        "prop_key string, ingested_at string",
    )
    ids = None if seen is None else spark.createDataFrame([(i,) for i in seen], "prop_key string")
    for given in (rows, rows.limit(0)):
        kept = SV.first_batch_rows(given, ids, since, given.select("*") if apart else None)
        found = sorted((tuple(r) for r in kept.collect()), key=lambda r: (r[0] is None, r))
        assert found == (expected if given is rows else [])
