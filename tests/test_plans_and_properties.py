"""Plan shape of the flagship and property-based checks of the operators."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hearthlake.operators.latest import top_per_key
from hearthlake.plans import warehouse as W

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _explain(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_runs_without_python_and_prunes_columns(spark, small_dir):
    df = W.postcode_avg_price_table(spark, small_dir)
    plan = _explain(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read
    columns = {c.split(":")[0] for schema in read for c in schema.split(",")}
    assert columns <= {
        "prop_key", "prop_price", "prop_status", "load_date", "ingested_at", "path",
        "page_display_address", "prop_crm_id", "prop_extras_modified_on", "prop_price_qualifier",
    }


def test_flagship_does_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, W.postcode_avg_price_table(spark, small_dir).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, W.postcode_avg_price_table(spark, small_dir).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


keys = st.sampled_from(["a", "b", "c", None])
small = st.one_of(st.none(), st.integers(0, 3))


@SLOW
@given(st.lists(st.tuples(keys, small, small, st.text("xy", max_size=2)), min_size=1, max_size=25))
def test_top_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, o1 int, o2 int, p string")
    got = {r.k: (r.o1, r.o2, r.p) for r in top_per_key(df, ["k"], ["o1", "o2"], ["o1", "o2", "p"]).collect()}

    def rank(r):
        # Nulls rank lowest, then the payload breaks remaining ties.
        return tuple((v is not None, v if v is not None else 0) for v in (r[1], r[2], r[3]))

    want = {}
    for r in rows:
        if r[0] not in want or rank(r) > rank(want[r[0]]):
            want[r[0]] = r
    assert got == {k: v[1:] for k, v in want.items()}


JVM_ONLY = [
    "property_base_table", "price_history_table", "price_history_consecutive_table",
    "history_with_postcode_table", "listings_as_of_table", "listing_price_changes_table",
    "address_parse_report_table",
]


def _jvm_only_builders():
    from hearthlake.plans import reports, silver

    out = [getattr(W, name) for name in JVM_ONLY]
    out += [
        silver.silver_properties_table, silver.silver_rooms_table, silver.silver_images_table,
        silver.silver_agents_table, silver.silver_locations_table, silver.silver_energy_table,
        silver.room_sizes_table, silver.changed_listing_rows_table, silver.slot_fields_long_table,
        reports.listing_lifespans_table, reports.daily_listing_counts_table,
        reports.current_status_by_town_table, reports.duplicate_address_listings_table,
        reports.energy_index_by_rating_table, reports.stale_listings_table,
    ]
    return out


def test_listing_jobs_stay_in_the_jvm(spark, small_dir):
    for build in _jvm_only_builders():
        plan = _explain(build(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, build.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, build.__name__
