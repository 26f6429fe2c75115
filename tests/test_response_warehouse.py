"""The run from fetched responses to the mart, against SQL over the landed records."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F
from table_helpers import normalise, sf_dir

from hearthlake.functions.names import snake_name
from hearthlake.plans import daily, payloads, warehouse, warehouse_sql
from hearthlake.plans import response_warehouse as R
from hearthlake.sources.tables import read_table


def expected_mart(records: list[tuple], columns: dict[str, str]) -> list[tuple]:
    """Load (fetch date, record) day by day and query them as listings."""
    import duckdb
    import pyarrow as pa

    kinds = {int: "number", float: "number", str: "text", bool: "flag", list: "text", dict: "text"}
    types, rows = {}, []
    for day in sorted({d for d, _ in records}):
        parsed = [json.loads(r) for d, r in records if d == day]
        own = {}
        for record in parsed:
            for key, value in record.items():
                if value is not None:
                    own.setdefault(key, set()).add(kinds[type(value)])
        own = {k: v.pop() if len(v) == 1 else "text" for k, v in own.items()}
        if all(types.get(k, t) == t for k, t in own.items()):
            types |= own
            rows += [(day, {snake_name(k): v if own.get(k) != "text" or isinstance(v, str) else None for k, v in p.items()}) for p in parsed]
    table = {}
    for name, kind in columns.items():
        values = [r.get(name) for _, r in rows]
        if kind == "DOUBLE":
            values = [float(v) if isinstance(v, (int, float)) else None for v in values]
        elif kind == "BIGINT":
            values = [int(v) if isinstance(v, (int, float)) else None for v in values]
        elif kind == "VARCHAR":
            values = [None if v is None else str(v) for v in values]
        table[name] = pa.array(values, {"BIGINT": pa.int64(), "VARCHAR": pa.string(), "DOUBLE": pa.float64()}[kind])
    table["load_date"] = pa.array([d for d, _ in rows], pa.date32())
    table["ingested_at"] = pa.array([str(d) for d, _ in rows], pa.string())
    listing_snapshots = pa.table(table)
    con = duckdb.connect()
    con.register("listing_snapshots", listing_snapshots)
    return con.execute(warehouse_sql.POSTCODE_AVG_PRICE).fetchall()


# Columns that the query names, with their types among listings.
READ = {c: "VARCHAR" for c in ["prop_key", "path", *warehouse.TEXT_COLUMNS]} | {c: t.upper() for c, t in warehouse.NUMBER_COLUMNS.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mart_equals_sql_over_landed_records_and_reruns_agree(spark, scale):
    responses = read_table(spark, sf_dir(scale), "api_responses")
    lake = tempfile.mkdtemp(prefix="responses-test-")
    mart, refused, _ = R.warehouse_from_responses(spark, responses, lake, f"mart_{scale.replace('.', '_')}")
    landed = payloads.land_listing_payloads(spark, responses, tempfile.mkdtemp(prefix="responses-test-"))
    want = normalise(expected_mart([(r.fetch_date, r.record) for r in landed.collect()], READ))
    got = normalise(tuple(r) for r in mart.collect())
    assert got == want and len(want) > 3
    assert refused.count() + landed.count() == responses.count()
    silver = spark.read.parquet(f"{lake}/silver/properties").count()
    again, _, _ = R.warehouse_from_responses(spark, responses, lake, f"mart_{scale.replace('.', '_')}")
    assert normalise(tuple(r) for r in again.collect()) == want
    assert spark.read.parquet(f"{lake}/silver/properties").count() == silver


def test_responses_arriving_in_two_runs_give_the_same_mart(spark, tiny_dir):
    responses = read_table(spark, tiny_dir, "api_responses")
    days = sorted(r[0] for r in responses.select(payloads.utc_date("fetched_at")).distinct().collect())
    early = payloads.utc_date("fetched_at") < F.lit(days[len(days) // 2])
    whole, _, _ = R.warehouse_from_responses(spark, responses, tempfile.mkdtemp(prefix="responses-test-"), "mart_at_once")
    lake = tempfile.mkdtemp(prefix="responses-test-")
    R.warehouse_from_responses(spark, responses.where(early), lake, "mart_in_turn")
    both, _, _ = R.warehouse_from_responses(spark, responses.where(~early), lake, "mart_in_turn")
    assert normalise(tuple(r) for r in both.collect()) == normalise(tuple(r) for r in whole.collect())


def test_no_accepted_response_gives_an_empty_mart(spark, tiny_dir):
    responses = read_table(spark, tiny_dir, "api_responses").where("status <> 200")
    mart, refused, days = R.warehouse_from_responses(spark, responses, tempfile.mkdtemp(prefix="responses-test-"), "mart_of_nothing")
    assert mart.collect() == [] and days.collect() == [] and refused.count() == responses.count()


def test_second_daily_run_takes_only_new_days(spark, tiny_dir):
    lake = tempfile.mkdtemp(prefix="daily-test-")
    tables = [read_table(spark, tiny_dir, t) for t in ("index_pages", "api_responses", "landing_lines")]
    last = tables[2].agg(F.max("load_date")).first()[0]
    daily.daily_run(spark, *tables[:2], tables[2].where(F.col("load_date") < last), lake, run_ts="2025-07-07T00:00:00+00:00")
    report = {r.stage: r for r in daily.daily_run(spark, *tables, lake, run_ts="2025-07-08T00:00:00+00:00").collect()}
    lines = tables[2].where((F.col("load_date") == last) & (F.trim("line") != "")).count()
    assert report["load_raw"].detail.endswith("=1") and report["load_raw"].rows in (0, lines)
    third = {r.stage: r.rows for r in daily.daily_run(spark, *tables, lake, run_ts="2025-07-09T00:00:00+00:00").collect()}
    assert (third["load_raw"], third["silver"]) == (0, 0)
