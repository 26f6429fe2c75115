"""From fetched responses to the postcode price mart in one run.

    responses ─► landing (NDJSON per fetch date, refused ones beside it)
              ─► raw table ─► six silver tables ─► warehouse models and mart

Every step takes only the days that it has not taken yet, or whose contents
have changed since (:mod:`hearthlake.sources.day_log`), so a rerun with the same
responses writes nothing new before the mart, and a stopped run is completed by
the next one. All rows of a fetch date carry the load time ``<date>T00:00:00``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.plans import jobs, landing, payloads
from hearthlake.plans import silver as SV
from hearthlake.plans.daily import raw_as_listing_rows
from hearthlake.session import new_run_folder
from hearthlake.sources.day_log import DAY, day_contents, due_days, in_days, note_days, noted
from hearthlake.sources.lake import read_evolving, read_ndjson_days
from hearthlake.sources.tables import API_RESPONSES, read_table

LOAD, SPLIT = "load_raw", "split"
MART_TABLE = "postcode_avg_price_of_responses"


def warehouse_from_responses(
    spark: SparkSession, responses: DataFrame, lake_root: str, mart_table: str = MART_TABLE
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Carry ``responses`` through all steps below ``lake_root``.

    Returns the mart, the refused responses with their reasons, and the days
    whose types clash with those stored before (``load_date, outcome``), which
    add nothing. Without any accepted response the mart is empty.
    """
    log, raw_path, silver_root = f"{lake_root}/day_log", f"{lake_root}/raw/listings", f"{lake_root}/silver"
    records = payloads.land_listing_payloads(spark, responses, f"{lake_root}/landing")
    contents = day_contents(records, "fetch_date", "record")

    due = due_days(spark, log, LOAD, contents)
    if due:
        landed = read_ndjson_days(spark, f"{lake_root}/landing/records", "fetch_date").where(in_days(due, "fetch_date"))
        report = landing.ingest_raw_batches(spark, landed.withColumnRenamed("fetch_date", DAY), raw_path)
        outcomes = {r[DAY]: r.status for r in report.collect()}
        note_days(spark, log, LOAD, {day: contents[day] for day in due}, outcomes)

    loads = noted(spark, log, LOAD)
    raw = read_evolving(spark, raw_path)
    if raw is None:
        mart = jobs.publish_table(spark, spark.createDataFrame([], "postcode string, average_price double"), f"{lake_root}/marts", mart_table)
    else:
        load_time = F.concat(F.date_format(DAY, "yyyy-MM-dd"), F.lit("T00:00:00+00:00"))
        rows = raw_as_listing_rows(raw, load_time)
        loaded = {day: digest for day, (digest, outcome) in loads.items() if outcome == "loaded"}
        pending = due_days(spark, log, SPLIT, loaded)
        if pending:
            jobs.build_silver_incremental(spark, rows.where(in_days(pending)), silver_root)
            note_days(spark, log, SPLIT, {day: loaded[day] for day in pending})
        mart, _ = jobs.build_warehouse(spark, rows, silver_root, f"{lake_root}/marts", mart_table)
    refused = spark.read.schema("response_id bigint, url string, status int, reason string, fetch_date date").parquet(f"{lake_root}/landing/rejected")
    clashes = [(day, outcome) for day, (_, outcome) in loads.items() if outcome != "loaded"]
    return mart, refused, spark.createDataFrame(clashes, f"{DAY} date, outcome string")


def warehouse_from_responses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postcode price mart built from all fetched responses."""
    mart, _, _ = warehouse_from_responses(spark, read_table(spark, data_dir, API_RESPONSES), new_run_folder(spark, "responses"))
    return mart
