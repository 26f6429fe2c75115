"""The daily run: collect, land, load raw and split into silver.

Stages run in order and the run stops at the first stage that fails (raises);
a day that the raw load refuses is an outcome of that stage, not a failure.
Every stage writes under one lake root:

    <lake>/urls/<run>          listing and payload URLs for the collector
    <lake>/landing             accepted payload records, NDJSON per fetch date
    <lake>/raw/listings        the raw table, partitioned by load date
    <lake>/silver/<table>      the six silver tables, partitioned by batch
    <lake>/day_log             the days that the last two stages have taken

Days whose lines have not changed are neither loaded nor split again.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearthlake.functions.names import snake_name
from hearthlake.plans import collect, jobs, landing, payloads
from hearthlake.plans import silver as SV
from hearthlake.plans import warehouse as W
from hearthlake.session import new_run_folder
from hearthlake.sources.day_log import DAY, day_contents, due_days, in_days, note_days, noted
from hearthlake.sources.lake import read_evolving, read_if_exists
from hearthlake.sources.tables import API_RESPONSES, INDEX_PAGES, LANDING_LINES, read_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = "stage string, status string, rows bigint, detail string"


def raw_as_listing_rows(raw: DataFrame, ingested_at: Column | str) -> DataFrame:
    """Raw table rows under the listing column names and types, stamped with
    their load time.

    The raw table has the types found in the data. Columns that listings hold as
    numbers become null where they were stored as text; every column that the
    silver tables and the warehouse read is there, null if no record had it. Of
    several paths with one column name, the first in text order counts.
    """
    load_time = F.lit(ingested_at) if isinstance(ingested_at, str) else ingested_at
    wanted = dict(SV.REQUIRED_COLUMNS) | {name: "string" for name in W.TEXT_COLUMNS} | W.NUMBER_COLUMNS
    columns = {}
    for field in sorted(raw.schema.fields, key=lambda f: f.name):
        name, value = snake_name(field.name), F.col(f"`{field.name}`")
        target = wanted.get(name)
        if target in ("bigint", "double") and field.dataType == StringType():
            value = F.lit(None)
        columns.setdefault(name, value.cast(target) if target else value)
    columns = {name: F.lit(None).cast(target) for name, target in wanted.items()} | columns | {SV.BATCH: load_time}
    return raw.select(*[value.alias(name) for name, value in columns.items()])


RUN_SCHEMA = "run_ts string, finished boolean"


def _note_run(spark: SparkSession, lake_root: str, run_ts: str, finished: bool) -> None:
    note = spark.createDataFrame([(run_ts, finished)], RUN_SCHEMA)
    note.coalesce(1).write.mode("append").parquet(f"{lake_root}/runs")


def _unfinished_run(spark: SparkSession, lake_root: str) -> str | None:
    """Load time of the earliest run that began but did not end."""
    notes = read_if_exists(spark, f"{lake_root}/runs", schema=RUN_SCHEMA)
    if notes is None:
        return None
    runs = notes.groupBy("run_ts").agg(F.max("finished").alias("finished"))
    return runs.where("not finished").agg(F.min("run_ts")).first()[0]


def daily_run(
    spark: SparkSession,
    pages: DataFrame,
    responses: DataFrame,
    lines: DataFrame,
    lake_root: str,
    run_ts: str | None = None,
) -> DataFrame:
    """Run the four stages; returns one report row per stage attempted.

    A run that stopped before its end is taken up again under its own load
    time, so that what it wrote already is replaced and not doubled.
    """
    run_ts = run_ts or _unfinished_run(spark, lake_root) or dt.datetime.now(dt.timezone.utc).isoformat()
    _note_run(spark, lake_root, run_ts, finished=False)
    report: list[tuple] = []
    day_log = f"{lake_root}/day_log"

    def stage(name, fn):
        try:
            rows, detail = fn()
        except Exception as exc:
            log.exception("stage %s failed", name)
            report.append((name, "failed", 0, f"{type(exc).__name__}: {exc}"))
            return False
        report.append((name, "ok", rows, detail))
        return True

    def do_collect():
        urls = collect.collect_listing_urls(spark, pages, f"{lake_root}/urls/{uuid.uuid4().hex}")
        return urls.count(), "listing URLs written"

    def do_land():
        landed = payloads.land_listing_payloads(spark, responses, f"{lake_root}/landing")
        return landed.count(), "payload records landed"

    def do_load():
        contents = day_contents(lines, DAY, "line")
        due = due_days(spark, day_log, "load_raw", contents)
        days = landing.ingest_raw_batches(spark, lines.where(in_days(due)), f"{lake_root}/raw/listings")
        note_days(spark, day_log, "load_raw", {day: contents[day] for day in due}, {r[DAY]: r.status for r in days.collect()})
        counts = {r.status: r.n for r in days.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        loaded = days.agg(F.sum("rows_loaded")).first()[0] or 0
        return loaded, ", ".join(f"{k}={v}" for k, v in sorted(counts.items()))

    def do_silver():
        raw = read_evolving(spark, f"{lake_root}/raw/listings")
        if raw is None:
            return 0, "no raw table"
        loaded = {day: digest for day, (digest, outcome) in noted(spark, day_log, "load_raw").items() if outcome == "loaded"}
        pending = due_days(spark, day_log, "silver", loaded)
        rows = raw_as_listing_rows(raw.where(in_days(pending)), run_ts)
        appended = jobs.build_silver_incremental(spark, rows, f"{lake_root}/silver")
        note_days(spark, day_log, "silver", {day: loaded[day] for day in pending})
        total = appended.agg(F.sum("rows_appended")).first()[0] or 0
        return total, "silver rows appended"

    for name, fn in [("collect", do_collect), ("land", do_land), ("load_raw", do_load), ("silver", do_silver)]:
        if not stage(name, fn):
            break
    else:
        _note_run(spark, lake_root, run_ts, finished=True)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def daily_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage over the stored pages, responses and landing lines
    into a fresh lake; returns the stage report."""
    lake = new_run_folder(spark, "daily")
    return daily_run(
        spark,
        read_table(spark, data_dir, INDEX_PAGES),
        read_table(spark, data_dir, API_RESPONSES),
        read_table(spark, data_dir, LANDING_LINES),
        lake,
    )
