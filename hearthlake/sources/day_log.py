"""Which days of a table a processing step has still to take.

A step notes the contents, as a digest, of every day that it has taken. A day
is due while its present contents were not noted: new days, and days that were
written again with other rows. The log has one row per step and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.sources.lake import read_if_exists, write_partitions

DAY = "load_date"
SCHEMA = f"contents string, outcome string, step string, {DAY} date"


def day_contents(rows: DataFrame, day: str, value: str) -> dict[dt.date, str]:
    """A digest of each day's values, whatever their order."""
    digest = F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64(value).cast("decimal(38,0)")))
    return {r[0]: r[1] for r in rows.groupBy(day).agg(digest).collect()}


def noted(spark: SparkSession, log: str, step: str) -> dict[dt.date, tuple[str, str]]:
    """(contents, outcome) of every day that a step has taken."""
    rows = read_if_exists(spark, log, SCHEMA)
    return {} if rows is None else {r[DAY]: (r.contents, r.outcome) for r in rows.where(F.col("step") == step).collect()}


def due_days(spark: SparkSession, log: str, step: str, contents: dict[dt.date, str]) -> list[dt.date]:
    taken = noted(spark, log, step)
    return sorted(day for day, digest in contents.items() if taken.get(day, (None,))[0] != digest)


def note_days(spark: SparkSession, log: str, step: str, contents: dict[dt.date, str], outcomes: dict[dt.date, str] | None = None) -> None:
    """Note that ``step`` has taken these days; an earlier note of a day is replaced."""
    rows = [(digest, (outcomes or {}).get(day, "done"), step, day) for day, digest in contents.items()]
    if rows:
        write_partitions(spark.createDataFrame(rows, SCHEMA).coalesce(1), log, ["step", DAY])


def in_days(days: list[dt.date], column: str = DAY) -> Column:
    """Filter on a partition column that holds one of ``days``."""
    return F.col(column).isin(days) if days else F.lit(False)
