"""Streaming ingestion of daily landing files into the raw table.

Each landing day arrives as one whole file. Every micro-batch is loaded with
the batch rules of :func:`hearthlake.plans.landing.ingest_raw_batches`: days
in date order, types checked against the raw table as stored so far. The
raw table's partitions are replaced, not appended, so a replayed micro-batch
loads no day twice; the per-day outcome and the bad lines are kept per
epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthlake.plans import landing as L
from hearthlake.streaming.state import EpochTables


def ingest_processor(raw_path: str, state_root: str):
    def process(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        state = EpochTables(spark, state_root)
        lines = df.persist()
        try:
            state.write("quarantine", epoch, L.quarantine_bad_lines(lines))
            report = L.ingest_raw_batches(spark, lines, raw_path)
            state.write("report", epoch, report)
        finally:
            lines.unpersist()

    return process


def ingest_report(spark, state_root: str) -> DataFrame | None:
    return EpochTables(spark, state_root).all("report")
