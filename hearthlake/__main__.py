"""Command line: run a job or a report over a folder of input tables.

    python -m hearthlake daily-run --data-dir DIR --lake LAKE
    python -m hearthlake build-silver --data-dir DIR --lake LAKE
    python -m hearthlake build-warehouse --data-dir DIR --lake LAKE
    python -m hearthlake query NAME --data-dir DIR [--out PATH]

``--lake`` is where jobs write their tables; on a cluster it must be a folder
every executor can reach. ``query`` runs one report or model by name and
prints it, or writes it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from hearthlake.plans import analytics, daily, jobs, landing, payloads, reports, silver, warehouse
from hearthlake.session import build_session
from hearthlake.sources.tables import (
    API_RESPONSES, INDEX_PAGES, LANDING_LINES, LISTING_SNAPSHOTS, read_table,
)

# Reports and models that only read the input tables.
QUERIES = {
    "postcode_avg_price": warehouse.postcode_avg_price_table,
    "property_base": warehouse.property_base_table,
    "price_history": warehouse.price_history_table,
    "price_history_consecutive": warehouse.price_history_consecutive_table,
    "listing_price_changes": warehouse.listing_price_changes_table,
    "room_sizes": silver.room_sizes_table,
    "agent_dim": silver.agent_dim_table,
    "location_dim": silver.location_dim_table,
    "listing_lifespans": reports.listing_lifespans_table,
    "daily_listing_counts": reports.daily_listing_counts_table,
    "postcode_price_by_month": reports.postcode_price_by_month_table,
    "current_status_by_town": reports.current_status_by_town_table,
    "stale_listings": reports.stale_listings_table,
    "price_cuts_by_month": reports.price_cuts_by_month_table,
    "infer_raw_schema": landing.infer_raw_schema_table,
    "rejected_responses": payloads.rejected_responses_table,
    "listing_identity_clusters": analytics.listing_identity_clusters_table,
    "similar_descriptions": analytics.similar_descriptions_table,
    "asking_price_model": analytics.asking_price_model_table,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hearthlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["daily-run", "build-silver", "build-warehouse", "query"])
    parser.add_argument("name", nargs="?", help="query name for the 'query' command")
    parser.add_argument("--data-dir", required=True, help="folder holding the input tables")
    parser.add_argument("--lake", help="folder the jobs write to")
    parser.add_argument("--out", help="write a query result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session("hearthlake", master=args.master)
    if args.lake and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{args.lake.rstrip('/')}/_checkpoints")

    if args.command == "query":
        if args.name not in QUERIES:
            parser.error(f"unknown query {args.name!r}; choose from {', '.join(sorted(QUERIES))}")
        df = QUERIES[args.name](spark, args.data_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0

    if not args.lake:
        parser.error("--lake is required for jobs")
    lake = args.lake.rstrip("/")
    if args.command == "daily-run":
        report = daily.daily_run(
            spark,
            read_table(spark, args.data_dir, INDEX_PAGES),
            read_table(spark, args.data_dir, API_RESPONSES),
            read_table(spark, args.data_dir, LANDING_LINES),
            lake,
        )
        report.show(truncate=False)
        return 0 if all(r.status == "ok" for r in report.collect()) else 1
    raw = read_table(spark, args.data_dir, LISTING_SNAPSHOTS)
    if args.command == "build-silver":
        jobs.build_silver_incremental(spark, raw, f"{lake}/silver").show(50, truncate=False)
    else:
        mart, checks = jobs.build_warehouse(spark, raw, f"{lake}/silver", f"{lake}/warehouse")
        mart.show(50, truncate=False)
        for name, rows in checks.items():
            print(f"{name}: {rows.count()} offending rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
