"""Collecting listing payload URLs from stored index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.plans.payloads import screen_responses
from hearthlake.session import new_run_folder
from hearthlake.sources.html import extract_links, json_urls
from hearthlake.sources.tables import API_RESPONSES, INDEX_PAGES, read_table

# Site root of the collected listing pages; payloads live under
# "<site>/page-data/.../page-data.json".
SITE = "https://www.homefinder.example"


def listing_urls(pages: DataFrame, site: str = SITE) -> DataFrame:
    """(page_id, pos, link, json_url) for every listing link on every page fetch."""
    return json_urls(extract_links(pages), site)


def collect_listing_urls(spark: SparkSession, pages: DataFrame, out_path: str, site: str = SITE) -> DataFrame:
    """Write the URL list for the outside collector and return it as written."""
    listing_urls(pages, site).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def payloads_to_fetch(pages: DataFrame, responses: DataFrame, site: str = SITE) -> DataFrame:
    """Payload URLs on index pages that no accepted response covers, whenever it
    was fetched.

    Returns (json_url, times_listed, first_listed, attempts, last_status); the
    attempts are refused responses, the last one by time and id.
    """
    listed = listing_urls(pages, site).groupBy("page_id", "json_url").agg(F.count(F.lit(1)).alias("n"))
    listed = listed.join(pages.select("page_id", "fetched_at"), "page_id").groupBy("json_url").agg(
        F.sum("n").alias("times_listed"), F.min("fetched_at").alias("first_listed")
    )
    tried = screen_responses(responses).groupBy(F.col("url").alias("json_url")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
        F.bool_or(F.col("__b.reason").isNull()).alias("accepted"),
    )
    missing = listed.join(tried, "json_url", "left").where(~F.coalesce("accepted", F.lit(False)))
    return missing.select("json_url", "times_listed", "first_listed", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status")


def payloads_to_fetch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list of payloads still to fetch, written for the outside collector."""
    out = new_run_folder(spark, "collect") + "/payloads_to_fetch"
    payloads_to_fetch(read_table(spark, data_dir, INDEX_PAGES), read_table(spark, data_dir, API_RESPONSES)).write.parquet(out)
    return spark.read.parquet(out)


def collect_listing_urls_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_folder(spark, "collect") + "/listing_urls"
    return collect_listing_urls(spark, read_table(spark, data_dir, INDEX_PAGES), out)
