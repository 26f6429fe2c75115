"""Streaming jobs over raw listing batches.

A raw batch (all rows sharing one ``ingested_at``) arrives as one file, and the
batches arrive in load time order; see
:func:`hearthlake.streaming.runner.arriving_files`. What has to be remembered of
each listing lies in Spark's state store:

    new listings   which listing ids, and which days of a batch, were seen
    price events   the last price; the stream's watermark is the high mark
    postcode mart  distinct prices and current addresses

Prices and addresses are kept in buckets of listings, since Python handles a
thousand listings of one bucket in the time that it takes to start on another.

These three take one raw batch in a micro-batch. The silver job may take several
at once, since it orders them itself; its seen ids are the silver properties
table. Outputs are epoch tables (:mod:`hearthlake.streaming.state`), which a
replayed micro-batch overwrites.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearthlake.functions.text import postcode_from_address
from hearthlake.plans import jobs
from hearthlake.plans import warehouse as W
from hearthlake.session import ship_package
from hearthlake.streaming.state import EpochTables

KEY = "prop_key"
BATCH = "ingested_at"
DAY_SECONDS = 86_400
# Buckets that hold the state of all listings; choose more of them beyond some
# ten million listings. They stay as they are when a stream first starts.
BUCKETS = 256
BUCKET = "listing_bucket"


def _bucket() -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).alias(BUCKET)


def _held(state: GroupState) -> dict[str, str]:
    """What a bucket remembers, by listing. Both are JSON, which holds no tab or line
    break, so that a batch parses only the listings that it names."""
    return dict(line.split("\t") for line in state.get[0].split("\n")) if state.exists else {}


def _hold(state: GroupState, held: dict[str, str]) -> None:
    state.update(("\n".join(map("\t".join, held.items())),))


def silver_processor(silver_root: str, state_root: str):
    """Append each micro-batch's new listings to the six silver tables."""

    def process(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        report = jobs.build_silver_incremental(spark, df, silver_root)
        EpochTables(spark, state_root).write("silver_report", epoch, report)

    return process


def silver_report(spark, state_root: str) -> DataFrame | None:
    return EpochTables(spark, state_root).all("silver_report")


# ------------------------------------------------------------ postcode mart

SUMS = "postcode string, total bigint, priced bigint, rows bigint"


def _additions(prices: list, current: dict) -> Counter:
    """What a listing adds to (postcode, measure): each distinct price and status
    counts once per current row, or once without postcode if there is none."""
    priced = [int(price) for price, _ in prices if price is not None]
    measures = {"total": sum(priced), "priced": len(priced), "rows": len(prices)}
    added: Counter = Counter()
    for postcode in [row[1] for row in current.values()] or [None]:
        for measure, value in measures.items():
            added[postcode, measure] += value
    return added


def _mart_changes(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = _held(state)
    seen: dict = {}
    changes: Counter = Counter()
    for part in parts:
        for listing, version, place, rank, postcode in zip(*[part[c] for c in (KEY, "version", "place", "rank", "postcode")]):
            if listing not in seen:
                prices, current = json.loads(held.get(json.dumps(listing), "[[], {}]"))
                changes.subtract(_additions(prices, current))
                seen[listing] = {tuple(p) for p in prices}, current
            known, current = seen[listing]
            known.add(tuple(json.loads(version)))
            if listing is None:
                continue
            # Null ranks lowest, as in the batch job.
            order = [[value is not None, value or ""] for value in json.loads(rank)]
            if place not in current or order > current[place][0]:
                current[place] = [order, postcode]
    for listing, (known, current) in seen.items():
        prices = sorted(known, key=str)
        held[json.dumps(listing)] = json.dumps([prices, current])
        changes.update(_additions(prices, current))
    _hold(state, held)
    postcodes = {postcode for (postcode, _), value in changes.items() if value}
    rows = [(p, changes[p, "total"], changes[p, "priced"], changes[p, "rows"]) for p in postcodes]
    yield pd.DataFrame(rows, columns=["postcode", "total", "priced", "rows"])


def mart_changes(stream: DataFrame) -> DataFrame:
    """(postcode, total, priced, rows): what the listings of a micro-batch add to,
    or take from, the sums behind the mart."""
    ship_package(stream.sparkSession)

    def values(columns: list[str]):
        return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))

    staged = W.stage_properties(stream).withColumn("prop_price", F.col("prop_price").cast("bigint"))
    rows = staged.select(
        _bucket(), KEY,
        values(["prop_price", "prop_status"]).alias("version"),
        values([k for k in W.BASE_KEYS if k != KEY]).alias("place"),
        values(W.BASE_ORDER).alias("rank"),
        postcode_from_address("page_display_address").alias("postcode"),
    )
    return rows.groupBy(BUCKET).applyInPandasWithState(
        _mart_changes, SUMS, "listing_lines string", "append", GroupStateTimeout.NoTimeout
    )


def mart_processor(state_root: str):
    """Republish the mart after every micro-batch of :func:`mart_changes`."""

    def process(changes: DataFrame, epoch: int) -> None:
        state = EpochTables(changes.sparkSession, state_root)
        before = state.latest_before("mart", epoch, SUMS)
        if before is not None:
            changes = before.unionByName(changes)
        sums = changes.groupBy("postcode").agg(*[F.sum(c).alias(c) for c in ("total", "priced", "rows")]).where("rows > 0")
        average = F.when(F.col("priced") > 0, F.col("total").cast("double") / F.col("priced"))
        state.write("mart", epoch, sums.withColumn("average_price", average))

    return process


def current_mart(spark, state_root: str) -> DataFrame | None:
    mart = EpochTables(spark, state_root).latest("mart")
    return None if mart is None else mart.select("postcode", "average_price")


# ------------------------------------------------------------- price events

EVENTS = "property_id string, ingested_at string, load_date date, old_price bigint, new_price bigint"


def _price_changes(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest_late = state.getCurrentWatermarkMs() // 1000
    sightings = set()
    for part in parts:
        part = part[part["priced"] & (part["day"] * DAY_SECONDS > latest_late)]
        sightings.update(zip(part[BATCH], part["day"], part["load_date"], part["price"], part[KEY]))
    held = _held(state) if sightings else {}
    events = []
    for batch, _, load_date, price, listing in sorted(sightings):
        name = json.dumps(listing)
        last = int(held.get(name, price))
        if last != price:
            events.append((listing, batch, load_date, last, price))
        held[name] = str(int(price))
    if sightings:
        _hold(state, held)
    yield pd.DataFrame(events, columns=["property_id", BATCH, "load_date", "old_price", "new_price"])


def price_changes(stream: DataFrame, late_days: int = 7) -> DataFrame:
    """(listing, batch, day, old price, new price) whenever a listing's price differs
    from its previous sighting. Rows more than ``late_days`` before the greatest
    load date of all earlier batches are dropped."""
    ship_package(stream.sparkSession)
    day = F.coalesce(F.unix_date("load_date"), F.lit(0)).cast("bigint")
    # Every row moves the watermark, so rows without id or price are left out only
    # behind it. Spark drops rows at the watermark too, hence the second more.
    rows = stream.select(
        _bucket(), KEY, BATCH, "load_date", day.alias("day"),
        (F.col(KEY).isNotNull() & F.col("prop_price").isNotNull()).alias("priced"),
        F.coalesce(F.col("prop_price").cast("bigint"), F.lit(0)).alias("price"),
        F.timestamp_seconds(day * DAY_SECONDS).alias("seen_at"),
    ).withWatermark("seen_at", f"{late_days * DAY_SECONDS + 1} seconds")
    return rows.groupBy(BUCKET).applyInPandasWithState(
        _price_changes, EVENTS, "price_lines string", "append", GroupStateTimeout.NoTimeout
    )


def price_events_processor(state_root: str):
    """Keep the events of every micro-batch of :func:`price_changes`."""

    def process(events: DataFrame, epoch: int) -> None:
        EpochTables(events.sparkSession, state_root).write("events", epoch, events)

    return process


def price_events(spark, state_root: str) -> DataFrame | None:
    return EpochTables(spark, state_root).all("events")


# ------------------------------------------------------------- new listings

def first_sightings(stream: DataFrame) -> DataFrame:
    """(ingested_at, id, of_batch, day): each listing id when it is first seen, and
    each day of each batch."""
    listing = F.struct(F.col(KEY).alias("id"), F.lit(None).cast("string").alias("of_batch"), F.lit(None).cast("date").alias("day"))
    day = F.struct(F.lit(None).cast("string").alias("id"), F.col(BATCH).alias("of_batch"), F.col("load_date").alias("day"))
    return stream.select(BATCH, F.inline(F.array(listing, day))).dropDuplicates(["id", "of_batch", "day"])


def new_listings_processor(state_root: str):
    """Count, per batch, the listing ids no earlier batch held, from
    :func:`first_sightings`."""

    def process(firsts: DataFrame, epoch: int) -> None:
        counts = firsts.groupBy(BATCH).agg(F.min("day").alias("load_date"), F.count("id").alias("new_listings"))
        EpochTables(firsts.sparkSession, state_root).write("counts", epoch, counts.where("new_listings > 0"))

    return process


def new_listings(spark, state_root: str) -> DataFrame | None:
    return EpochTables(spark, state_root).all("counts")
