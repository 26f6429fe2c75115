"""Market analyses against brute force over whole tables."""

from __future__ import annotations

import math
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from table_helpers import normalise, sf_dir

from hearthlake.operators import nearest
from hearthlake.operators.nearest import nearest_on_globe
from hearthlake.plans import analytics, market, silver, warehouse
from hearthlake.sources.tables import listing_snapshots

SCALES = ["sf0.01", "odd"]


def km(a, b):
    lat, lon, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def nearest_by_force(places: dict, k: int) -> dict:
    out = {}
    for i, (group, *own) in places.items():
        others = sorted((round(km(own, p), 6), j) for j, (g, *p) in places.items() if j != i and g == group)[:k]
        out |= {(i, rank): (j, d) for rank, (d, j) in enumerate(others, 1)}
    return out


def latest_rows(spark, folder, order):
    rows = listing_snapshots(spark, folder).where("prop_key is not null").select("prop_key", *order).collect()
    key = lambda r: tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in order)
    best = {}
    for r in rows:
        if r.prop_key not in best or key(r) > key(best[r.prop_key]):
            best[r.prop_key] = r
    return best


@pytest.mark.parametrize("scale", SCALES)
def test_comparable_listings(spark, scale):
    order = ["load_date", "ingested_at", "prop_price", "prop_bedroom", "prop_latitude", "prop_longitude"]
    kept = {
        i: r for i, r in latest_rows(spark, sf_dir(scale), order).items()
        if None not in tuple(r)[3:] and abs(r.prop_latitude) <= 90 and abs(r.prop_longitude) <= 180 and (r.prop_latitude, r.prop_longitude) != (0, 0)
    }
    want = nearest_by_force({i: (r.prop_bedroom, r.prop_latitude, r.prop_longitude) for i, r in kept.items()}, 5)
    rows = market.comparable_listings_table(spark, sf_dir(scale)).collect()
    assert {(r.property_id, r["rank"]): (r.comparable_id, round(r.distance_km, 6)) for r in rows} == want
    assert len(rows) == len(want) > 0 and all(r.price == kept[r.comparable_id].prop_price for r in rows)


def test_nearest_across_the_date_line_at_poles_and_in_crowds(spark):
    spots = {"a": (0.0, 179.999), "b": (0.0, -179.998), "c": (0.0, 170.0), "d": (89.9, 10.0), "e": (89.9, -170.0), "f": (-90.0, 0.0), "g": (0.01, 0.0)}
    places = {i: (1, *p) for i, p in spots.items()} | {f"x{n:02}": (1, 53.3, -6.2) for n in range(30)} | {"y": (2, 1.0, 1.0), "z": (2, 1.0, 2.0), "w": (3, 0.0, 5.0)}
    places |= {f"t{n:02}": (1, 53.3 + n * n / 90_000, -6.2 + n**3 % 71 / 7_000) for n in range(1, 60)}
    df = spark.createDataFrame([(i, *p) for i, p in places.items()], "id string, rooms int, lat double, lon double")
    near = nearest_on_globe(df, 3, "id", "rooms", "lat", "lon")
    assert {(r.id, r["rank"]): (r.neighbour, round(r.distance_km, 6)) for r in near.collect()} == nearest_by_force(places, 3)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_pairs_of_near_places_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "POINTS_PER_TASK", 20)
    places = {f"t{n:03}": (1, 53.3 + n * n / 90_000, -6.2 + n**3 % 71 / 7_000) for n in range(100)}
    df = spark.createDataFrame([(i, *p) for i, p in places.items()], "id string, rooms int, lat double, lon double")
    near = nearest_on_globe(df, 3, "id", "rooms", "lat", "lon")
    assert {(r.id, r["rank"]): (r.neighbour, round(r.distance_km, 6)) for r in near.collect()} == nearest_by_force(places, 3)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(group.*, 6\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("scale", SCALES)
def test_price_index(spark, scale):
    best = {}
    for r in listing_snapshots(spark, sf_dir(scale)).select("prop_key", "load_date", "ingested_at", "prop_price", "prop_bedroom", "page_display_address").collect():
        if None not in tuple(r) and r.prop_price >= 1:
            month = r.prop_key, r.load_date.replace(day=1)
            best[month] = max(best.get(month, r[1:]), r[1:])
    prices = defaultdict(lambda: defaultdict(list))
    for (_, month), (_, _, price, bedrooms, address) in best.items():
        parts = address.split(",")
        prices[parts[1].strip(" ") if len(parts) > 1 else "", month][bedrooms].append(price)
    want, before = [], {}
    for town, month in sorted(prices):
        now, index = prices[town, month], 100.0
        if town in before:
            old, index = before[town]
            both = old.keys() & now.keys()
            if both:
                index *= sum(len(old[b]) * statistics.median(now[b]) for b in both) / sum(len(old[b]) * statistics.median(old[b]) for b in both)
        before[town] = now, index
        want.append((town, month, sum(map(len, now.values())), index))
    got = market.price_index_by_town_table(spark, sf_dir(scale)).collect()
    assert normalise(tuple(r) for r in got) == normalise(want)


@pytest.mark.parametrize("scale", SCALES)
def test_relisting_gaps(spark, scale):
    rows = listing_snapshots(spark, sf_dir(scale))
    spans = {r[0]: r[1:] for r in rows.groupBy("prop_key").agg(F.min("load_date"), F.max("load_date")).collect()}
    versions = defaultdict(list)
    for r in warehouse.price_history_consecutive(warehouse.stage_properties(rows)).orderBy("__seq").collect():
        versions[r.property_id].append(r)
    homes = {r.property_id: r.cluster_id for r in analytics.listing_identity_clusters(rows).collect()}
    want = []
    for b, home in homes.items():
        old = [
            a for a, other in homes.items()
            if other == home and spans[a][1] < spans[b][0] and (versions[a][-1].status or "").strip(" ").lower() != "sold"
        ]
        if old:
            last = max(spans[a][1] for a in old)
            a = min(a for a in old if spans[a][1] == last)
            was, now = versions[a][-1].price, versions[b][0].price
            want.append((b, a, home, last, spans[b][0], was, now, None if None in (was, now) else now - was))
    got = market.relisting_price_gaps_table(spark, sf_dir(scale)).collect()
    assert normalise(tuple(r) for r in got) == normalise(want)


@pytest.mark.parametrize("scale", SCALES)
def test_big_table(spark, scale):
    folder = sf_dir(scale)
    order = [
        "load_date", "ingested_at", "prop_price", "prop_status", "page_display_address", "prop_bedroom",
        "prop_extras_extras_field_p_ber_rating", "prop_crm_negotiator_id_name",
    ]
    best = latest_rows(spark, folder, order)
    rows = listing_snapshots(spark, folder)
    spans = {r[0]: tuple(r)[1:] for r in rows.groupBy("prop_key").agg(F.min("load_date"), F.max("load_date")).collect()}
    count = lambda table, column="property_id": dict(table.groupBy(column).count().collect())
    rooms, images = count(silver.silver_rooms_table(spark, folder)), count(silver.silver_images_table(spark, folder))
    changes = count(warehouse.listing_price_changes_table(spark, folder))
    firsts = warehouse.price_history_consecutive(warehouse.stage_properties(rows)).where("__seq = 1")
    prices = {r.property_id: r.price for r in firsts.collect()}
    areas = defaultdict(float)
    for r in silver.room_sizes_table(spark, folder).where("length_m is not null and width_m is not null").collect():
        areas[r.property_id] += r.length_m * r.width_m
    want = []
    for i, (_, _, _, price, status, address, bedrooms, energy, agent) in best.items():
        parts = None if address is None else address.split(",")
        town = None if parts is None else parts[1].strip(" ") if len(parts) > 1 else ""
        postcode = None if parts is None else parts[-1].strip(" ")
        want.append((i, *spans[i], town, postcode, status, prices[i], price, changes.get(i, 0), bedrooms, rooms.get(i, 0),
                     areas.get(i), images.get(i, 0), energy, agent))
    got = market.listing_big_table_table(spark, folder).collect()
    assert normalise(tuple(r) for r in got) == normalise(want)
