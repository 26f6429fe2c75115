"""Listing reports against DuckDB SQL; approximate ones against exact counts."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from table_helpers import assert_same_rows, duckdb_rows, sf_dir

from hearthlake.plans import reports as R
from hearthlake.plans import reports_sql as S
from hearthlake.plans import warehouse_sql as WS

CASES = [
    (R.listing_lifespans_table, S.LISTING_LIFESPANS),
    (R.daily_listing_counts_table, S.DAILY_LISTING_COUNTS),
    (R.postcode_price_by_month_table, S.POSTCODE_PRICE_BY_MONTH),
    (R.current_status_by_town_table, S.CURRENT_STATUS_BY_TOWN),
    (R.agent_listing_counts_table, S.AGENT_LISTING_COUNTS),
    (R.agent_email_changes_table, S.AGENT_EMAIL_CHANGES),
    (R.energy_index_by_rating_table, S.ENERGY_INDEX_BY_RATING),
    (R.duplicate_address_listings_table, S.DUPLICATE_ADDRESS_LISTINGS),
    (R.days_to_sale_agreed_table, S.DAYS_TO_SALE_AGREED),
    (R.stale_listings_table, S.STALE_LISTINGS),
    (R.price_cuts_by_month_table, WS.PRICE_CUTS_BY_MONTH),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, build, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(build(spark, d), sql, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    d = sf_dir(scale)
    exact = dict(duckdb_rows(S.EXACT_DISTINCT_LISTINGS_PER_DAY, d))
    got = {r.load_date: r.approx_listings for r in R.approx_distinct_listings_per_day_table(spark, d).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_rank_error(spark, scale):
    d = sf_dir(scale)
    prices = defaultdict(list)
    for postcode, price in duckdb_rows(S.EXACT_PRICES_BY_POSTCODE, d):
        prices[postcode].append(price)
    rows = R.approx_price_quantiles_by_postcode_table(spark, d).collect()
    assert {r.postcode for r in rows} == set(prices)
    for r in rows:
        group = prices[r.postcode]
        n = len(group)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for p in group if p < v)
            at_most = sum(1 for p in group if p <= v)
            target = q * n
            assert below - 0.01 * n <= target <= at_most + 0.01 * n or math.isclose(target, at_most)


def test_top_agents_error_bounds(spark, small_dir):
    exact = dict(duckdb_rows(S.EXACT_AGENT_SIGHTINGS, small_dir))
    total = duckdb_rows("select count(*) from listing_snapshots", small_dir)[0][0]
    rows = R.approx_top_agents_table(spark, small_dir).collect()
    assert len(rows) == min(10, len(exact))
    for r in rows:
        assert abs(r.est_sightings - exact[r.agent_id]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    returned = {r.agent_id for r in rows}
    for agent, n in exact.items():
        if n > tenth + 0.002 * total:
            assert agent in returned


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_time_on_market_by_town(spark, scale):
    d = sf_dir(scale)
    want = {r[0]: r[1:] for r in duckdb_rows(S.TIME_ON_MARKET_BY_TOWN, d)}
    got = {r.town: r for r in R.time_on_market_by_town_table(spark, d).collect()}
    assert got.keys() == want.keys()
    for town, (n, avg, lo, hi, days) in want.items():
        r = got[town]
        assert (r.listings, r.min_days, r.max_days) == (n, lo, hi)
        assert abs(r.avg_days - avg) < 1e-9
        below = sum(1 for x in days if x < r.median_days)
        at_most = sum(1 for x in days if x <= r.median_days)
        assert below - 0.01 * n <= 0.5 * n <= at_most + 0.01 * n
