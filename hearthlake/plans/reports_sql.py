"""SQL (DuckDB dialect) stating what the exact listing reports return."""

LISTING_LIFESPANS = """
select prop_key as property_id, min(load_date) as first_seen, max(load_date) as last_seen,
       count(*) as sightings, count(distinct ingested_at) as batches,
       count(distinct prop_price) as prices, count(distinct path) as paths
from listing_snapshots where prop_key is not null group by prop_key
"""

DAILY_LISTING_COUNTS = """
with firsts as (
  select prop_key, min(load_date) as d from listing_snapshots
  where prop_key is not null group by prop_key
)
select s.load_date, count(*) as row_count, count(distinct s.prop_key) as listings,
       (select count(*) from firsts f where f.d = s.load_date) as new_listings,
       count(distinct s.ingested_at) as batches,
       count(*) filter (where s.prop_key is null) as null_ids
from listing_snapshots s group by s.load_date
"""

_PRICED = """
priced as (
  select distinct prop_key, load_date, prop_price,
         case when page_display_address is null then null
              else trim(string_split(page_display_address, ',')[-1]) end as postcode
  from listing_snapshots where prop_key is not null and prop_price is not null
)
"""

POSTCODE_PRICE_BY_MONTH = (
    "with " + _PRICED
    + """
select postcode, date_trunc('month', load_date)::date as month_start,
       count(distinct prop_key) as listings, avg(prop_price) as avg_price,
       min(prop_price) as min_price, max(prop_price) as max_price
from priced group by all
"""
)

# Lower-cased status trimmed of white space.
_STATUS = "lower(regexp_replace(prop_status, '^\\s+|\\s+$', '', 'g'))"

CURRENT_STATUS_BY_TOWN = f"""
with latest as (
  select * from listing_snapshots where prop_key is not null
  qualify row_number() over (partition by prop_key
    order by ingested_at desc, load_date desc, prop_status desc nulls last) = 1
)
select case when page_display_address is null then null
            else trim(coalesce(string_split(page_display_address, ',')[2], '')) end as town,
       {_STATUS} as status, count(*) as listings
from latest group by all
"""

AGENT_LISTING_COUNTS = """
select prop_crm_negotiator_id_id as agent_id, count(distinct prop_key) as listings,
       count(*) as sightings, min(load_date) as first_seen, max(load_date) as last_seen
from listing_snapshots where prop_crm_negotiator_id_id is not null group by 1
"""

AGENT_EMAIL_CHANGES = """
with pairs as (
  select prop_crm_negotiator_id_id as agent_id, prop_crm_negotiator_id_email as email,
         min(load_date) as first_seen, max(load_date) as last_seen, count(*) as sightings
  from listing_snapshots
  where prop_crm_negotiator_id_id is not null and prop_crm_negotiator_id_email is not null
  group by 1, 2
)
select * from pairs
where agent_id in (select agent_id from pairs group by agent_id having count(*) >= 2)
"""

ENERGY_INDEX_BY_RATING = """
with d as (
  select distinct upper(regexp_replace(prop_extras_extras_field_p_ber_rating, '^\\s+|\\s+$', '', 'g'))
           as rating, prop_key,
         try_cast(nullif(regexp_replace(prop_extras_extras_field_p_epi, '[^0-9.]', '', 'g'), '')
                  as double) as epi
  from listing_snapshots where prop_key is not null
)
select rating, count(distinct prop_key) as listings, min(epi) as epi_min, avg(epi) as epi_avg,
       max(epi) as epi_max
from d group by rating
"""

DUPLICATE_ADDRESS_LISTINGS = """
with keyed as (
  select prop_key, load_date,
         array_to_string(list_filter(list_transform(string_split(lower(page_display_address), ','),
             lambda p: regexp_replace(regexp_replace(p, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')),
           lambda p: p <> ''), ', ') as address_key
  from listing_snapshots where prop_key is not null and page_display_address is not null
),
per_id as (
  select address_key, prop_key as property_id, min(load_date) as first_seen
  from keyed group by 1, 2
)
select * from per_id
where address_key in (select address_key from per_id group by 1 having count(*) >= 2)
"""

DAYS_TO_SALE_AGREED = f"""
select prop_key as property_id, min(load_date) as first_seen,
       min(load_date) filter (where {_STATUS} = 'sale agreed') as first_agreed,
       cast(date_diff('day', min(load_date),
            min(load_date) filter (where {_STATUS} = 'sale agreed')) as integer) as days_to_agreed
from listing_snapshots where prop_key is not null group by prop_key
"""

STALE_LISTINGS = f"""
with latest as (
  select * from listing_snapshots where prop_key is not null
  qualify row_number() over (partition by prop_key
    order by ingested_at desc, load_date desc, prop_status desc nulls last) = 1
),
seen as (select prop_key, max(load_date) as last_seen from listing_snapshots
         where prop_key is not null group by 1),
newest as (select max(load_date) as d from listing_snapshots)
select l.prop_key as property_id, {_STATUS} as status, s.last_seen,
       cast(date_diff('day', s.last_seen, (select d from newest)) as integer) as days_unseen
from latest l join seen s using (prop_key)
where ({_STATUS} is null or {_STATUS} not in ('sold', 'sale agreed'))
  and date_diff('day', s.last_seen, (select d from newest)) > 30
"""

# Days to sale agreed per town of the latest sighting; the median is checked
# by rank in tests, so it is not part of this statement.
TIME_ON_MARKET_BY_TOWN = f"""
with latest as (
  select * from listing_snapshots where prop_key is not null
  qualify row_number() over (partition by prop_key
    order by ingested_at desc, load_date desc, prop_status desc nulls last) = 1
),
agreed as (
  select prop_key,
         date_diff('day', min(load_date),
                   min(load_date) filter (where {_STATUS} = 'sale agreed')) as days
  from listing_snapshots where prop_key is not null group by prop_key
)
select case when l.page_display_address is null then null
            else trim(coalesce(string_split(l.page_display_address, ',')[2], '')) end as town,
       count(*) as listings, avg(a.days) as avg_days, min(a.days) as min_days,
       max(a.days) as max_days, list(a.days) as all_days
from agreed a join latest l using (prop_key)
where a.days is not null
group by 1
"""

# Exact counts used to check the approximate reports.
EXACT_DISTINCT_LISTINGS_PER_DAY = """
select load_date, count(distinct prop_key) as listings from listing_snapshots group by 1
"""

EXACT_PRICES_BY_POSTCODE = "with " + _PRICED + "select postcode, prop_price from priced"

EXACT_AGENT_SIGHTINGS = """
select prop_crm_negotiator_id_id as agent_id, count(*) as sightings
from listing_snapshots where prop_crm_negotiator_id_id is not null group by 1
"""
