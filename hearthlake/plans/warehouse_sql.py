"""SQL (DuckDB dialect) stating what each warehouse model returns.

Each constant is a complete query over the input tables registered as views
under their own names. Tests run them in DuckDB and compare the rows with the
Spark models; they are written independently of the DataFrame code.
"""

# Latest row per (listing, CRM id, path) with town and postcode parsed from
# the display address.
BASE_CTE = """
staged as (select *, load_date as snapshot_date from listing_snapshots),
latest as (
  select * from staged
  qualify row_number() over (
    partition by prop_key, prop_crm_id, path
    order by ingested_at desc nulls last, load_date desc nulls last,
             prop_extras_modified_on desc nulls last,
             page_display_address desc nulls last, prop_status desc nulls last) = 1
),
base as (
  select prop_key as prop_id, path, prop_crm_id as crm_id,
         prop_latitude as latitude, prop_longitude as longitude, prop_slug as slug,
         page_display_address as address,
         case when page_display_address is null then null
              else trim(coalesce(string_split(page_display_address, ',')[2], '')) end as town,
         case when page_display_address is null then null
              else trim(string_split(page_display_address, ',')[-1]) end as postcode,
         prop_area as area, prop_building_0 as building_type,
         prop_floorarea_type as floorarea_type, prop_status as publish_flag,
         cast(substr(prop_extras_created_on, 1, 10) as date) as created_date,
         prop_bedroom as bedrooms, prop_bathroom as bathrooms,
         prop_reception as property_type, prop_listing_history_agent as agent_id
  from latest
)
"""

# First sighting of each (listing, price, status), closed the day before the
# listing's next version.
HISTORY_CTE = """
firsts as (
  select prop_key, prop_price, prop_status, prop_price_qualifier, snapshot_date
  from staged
  qualify row_number() over (
    partition by prop_key, prop_price, prop_status
    order by snapshot_date, ingested_at, prop_price_qualifier nulls first) = 1
),
history as (
  select prop_key as property_id, prop_price as price,
         prop_price_qualifier as price_qualifier, prop_status as status,
         snapshot_date as valid_from,
         cast(lead(snapshot_date) over (
           partition by prop_key
           order by snapshot_date nulls first, prop_price nulls first, prop_status nulls first)
           - interval 1 day as date) as valid_to
  from firsts
)
"""

PROPERTY_BASE = "with " + BASE_CTE + "select * from base"

PRICE_HISTORY = (
    "with staged as (select *, load_date as snapshot_date from listing_snapshots),"
    + HISTORY_CTE
    + "select * from history"
)

HISTORY_WITH_POSTCODE = (
    "with " + BASE_CTE + "," + HISTORY_CTE
    + """
select h.property_id, h.price, h.status, h.valid_from, h.valid_to, b.crm_id, b.path, b.postcode
from history h left join base b on h.property_id = b.prop_id
"""
)

POSTCODE_AVG_PRICE = (
    "with " + BASE_CTE + "," + HISTORY_CTE
    + """
select b.postcode, avg(h.price) as average_price
from history h left join base b on h.property_id = b.prop_id
group by b.postcode
"""
)

LISTINGS_AS_OF = (
    "with staged as (select *, load_date as snapshot_date from listing_snapshots),"
    + HISTORY_CTE
    + """
select property_id, price, price_qualifier, status, valid_from from history
where property_id is not null and valid_from <= date '2025-04-01'
  and (valid_to is null or valid_to >= date '2025-04-01')
"""
)

# Consecutive-change history: a version starts wherever (price, status)
# differs from the previous sighting in order.
CONSECUTIVE_CTE = """
ordered as (
  select prop_key, load_date, ingested_at, prop_price, prop_status,
         min(prop_price_qualifier) as q_min,
         bool_or(prop_price_qualifier is null) as q_has_null
  from listing_snapshots where prop_key is not null
  group by all
),
marked as (
  select *,
    row_number() over w as seq,
    (row_number() over w = 1
     or prop_price is distinct from lag(prop_price) over w
     or prop_status is distinct from lag(prop_status) over w) as starts
  from ordered
  window w as (partition by prop_key order by load_date nulls first, ingested_at nulls first,
                                            prop_price nulls first, prop_status nulls first)
),
consecutive as (
  select prop_key as property_id, prop_price as price,
         case when q_has_null then null else q_min end as price_qualifier,
         prop_status as status, load_date as valid_from,
         cast(lead(load_date) over (partition by prop_key order by seq) - interval 1 day as date)
           as valid_to,
         seq
  from marked where starts
)
"""

PRICE_HISTORY_CONSECUTIVE = (
    "with " + CONSECUTIVE_CTE
    + "select property_id, price, price_qualifier, status, valid_from, valid_to from consecutive"
)

LISTING_PRICE_CHANGES = (
    "with " + CONSECUTIVE_CTE
    + """,
pairs as (
  select property_id, valid_from, price,
         lag(price) over (partition by property_id order by seq) as old_price
  from consecutive
)
select property_id, valid_from as changed_on, old_price, price as new_price,
       case when old_price = 0 then null
            else (price - old_price)::double / old_price * 100 end as change_pct
from pairs
where old_price is not null and price is not null and old_price <> price
"""
)

CHECK_HISTORY_KEY_UNIQUE = (
    "with staged as (select *, load_date as snapshot_date from listing_snapshots),"
    + HISTORY_CTE
    + """
select property_id || '-' || strftime(valid_from, '%Y-%m-%d') as key_text, count(*) as versions
from history where property_id is not null
group by 1 having count(*) > 1
"""
)

CHECK_HISTORY_ID_PRESENT = (
    "with staged as (select *, load_date as snapshot_date from listing_snapshots),"
    + HISTORY_CTE
    + "select price, status, valid_from, valid_to from history where property_id is null"
)

ADDRESS_PARSE_REPORT = (
    "with " + BASE_CTE
    + """
select prop_id, crm_id, path, address,
       case when address is null then 'no_address'
            when len(string_split(address, ',')) < 3 then 'few_parts'
            else 'empty_postcode' end as problem
from base
where address is null or len(string_split(address, ',')) < 3 or postcode = ''
"""
)

PRICE_CUTS_BY_MONTH = (
    "with " + CONSECUTIVE_CTE
    + """,
pairs as (
  select property_id, valid_from, price,
         lag(price) over (partition by property_id order by seq) as old_price
  from consecutive
),
moves as (
  select date_trunc('month', valid_from)::date as month_start,
         count(distinct property_id) filter (where price < old_price) as listings_cut,
         count(distinct property_id) filter (where price > old_price) as listings_raised
  from pairs where old_price is not null and price is not null and old_price <> price
  group by 1
),
seen as (
  select date_trunc('month', load_date)::date as month_start, count(distinct prop_key) as listings_seen
  from listing_snapshots where prop_key is not null group by 1
)
select s.month_start, s.listings_seen, coalesce(m.listings_cut, 0) as listings_cut,
       coalesce(m.listings_raised, 0) as listings_raised,
       coalesce(m.listings_cut, 0)::double / s.listings_seen as cut_share
from seen s left join moves m using (month_start)
"""
)
