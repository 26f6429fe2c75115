"""SQL (DuckDB dialect) stating what each silver table holds.

Tests run these over the input tables registered as views and compare the
rows with the Spark builders. Slot unions are spelled out by a loop over the
slot numbers because each slot is its own column group.
"""

# Rows of each listing's first batch; null ids only in the earliest batch.
KEPT_CTE = """
kept as (
  select s.* from listing_snapshots s
  where (s.prop_key is not null and s.ingested_at =
           (select min(t.ingested_at) from listing_snapshots t where t.prop_key = s.prop_key))
     or (s.prop_key is null and s.ingested_at = (select min(ingested_at) from listing_snapshots))
)
"""

# Unicode white space, as Python's str.strip understands it.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]"

SILVER_PROPERTIES = (
    "with " + KEPT_CTE
    + f"""
select prop_key as id, load_date, ingested_at, path,
       prop_address_house_number || ' ' || prop_address_address1 || ', ' ||
         prop_address_address2 || ', ' || prop_address_address3 as full_address,
       prop_latitude as latitude, prop_longitude as longitude,
       case when prop_accomadation_summary is null then null else
         array_to_string(list_transform(
           list_filter(regexp_split_to_array(prop_accomadation_summary, '\\r|\\n'),
                       lambda x: regexp_matches(x, '[^{_WS[1:-1]}]')),
           lambda x: regexp_replace(regexp_replace(x, '^•+|•+$', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g')),
           ', ') end as prop_accomadation_summary
from kept
"""
)

_ROOM_FIELDS = ["name", "dimensions", "dimensions_alt", "description"]
_IMAGE_FIELDS = ["src_url", "url", "caption", "order", "etag", "reapit_etag",
                 "last_modified", "created_at", "updated_at"]


def _room_slot(n: int) -> str:
    cols = ", ".join(f"prop_room_details_{n}_{f} as {f}" for f in _ROOM_FIELDS)
    return f"select prop_key, ingested_at, {n} as room_index, {cols} from kept"


def _image_slot(n: int) -> str:
    cols = []
    for f in _IMAGE_FIELDS:
        if f == "updated_at" and n > 2:
            cols.append("null::varchar as updated_at")
        else:
            cols.append(f'prop_images_{n}_{f} as "{f}"')
    return f"select prop_key, ingested_at, {n} as image_index, {', '.join(cols)} from kept"


_ROOM_SLOTS = ", slots as (" + " union all ".join(_room_slot(n) for n in range(10)) + ")"

_ROOMS_SELECT = """
select prop_key as property_id, room_index, min(name) as room_name, min(dimensions) as dimensions,
       min(dimensions_alt) as dimensions_alt, min(description) as room_description,
       min(ingested_at) as ingested_at
from slots group by prop_key, room_index
having count(name) + count(dimensions) + count(dimensions_alt) + count(description) > 0
"""

SILVER_ROOMS = "with " + KEPT_CTE + _ROOM_SLOTS + _ROOMS_SELECT

SILVER_IMAGES = (
    "with " + KEPT_CTE + ", slots as (" + " union all ".join(_image_slot(n) for n in range(12)) + ")"
    + """
select prop_key as property_id, image_index, min(src_url) as src_url, min(url) as full_url,
       min(caption) as caption, cast(min("order") as varchar) as image_order, min(etag) as etag,
       min(reapit_etag) as reapit_etag, min(last_modified) as last_modified,
       min(created_at) as created_at, min(updated_at) as updated_at,
       min(ingested_at) as ingested_at
from slots group by prop_key, image_index
having count(src_url) + count(url) + count(caption) + count("order") + count(etag)
     + count(reapit_etag) + count(last_modified) + count(created_at) + count(updated_at) > 0
"""
)

SILVER_AGENTS = (
    "with " + KEPT_CTE
    + """
select prop_crm_negotiator_id_id as agent_id, prop_crm_negotiator_id_name as agent_name,
       prop_crm_negotiator_id_email as agent_email, ingested_at as loaded_at
from kept where prop_crm_negotiator_id_id is not null
qualify row_number() over (
  partition by ingested_at, prop_crm_negotiator_id_id
  order by prop_crm_negotiator_id_name nulls first, prop_crm_negotiator_id_email nulls first) = 1
"""
)

SILVER_LOCATIONS = (
    "with " + KEPT_CTE
    + """
select distinct prop_address_house_number as house_number, prop_address_address1 as address_line1,
       prop_address_address2 as address_line2, prop_address_address3 as address_line3,
       prop_address_address4 as address_line4, prop_address_country as country,
       prop_address_postcode as postcode, prop_latitude as latitude, prop_longitude as longitude,
       ingested_at as loaded_at
from kept
"""
)

SILVER_ENERGY = (
    "with " + KEPT_CTE
    + """
select prop_key as property_id, prop_extras_extras_field_p_ber_rating as pber_rating,
       prop_extras_extras_field_p_ber_number as pber_number,
       try_cast(nullif(regexp_replace(prop_extras_extras_field_p_epi, '[^0-9.]', '', 'g'), '')
                as double) as epi,
       prop_extras_extras_field_rating_value as rating_value,
       prop_extras_created_on as recorded_at, ingested_at as loaded_at
from kept where prop_key is not null
"""
)

# Metres from one dimension text: with a dot read digits and dots, else the
# digits are centimetres; rounded as round(v * 100) / 100.
_PART = "trim(coalesce(string_split(lower(replace(dimensions, '×', 'x')), 'x')[{i}], ''))"


def _metres(i: int) -> str:
    t = _PART.format(i=i)
    return (
        f"round(case when dimensions is null then null "
        f"when contains({t}, '.') then try_cast(regexp_replace({t}, '[^0-9.]', '', 'g') as double) "
        f"when regexp_matches({t}, '[0-9]') then "
        f"try_cast(regexp_replace({t}, '[^0-9]', '', 'g') as double) / 100 "
        f"else null end * 100) / 100"
    )


ROOM_SIZES = (
    "with " + KEPT_CTE + _ROOM_SLOTS + ", rooms as (" + _ROOMS_SELECT + ")"
    + f"""
select property_id, room_index, room_name, {_metres(1)} as length_m, {_metres(2)} as width_m,
       dimensions as dimensions_original, room_description
from rooms
"""
)

AGENT_DIM = f"select distinct agent_id, agent_name, agent_email from ({SILVER_AGENTS})"

LOCATION_DIM = f"""
select county, town, postcode,
       md5(coalesce(county, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(town, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(postcode, '_dbt_utils_surrogate_key_null_')) as location_sk
from (select distinct address_line3 as county, address_line2 as town, postcode
      from ({SILVER_LOCATIONS}))
"""

# States per (listing, batch) that the listing's previous batch did not have.
CHANGED_LISTING_ROWS = """
with states as (
  select prop_key, ingested_at, prop_price, prop_status, prop_price_qualifier,
         min(load_date) as load_date
  from listing_snapshots where prop_key is not null group by all
),
batches as (
  select prop_key, ingested_at,
         lag(ingested_at) over (partition by prop_key order by ingested_at) as prev
  from (select distinct prop_key, ingested_at from states)
)
select s.prop_key as property_id, s.ingested_at, s.load_date, s.prop_price as price,
       s.prop_status as status, s.prop_price_qualifier as price_qualifier
from states s join batches b using (prop_key, ingested_at)
where not exists (
  select 1 from states e
  where e.prop_key = s.prop_key and e.ingested_at = b.prev
    and e.prop_price is not distinct from s.prop_price
    and e.prop_status is not distinct from s.prop_status
    and e.prop_price_qualifier is not distinct from s.prop_price_qualifier)
"""
