"""Small hand-built tables for the silver rules."""

from __future__ import annotations

import datetime as dt

from hearthlake.plans import silver as SV

D = dt.date(2025, 1, 1)


def _raw(spark, rows, extra=""):
    schema = "prop_key string, ingested_at string, load_date date, prop_price bigint" + extra
    return spark.createDataFrame(rows, schema)


def test_new_rows_only(spark):
    batch = _raw(spark, [("a", "t2", D, 120), ("b", "t2", D, 1), ("b", "t2", D, 1), (None, "t2", D, 5)])
    seen = spark.createDataFrame([("a",)], "prop_key string")
    kept = sorted(tuple(r) for r in SV.first_batch_rows(batch, seen).collect())
    assert kept == [("b", "t2", D, 1), ("b", "t2", D, 1)]
    assert SV.first_batch_rows(batch).count() == 4


def test_later_batches_of_a_listing_never_enter(spark):
    rows = _raw(spark, [("a", "t1", D, 100), ("a", "t2", D, 120), (None, "t1", D, 1), (None, "t2", D, 2)])
    kept = sorted((tuple(r) for r in SV.first_batch_rows(rows).collect()), key=str)
    assert kept == sorted([("a", "t1", D, 100), (None, "t1", D, 1)], key=str)


ROOM_COLS = "".join(
    f", prop_room_details_{n}_{f} string" for n in range(3) for f in ("name", "dimensions", "dimensions_alt", "description")
)


def test_room_slots_leave_gaps_and_merge_rows(spark):
    def row(slots):
        values = []
        for n in range(3):
            values += slots.get(n, [None, None, None, None])
        return ("a", "t1", D, 1, *values)

    rows = [
        row({0: ["Kitchen", None, None, None], 2: ["Hall", "3 x 2", None, None]}),
        row({0: [None, "4.2m x 3.1m", None, None]}),
    ]
    rooms = sorted(tuple(r) for r in SV.rooms(_raw(spark, rows, ROOM_COLS)).collect())
    assert rooms == [
        ("a", 0, "Kitchen", "4.2m x 3.1m", None, None, "t1"),
        ("a", 2, "Hall", "3 x 2", None, None, "t1"),
    ]


def test_images_keep_listed_fields_only(spark):
    cols = ", prop_images_0_src_url string, prop_images_0_order bigint, prop_images_0_mime_type string"
    rows = [("a", "t1", D, 1, "s.jpg", 3, "image/jpeg"), ("b", "t1", D, 1, None, None, "image/png")]
    images = [r.asDict() for r in SV.images(_raw(spark, rows, cols)).collect()]
    assert len(images) == 1
    img = images[0]
    assert (img["property_id"], img["src_url"], img["image_order"], img["updated_at"]) == ("a", "s.jpg", "3", None)
    assert "mime_type" not in img


def test_agent_email_change_across_batches(spark):
    cols = ", prop_crm_negotiator_id_id string, prop_crm_negotiator_id_name string, prop_crm_negotiator_id_email string"
    rows = [
        ("a", "t1", D, 1, "N1", "Ann", "ann@x.example"),
        ("b", "t2", D, 1, "N1", "Ann", "ann@y.example"),
    ]
    agents = SV.agents(SV.first_batch_rows(_raw(spark, rows, cols)))
    assert sorted(tuple(r) for r in agents.collect()) == [
        ("N1", "Ann", "ann@x.example", "t1"),
        ("N1", "Ann", "ann@y.example", "t2"),
    ]
    assert SV.agent_dim(agents).count() == 2
