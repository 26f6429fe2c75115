"""Payload screening and flattening against a brute-force reading."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile

import pyarrow as pa
import pytest
from table_helpers import duckdb_rows, sf_dir

from hearthlake.functions import json_values as J
from hearthlake.plans import payloads as P


def _strict(body):
    def no_constants(c):
        raise ValueError(c)

    return json.loads(body, parse_constant=no_constants)


def _flat(v, prefix=None, out=None):
    out = {} if out is None else out
    if isinstance(v, dict):
        for k, c in v.items():
            _flat(c, k if prefix is None else f"{prefix}.{k}", out)
    elif isinstance(v, list):
        for i, c in enumerate(v):
            _flat(c, str(i) if prefix is None else f"{prefix}.{i}", out)
    else:
        out["" if prefix is None else prefix] = v
    return out


def _responses(d):
    return duckdb_rows("select response_id, url, status, body, fetched_at from api_responses", d)


def _reason(status, body):
    if status != 200:
        return "status", None
    if body is None or not body.strip():
        return "no_body", None
    try:
        v = _strict(body)
    except ValueError:
        return "bad_json", None
    return (None if _flat(v) else "no_leaves"), v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_and_landed(spark, scale):
    d = sf_dir(scale)
    want_rej, want_land = [], {}
    for rid, url, status, body, fetched in _responses(d):
        reason, v = _reason(status, body)
        if reason:
            want_rej.append((rid, url, status, reason))
        else:
            want_land[rid] = (fetched.astimezone(dt.timezone.utc).date(), _flat(v))
    got_rej = sorted(tuple(r) for r in P.rejected_responses_table(spark, d).collect())
    assert got_rej == sorted(want_rej)
    got = {r.response_id: (r.fetch_date, json.loads(r.record)) for r in P.land_listing_payloads_table(spark, d).collect()}
    assert got == want_land


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_payloads(spark, scale):
    d = sf_dir(scale)
    want = []
    for rid, _, status, body, _ in _responses(d):
        if status != 200 or body is None:
            continue
        try:
            v = _strict(body)
        except ValueError:
            continue
        for path, leaf in _flat(v).items():
            want.append((rid, path, leaf))
    got = [(r.response_id, r.path, json.loads(r.value_json)) for r in P.flatten_payloads_table(spark, d).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _objects(d):
    for rid, _, status, body, _ in _responses(d):
        if status != 200 or body is None:
            continue
        try:
            v = _strict(body)
        except ValueError:
            continue
        if isinstance(v, dict):
            yield rid, v


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _digits(v):
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return _text(v)


def _data(v):
    try:
        return v["result"]["pageContext"]["propertyData"]
    except (KeyError, TypeError):
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rooms_and_images(spark, scale):
    d = sf_dir(scale)
    rooms, images = [], []
    for rid, v in _objects(d):
        data = _data(v)
        if not isinstance(data, dict):
            continue
        pid = _text(data.get("_id"))
        for i, e in enumerate(data.get("room_details") or []):
            if isinstance(e, dict):
                vals = [_text(e.get(m)) for m in ("name", "dimensions", "dimensionsAlt", "description")]
                if any(x is not None for x in vals):
                    rooms.append((rid, pid, i, *vals))
        for i, e in enumerate(data.get("images") or []):
            if isinstance(e, dict):
                vals = [_text(e.get(m)) for _, m in P.IMAGE_MEMBERS]
                vals[3] = _digits(e.get("order"))
                if any(x is not None for x in vals):
                    images.append((rid, pid, i, *vals))
    assert sorted(tuple(r) for r in P.payload_rooms_table(spark, d).collect()) == sorted(rooms, key=lambda r: r[:3])
    got_images = sorted(tuple(r) for r in P.payload_images_table(spark, d).collect())
    assert got_images == sorted(images, key=lambda r: r[:3])


def _loose(s):
    if not s:
        return ""
    lines = [x for x in re.split("\r|\n", s) if x.strip()]
    return ", ".join(x.strip("• ").strip() for x in lines)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_address_columns_and_line(spark, scale):
    d = sf_dir(scale)
    cols, lines, names = [], {}, set()
    objs = list(_objects(d))
    for _, v in objs:
        data = _data(v)
        addr = data.get("address") if isinstance(data, dict) else None
        if isinstance(addr, dict):
            names |= {k for k in addr if re.fullmatch(r"address[0-9]+", k)}
    order = sorted(names, key=lambda n: int(n[7:]))
    for rid, v in objs:
        data = _data(v)
        data = data if isinstance(data, dict) else {}
        addr = data.get("address") if isinstance(data.get("address"), dict) else {}
        cols.append((rid, *[_text(addr.get(m)) for m in P.ADDRESS_MEMBERS], _loose(_text(data.get("accomadation_summary")))))
        lines[rid] = ", ".join(_text(addr.get(n)) or "" for n in order)
    assert sorted(tuple(r) for r in P.payload_address_columns_table(spark, d).collect()) == sorted(cols)
    assert {r.response_id: r.address_line for r in P.payload_address_line_table(spark, d).collect()} == lines


def test_flatten_edge_cases(spark):
    # Made-up response bodies covering each screening rule and path collisions.
    bodies = [
        (1, 200, '{"a": [1, {"b": null}], "c": {}, "d": [], "e": "{}"}'),
        (2, 200, '{"a": {}}'),
        (3, 200, "7"),
        (4, 200, '{"a.b": 1, "a": {"b": 2}}'),
        (5, 200, '{"x": 1, "x": 2}'),
        (6, 404, '{"a": 1}'),
        (7, 200, "   "),
        (8, 200, '{"a": 1} trailing'),
        (9, 200, "null"),
        (10, 200, '{"result": null}'),
        (11, 200, "[]"),
    ]
    ts = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(i, f"u{i}", s, ts, b) for i, s, b in bodies],
        "response_id bigint, url string, status int, fetched_at timestamp, body string",
    )
    read = P.read_responses(df)
    reasons = {r.response_id: r.reason for r in P.rejected_responses(read).collect()}
    assert reasons == {2: "no_leaves", 6: "status", 7: "no_body", 8: "bad_json", 11: "no_leaves"}
    flat = {}
    for r in P.flatten_payloads(read).collect():
        flat.setdefault(r.response_id, {})[r.path] = (json.loads(r.value_json), r.json_type)
    assert flat[1] == {"a.0": (1, "number"), "a.1.b": (None, "null"), "e": ("{}", "string")}
    assert flat[3] == {"": (7, "number")}
    assert flat[4] == {"a.b": (2, "number")}
    assert flat[5] == {"x": (2, "number")}
    assert flat[9] == {"": (None, "null")}
    images = spark.createDataFrame(
        [(20, "u", 200, ts, '{"result": {"pageContext": {"propertyData": {"_id": "x", '
                           '"images": [{"order": 3.0, "caption": 7.5}, {"mimeType": "a"}, {"order": 2}]}}}}')],
        df.schema,
    )
    got = sorted((r.image_index, r.image_order, r.caption) for r in P.payload_images(P.read_responses(images)).collect())
    assert got == [(0, "3", "7.5"), (2, "2", None)]
    root = tempfile.mkdtemp(prefix="landing-test-")
    P.land_listing_payloads(spark, df, root)
    landed = spark.read.text(f"{root}/records").collect()
    assert {r.fetch_date for r in landed} == {dt.date(2025, 1, 1)}
    assert len(landed) == 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_screening_agrees_with_full_reading(spark, scale):
    d = sf_dir(scale)
    responses = P.read_table(spark, d, "api_responses")
    full = sorted(tuple(r) for r in P.rejected_responses(P.read_responses(responses)).collect())
    quick = sorted(tuple(r) for r in P.rejected_responses(P.screen_responses(responses)).collect())
    assert full == quick


def test_single_bad_records_do_not_stop_a_batch(spark):
    # Made-up bodies that no table or parser takes as they are.
    bodies = {
        1: '{"a": 1}', 2: '{"a":' * 200_000 + "1" + "}" * 200_000, 3: r'{"a": "\ud83d x", "\ud83d": 2}', 4: '{"a": 1e400}',
        5: "[" * 500 + "7" + "]" * 500,
    }
    rows = spark.createDataFrame([(i, 200, b) for i, b in bodies.items()], "id int, status int, body string")
    read = J.body_reader()
    got = {r.id: r.p for r in rows.select("id", read("status", "body").alias("p")).collect()}
    assert got[1].record == '{"a": 1}'
    assert got[2].reason == "bad_json"
    assert got[3].texts == ["? x", "2"] and json.loads(got[3].record) == {"a": "\ud83d x", "\ud83d": 2}
    assert got[4].texts == ["1e400"] and json.loads(got[4].record) == {"a": "1e400"}
    assert got[5].texts == ["7"]


def test_only_arrays_have_elements_and_every_address_line_counts(spark):
    # Made-up payloads: arrays, objects whose keys are numbers, and address lines without a text.
    def data(inner):
        return json.dumps({"result": {"pageContext": {"propertyData": inner}}})

    bodies = [
        data({"_id": "a", "images": {"0": {"url": "x"}}, "room_details": {"1": {"name": "Hall"}}, "address": {"address5": {}}}),
        data({"_id": "b", "images": [{"url": "y"}, ["z"], {"url": None}, {"order": 4.0}], "room_details": [{}, {"name": "Attic"}]}),
        data({"_id": "c", "images": [], "address": {"address1": "1 Main St", "address10": ["n"], "address5": {"x": 1}}}),
        '{"a\\ud800": 1, "a\\ud801": 2}',
    ]
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    responses = spark.createDataFrame(
        [(i, "u", 200, ts, b) for i, b in enumerate(bodies)],
        "response_id bigint, url string, status int, fetched_at timestamp, body string",
    )
    read = P.read_responses(responses)
    images = P.payload_images(read).select("property_id", "image_index", "full_url", "image_order").collect()
    assert sorted(tuple(r) for r in images) == [("b", 0, "y", None), ("b", 3, None, "4")]
    assert [(r.property_id, r.room_index, r.room_name) for r in P.payload_rooms(read).collect()] == [("b", 1, "Attic")]
    lines = {r.response_id: r.address_line for r in P.payload_address_line(read).collect()}
    assert lines == {0: ", , ", 1: ", , ", 2: "1 Main St, , ", 3: ", , "}


def test_a_large_batch_is_read_in_slices():
    # Made-up bodies of 1 kB, one of them larger than a slice.
    bodies = [json.dumps({"a": "x" * 1000, "n": i}) for i in range(5000)]
    bodies[7] = json.dumps({"a": "x" * 2 * J.SLICE_BYTES, "n": 7})
    batch = (pa.array([200] * len(bodies)), pa.array(bodies))
    parts = list(J.body_reader(("reason", "texts")).func(iter([batch])))
    assert [row["texts"][1] for part in parts for row in part.to_pylist()] == [str(i) for i in range(5000)]
    assert sorted(part.nbytes > 1.1 * J.SLICE_BYTES for part in parts)[-2:] == [False, True]
