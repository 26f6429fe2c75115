"""Landing-line jobs against a brute-force reading of the same lines."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import defaultdict

import pyarrow as pa
import pytest
from table_helpers import duckdb_rows, sf_dir

from hearthlake.functions import json_values as J
from hearthlake.plans import landing as L
from hearthlake.sources.tables import read_table


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, str):
        return "string"
    return "container"


def _parse(line):
    """None for blank, False for bad, else the object."""
    s = line.strip()
    if not s:
        return None
    try:
        v = json.loads(s, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False
    return v if isinstance(v, dict) else False


def _lines(d):
    return duckdb_rows("select line_id, load_date, line from landing_lines", d)


def _coarse(k):
    return "number" if k in ("integer", "fraction") else k


def _type(kinds):
    nn = kinds - {"null"}
    coarse = {_coarse(k) for k in nn}
    if not nn:
        return "void"
    if len(coarse) > 1:
        return "string"
    if "fraction" in nn:
        return "double"
    if "integer" in nn:
        return "bigint"
    if "boolean" in nn:
        return "boolean"
    return "string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine(spark, scale):
    d = sf_dir(scale)
    want = sorted((i, day, len(line)) for i, day, line in _lines(d) if _parse(line) is False)
    got = sorted(tuple(r) for r in L.quarantine_bad_lines_table(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_infer_raw_schema(spark, scale):
    d = sf_dir(scale)
    acc = defaultdict(lambda: [set(), 0, 0, None, None])
    for _, day, line in _lines(d):
        obj = _parse(line)
        if not obj:
            continue
        for k, v in obj.items():
            a = acc[k]
            a[0].add(_kind(v))
            a[1] += 1
            a[2] += v is not None
            a[3] = day if a[3] is None else min(a[3], day)
            a[4] = day if a[4] is None else max(a[4], day)
    want = sorted((k, _type(a[0]), a[1], a[2], a[3], a[4]) for k, a in acc.items())
    got = sorted(tuple(r) for r in L.infer_raw_schema_table(spark, d).collect())
    assert got == want


def _per_day(d):
    acc = defaultdict(lambda: [0, 0, set()])
    for _, day, line in _lines(d):
        obj = _parse(line)
        if not obj:
            continue
        for k, v in obj.items():
            a = acc[(day, k)]
            a[0] += 1
            a[1] += v is not None
            if v is not None:
                a[2].add(_coarse(_kind(v)))
    return acc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_null_only_and_ambiguous(spark, scale):
    d = sf_dir(scale)
    acc = _per_day(d)
    want_null = sorted((day, k, a[0]) for (day, k), a in acc.items() if a[1] == 0)
    want_amb = sorted((day, k, sorted(a[2])) for (day, k), a in acc.items() if len(a[2]) >= 2)
    assert sorted(tuple(r) for r in L.null_only_columns_table(spark, d).collect()) == want_null
    got_amb = sorted((r[0], r[1], list(r[2])) for r in L.ambiguous_columns_table(spark, d).collect())
    assert got_amb == want_amb


def _expected_ingest(d):
    by_day = defaultdict(list)
    for _, day, line in _lines(d):
        by_day[day].append(_parse(line))
    stored, report = {}, {}
    for day in sorted(by_day):
        parsed = [p for p in by_day[day] if p is not None]
        if any(p is False for p in parsed):
            report[day] = ("rejected", len(parsed), 0, [], [])
            continue
        if not parsed:
            report[day] = ("empty", 0, 0, [], [])
            continue
        kinds = defaultdict(set)
        for obj in parsed:
            for k, v in obj.items():
                kinds[k].add(_kind(v))
        types = {k: _type(s) for k, s in kinds.items()}
        new = dict(stored)
        ok = True
        for k, t in types.items():
            if t == "void":
                continue
            old = new.get(k)
            if old is None or old == t:
                new[k] = t
            elif {old, t} == {"bigint", "double"}:
                new[k] = "double"
            else:
                ok = False
        if not ok:
            report[day] = ("conflict", len(parsed), 0, [], [])
            continue
        stored = new
        dropped = sorted(k for k, t in types.items() if t == "void")
        mixed = sorted(k for k, s in kinds.items() if len({_coarse(x) for x in s - {"null"}}) > 1)
        report[day] = ("loaded", len(parsed), len(parsed), dropped, mixed)
    return report, stored


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_raw_batches(spark, scale):
    d = sf_dir(scale)
    want, types = _expected_ingest(d)
    raw = tempfile.mkdtemp(prefix="raw-test-") + "/listings"
    lines = L.read_table(spark, d, L.LANDING_LINES)
    got = {r.load_date: (r.status, r.lines, r.rows_loaded, list(r.dropped_columns), list(r.string_columns))
           for r in L.ingest_raw_batches(spark, lines, raw).collect()}
    assert got == want
    table = spark.read.option("mergeSchema", "true").parquet(raw)
    loaded = {day: v[2] for day, v in want.items() if v[0] == "loaded"}
    counts = {r.load_date: r["count"] for r in table.groupBy("load_date").count().collect()}
    assert counts == loaded
    assert set(table.columns) - {"load_date"} == set(types)


def test_bad_line_cases(spark):
    # Made-up landing lines covering each way a line can be bad or fine.
    cases = [
        ('{"a": 1}', "ok"), ('  {"a": 1}\t', "ok"), ('{"a": 1, "a": 2}', "ok"), ('{"é": "\\u00e9"}', "ok"),
        ('{"a": 1}x', "bad"), ('{"a": 1,}', "bad"), ('[1]', "bad"), ('7', "bad"), ('{"a": NaN}', "bad"),
        ('{"a": ', "bad"), ('{"a": 1} {"b": 2}', "bad"), ("", "blank"), ("  \t", "blank"),
    ]
    rows = [(i, dt.date(2025, 1, 1), line) for i, (line, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "line_id bigint, load_date date, line string")
    bad = {r.line_id for r in L.quarantine_bad_lines(df).collect()}
    assert bad == {i for i, (_, k) in enumerate(cases) if k == "bad"}


def test_types_and_conflicts(spark):
    # Made-up days: long then double merges, string after long conflicts.
    rows = [
        (1, dt.date(2025, 1, 1), '{"p": 1, "q": "x", "n": null}'),
        (2, dt.date(2025, 1, 2), '{"p": 53.0, "q": 1}'),
        (3, dt.date(2025, 1, 3), '{"p": "€350,000"}'),
        (4, dt.date(2025, 1, 4), "   "),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, load_date date, line string")
    raw = tempfile.mkdtemp(prefix="raw-test-") + "/listings"
    rep = {r.load_date.day: (r.status, list(r.dropped_columns), list(r.string_columns))
           for r in L.ingest_raw_batches(spark, df, raw).collect()}
    assert rep[1] == ("loaded", ["n"], [])
    assert rep[2][0] == "conflict"  # q was text, now a number
    assert rep[3][0] == "conflict"
    assert rep[4][0] == "empty"


def test_landed_records_load_as_landing_lines(spark, tiny_dir):
    """Records landed from payloads read back as landing lines and load."""
    from hearthlake.plans import payloads as P
    from hearthlake.sources.lake import read_ndjson_days

    root = tempfile.mkdtemp(prefix="landed-")
    P.land_listing_payloads(spark, P.read_table(spark, tiny_dir, "api_responses"), root)
    lines = read_ndjson_days(spark, f"{root}/records", "fetch_date").withColumnRenamed("fetch_date", "load_date")
    report = L.ingest_raw_batches(spark, lines, f"{root}/raw").collect()
    assert report and all(r.status == "loaded" for r in report)
    assert sum(r.rows_loaded for r in report) == spark.read.text(f"{root}/records").count()


def test_drop_null_columns(spark):
    from hearthlake.operators.reshape import drop_null_columns

    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "a int, b string, c string")
    assert drop_null_columns(df).columns == ["a", "c"]


def test_widening_rewrites_stored_days(spark):
    # Made-up days: an integer column that a later run widens to double.
    raw = tempfile.mkdtemp(prefix="raw-test-") + "/listings"
    first = spark.createDataFrame([(1, dt.date(2025, 1, 1), '{"p": 1, "s": "a"}')], "line_id bigint, load_date date, line string")
    second = spark.createDataFrame([(2, dt.date(2025, 1, 2), '{"p": 2.5}')], "line_id bigint, load_date date, line string")
    assert [r.status for r in L.ingest_raw_batches(spark, first, raw).collect()] == ["loaded"]
    assert [r.status for r in L.ingest_raw_batches(spark, second, raw).collect()] == ["loaded"]
    table = spark.read.option("mergeSchema", "true").parquet(raw)
    assert dict(table.dtypes)["p"] == "double"
    assert sorted((r.load_date.day, r.p, r.s) for r in table.collect()) == [(1, 1.0, "a"), (2, 2.5, None)]


def test_new_keys_become_columns_across_runs(spark):
    # Made-up days: the second run brings a key the first never had.
    raw = tempfile.mkdtemp(prefix="raw-test-") + "/listings"
    schema = "line_id bigint, load_date date, line string"
    L.ingest_raw_batches(spark, spark.createDataFrame([(1, dt.date(2025, 1, 1), '{"a": 1}')], schema), raw)
    L.ingest_raw_batches(spark, spark.createDataFrame([(2, dt.date(2025, 1, 2), '{"a": 2, "b": true}')], schema), raw)
    table = spark.read.option("mergeSchema", "true").parquet(raw)
    assert sorted((r.load_date.day, r.a, r.b) for r in table.collect()) == [(1, 1, None), (2, 2, True)]


def _load(spark, raw, *lines):
    days = [(i, dt.date(2025, 1, day), line) for i, (day, line) in enumerate(lines)]
    report = L.ingest_raw_batches(spark, spark.createDataFrame(days, "line_id bigint, load_date date, line string"), raw)
    return {r.load_date.day: r.status for r in report.collect()}


def test_keys_that_differ_by_case_have_columns_of_their_own(spark):
    raw = tempfile.mkdtemp(prefix="raw-test-") + "/raw"
    assert _load(spark, raw, (1, '{"Url": "a", "url": 1, "load_date": "x"}')) == {1: "loaded"}
    assert _load(spark, raw, (2, '{"url": 2}')) == {2: "loaded"}
    got = L.read_evolving(spark, raw).orderBy("load_date").select("Url", "url_", "load_date_").collect()
    assert [tuple(r) for r in got] == [("a", 1, "x"), (None, 2, None)]


def test_a_day_loaded_again_is_not_held_to_its_own_old_types(spark):
    raw = tempfile.mkdtemp(prefix="raw-test-") + "/raw"
    assert _load(spark, raw, (1, '{"a": 1, "b": 1}'), (2, '{"b": 2}')) == {1: "loaded", 2: "loaded"}
    assert _load(spark, raw, (1, '{"a": "x", "b": 3}')) == {1: "loaded"}
    # Day 2 still holds b as a number, so day 1 keeps what it has.
    assert _load(spark, raw, (1, '{"a": 5, "b": "y"}')) == {1: "conflict"}
    assert _load(spark, raw, (3, '{"a": 5}')) == {3: "conflict"}
    got = L.read_evolving(spark, raw).orderBy("load_date").select("a", "b").collect()
    assert [tuple(r) for r in got] == [("x", 3), (None, 2)]


def test_bad_lines_keep_their_text(spark):
    raw = tempfile.mkdtemp(prefix="raw-test-") + "/raw"
    assert _load(spark, raw, (1, '{"a": 1}'), (1, '{"a": '), (2, "\u00a0{\"a\": 99999999999999999999}\u00a0")) == {1: "rejected", 2: "loaded"}
    assert [tuple(r) for r in spark.read.parquet(raw + "_bad_lines").select("line_id", "line").collect()] == [(1, '{"a": ')]
    assert [r.a for r in L.read_evolving(spark, raw).collect()] == [1e20]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_blocked_days_load_without_their_bad_lines(spark, scale):
    lines = read_table(spark, sf_dir(scale), "landing_lines")
    raw = tempfile.mkdtemp(prefix="recover-test-") + "/listings"
    report = {r.load_date: r for r in L.recover_rejected_days(spark, lines, raw).collect()}
    status = L.classify(lines).groupBy("load_date", "__p.status").count().collect()
    counts = {(r.load_date, r.status): r["count"] for r in status}
    assert {d: r.bad_lines for d, r in report.items()} == {d: n for (d, s), n in counts.items() if s == "bad"}
    stored = {r.load_date: r["count"] for r in spark.read.parquet(raw).groupBy("load_date").count().collect()}
    for day, row in report.items():
        good = counts.get((day, "ok"), 0)
        assert row.status == "empty" if not good else row.status in ("loaded", "conflict")
        assert stored.get(day, 0) == row.rows_loaded == (good if row.status == "loaded" else 0)
    assert report
    again = L.recover_rejected_days(spark, lines, raw).collect()
    assert {r.load_date: r for r in again} == report
    assert {r.load_date: r["count"] for r in spark.read.parquet(raw).groupBy("load_date").count().collect()} == stored


def test_blocked_days_follow_in_order_of_date(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 6)]
    # Made-up lines: a sound day, one to load, one that clashes with it, one that
    # clashes with the sound day, and one without a good line.
    texts = [
        ['{"p": 1}'], ['{"p": 2, "q": "x"}', '{"p": 2, "q": "x"}', "{torn", " "], ['{"q": 5}', "[]"], ['{"p": "dear"}', "nothing"], ["}", ""],
    ]
    rows = [(10 * n + i, day, line) for n, (day, lines) in enumerate(zip(days, texts)) for i, line in enumerate(lines)]
    raw = tempfile.mkdtemp(prefix="recover-test-") + "/listings"
    got = L.recover_rejected_days(spark, spark.createDataFrame(rows, "line_id bigint, load_date date, line string"), raw)
    assert sorted(tuple(r) for r in got.collect()) == [
        (days[1], "loaded", 1, 2), (days[2], "conflict", 1, 0), (days[3], "conflict", 1, 0), (days[4], "empty", 1, 0),
    ]
    bad = spark.read.parquet(f"{raw}_bad_lines").collect()
    assert {(r.line_id, r.line) for r in bad} == {(12, "{torn"), (21, "[]"), (31, "nothing"), (40, "}")}


def test_a_large_batch_of_lines_is_parsed_in_slices():
    # Made-up landing lines of 1 kB; every tenth is cut off.
    lines = [json.dumps({"a": "x" * 1000, "b": None})[: None if i % 10 else -1] for i in range(5000)]
    parts = list(J.classify_lines.func(iter([pa.array(lines)])))
    assert len(parts) >= 5000 * 1000 // J.SLICE_BYTES
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["status"] for row in rows] == ["ok" if i % 10 else "bad" for i in range(5000)]
    assert rows[1] == {"status": "ok", "keys": ["a", "b"], "kinds": ["string", "null"]}
