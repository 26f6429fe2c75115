"""Clusters, near-duplicates and the price model against brute force."""

from __future__ import annotations

import hashlib
import re
import statistics
from collections import defaultdict

import pytest
from table_helpers import duckdb_rows, sf_dir

from hearthlake.plans import analytics as A


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, scale):
    d = sf_dir(scale)
    etags = [r[0] for r in duckdb_rows("describe listing_snapshots", d) if re.fullmatch(r"prop_images_\d+_etag", r[0])]
    rows = duckdb_rows(f"select prop_key, prop_crm_id, {', '.join(etags)} from listing_snapshots where prop_key is not null", d)
    parent = {}
    owner = {}
    for r in rows:
        parent.setdefault(r[0], r[0])
    for r in rows:
        values = [("crm", r[1])] + [("etag", v) for v in r[2:]]
        for v in values:
            if v[1] is None:
                continue
            if v in owner:
                a, b = _find(parent, owner[v]), _find(parent, r[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[v] = r[0]
    comps = defaultdict(list)
    for n in parent:
        comps[_find(parent, n)].append(n)
    want = sorted((n, min(m), len(m)) for m in comps.values() for n in m)
    got = sorted(tuple(r) for r in A.listing_identity_clusters_table(spark, d).collect())
    assert got == want


def _shingles(text):
    words = text.lower().split()
    if len(words) < 5:
        return {" ".join(words)}
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_similar_descriptions_recall_and_precision(spark, scale):
    d = sf_dir(scale)
    rows = duckdb_rows(
        """select prop_key, prop_description from listing_snapshots where prop_key is not null
           qualify row_number() over (partition by prop_key order by ingested_at desc,
                                      prop_description desc nulls last) = 1""",
        d,
    )
    docs = [(k, _shingles(t)) for k, t in rows if t is not None]
    want = {}
    for i, (a, sa) in enumerate(docs):
        for b, sb in docs[i + 1:]:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                want[(min(a, b), max(a, b))] = j
    got = {(r.id_a, r.id_b): r.jaccard for r in A.similar_descriptions_table(spark, d).collect()}
    assert all(v >= 0.8 for v in got.values())
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)
    assert len(set(got) & set(want)) >= 0.95 * len(want)
    assert want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_model_beats_postcode_median(spark, scale):
    d = sf_dir(scale)
    preds = {r.property_id: r.predicted_price for r in A.asking_price_model_table(spark, d).collect()}
    rows = A.model_rows(A.listing_snapshots(spark, d)).collect()
    train = [r for r in rows if not r.is_test]
    test = [r for r in rows if r.is_test]
    assert {r.property_id for r in test} == set(preds)
    assert all(hashlib.md5(r.property_id.encode()).hexdigest()[-1] in "01" for r in test)
    by_pc = defaultdict(list)
    for r in train:
        by_pc[r.postcode].append(r.price)
    overall = statistics.median(r.price for r in train)
    base = [abs(statistics.median(by_pc[r.postcode]) if by_pc[r.postcode] else overall) for r in test]
    base_err = statistics.median(abs(b - r.price) / r.price for b, r in zip(base, test))
    model_err = statistics.median(abs(preds[r.property_id] - r.price) / r.price for r in test)
    assert model_err <= 0.9 * base_err, (model_err, base_err)


def test_components_of_long_chains(spark):
    import random

    from hearthlake.operators.graph import connected_components

    # One chain in random order, one with its least node at the far end.
    order = random.Random(3).sample(range(300), 300)
    edges = list(zip(order, order[1:])) + [(i, i + 1) for i in range(1001, 1300)] + [(1300, 1000)]
    nodes = spark.createDataFrame([(n,) for n in [*range(300), *range(1000, 1301), 5000]], "node int")
    got = connected_components(nodes, spark.createDataFrame(edges, "src int, dst int"))
    want = {n: 0 for n in range(300)} | {n: 1000 for n in range(1000, 1301)} | {5000: 5000}
    assert {r.node: r.component for r in got.collect()} == want
