"""Passage dedup, hard negatives and conversation repair against brute force.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from hearthlake.llm import conversation_repair as repair
from hearthlake.llm import hard_negatives, passage_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(docs: list[tuple], window: int) -> dict:
    """Words left of every (id, text), judged window by window."""
    seen, left = set(), {}
    for key, text in sorted(docs, key=lambda d: d[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            piece = tuple(words[at : at + window])
            if piece in seen:
                gone[at : at + window] = [True] * window
            seen.add(piece)
        left[key] = [w for w, g in zip(words, gone) if not g]
    return left


@pytest.mark.parametrize("window", [8, 20])
def test_repeated_passages_equal_brute_force(spark, window):
    draw = random.Random(window)
    text = lambda n, size=50: [f"W{draw.randrange(size)}" for _ in range(n)]
    shared = [text(n) for n in (19, 20, 21, 60, 200)]
    docs = []
    for key in range(60):
        words = text(draw.randrange(40))
        for _ in range(draw.randrange(4)):
            piece = list(draw.choice(shared))
            if draw.random() < 0.5:
                piece[draw.randrange(len(piece))] = "edited"
            start = draw.randrange(10)
            words += piece[start:] + text(draw.randrange(8))
        docs.append((key, draw.choice([" ", "\n", " \t"]).join(words)))
    docs += [(100, "same " * 70), (101, None), (102, ""), (103, " \n "), (104, "x" * 300_000), (105, " ".join(["no blank"] * 30))]
    got = passage_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id int, text string").repartition(5), window=window).collect()
    want = kept_words(docs, window)
    assert {r.doc_id: WORD.findall(r.text or "") for r in got} == want
    assert {r.doc_id: r.words_cut for r in got} == {k: len(WORD.findall(t or "")) - len(want[k]) for k, t in docs}
    assert {r.doc_id: r.text for r in got if not r.words_cut} == {k: t for k, t in docs if len(WORD.findall(t or "")) == len(want[k])}


def test_repeated_rows_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, 5, "a", 7), (1, text, 5, "b", 8), (None, text, 6, "c", 9), (1, "other", 5, "d", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, words_cut int, copy string, gram int")
    got = {r.copy: (r.text, r.words_cut, r.gram) for r in passage_dedup.remove_repeats(docs).collect()}
    assert got == {"a": ("", 30, 7), "b": ("", 30, 8), "c": (text, 0, 9), "d": ("other", 0, 1)}
    assert passage_dedup.remove_repeats(docs.limit(0)).collect() == []


def negatives_by_force(rows: list[tuple], k: int, m: int) -> set:
    points = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = set()
    for a, (label, vector) in points.items():
        if a % 10:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in points.items()}
        best = sorted((i for i in points if i != a and points[i][0] == label), key=lambda i: (-score[i], i))
        for p in best[:k]:
            hard = [i for i in points if points[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            for rank, n in enumerate(sorted(hard, key=lambda i: (-score[i], i))[:m], 1):
                out.add((a, p, rank, n, score[p], score[n]))
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    draw = random.Random(3)
    rows = [(i, draw.randrange(4), [draw.gauss(0.1, 0.3) for _ in range(20)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[5][2]) for i in range(25)] + [(330, 0, [0.0] * 20), (340, 9, [1.0] * 20)]
    nan, inf = float("nan"), float("inf")
    odd = [(400, None, [0.1] * 20), (410, 1, None), (420, 1, [nan] * 20), (430, 1, [inf] + [0.0] * 19), (440, 1, [None] * 20), (None, 1, [0.1] * 20), rows[7]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, label int, embedding array<double>, score string")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    want = negatives_by_force(rows, 3, 4)
    assert len(want) > 200
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).collect() == []


def cheapest_by_force(shape: str) -> tuple[int, str]:
    """Bellman-Ford over whole audits."""
    best = {(0, repair.START): (0, "")}
    while True:
        new = dict(best)
        for node, (cost, letters) in best.items():
            for letter, price, other in repair._edits(shape, node):
                path = cost + price, letters + letter
                new[other] = min(new.get(other, path), path)
        if new == best:
            return min(best[len(shape), end] for end in (repair.START, repair.ASSISTANT) if (len(shape), end) in best)
        best = new


def test_cheapest_edits_equal_brute_force(monkeypatch):
    draw = random.Random(1)
    shapes = ["".join(s) for n in range(4) for s in itertools.product("suaoxUA", repeat=n)]
    shapes += ["".join(draw.choices("suaoxSUAO", k=draw.randrange(4, 14))) for _ in range(300)]
    want = {s: cheapest_by_force(s) for s in shapes}
    assert {s: repair.cheapest_audit(s) for s in shapes} == want
    monkeypatch.setattr(repair, "PIECE", 3)
    assert {s: repair.cheapest_audit(s) for s in shapes} == want


def test_long_conversations_are_repaired_in_pieces():
    assert repair.cheapest_audit("ua" * 5000) == (0, "K" * 10_000)


def test_conversations_with_every_fault(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 5, "user", "Bye?"), (1, 6, "assistant", "So long"),
        (2, None, "assistant", "Well."), (2, 3, "user", "\t"), (3, None, None, None), (4, 1, "system", "Be brief."), (4, 2, "user", "Why?"),
        (None, 1, "tool", None), (None, 2, None, "Text."),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id int, turn int, role string, text string, cost int")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns])
           for r in repair.repair_conversations(turns).collect()}
    assert got == {
        1: (3, 0, 1, 1, 1, 4, "KKDKK", [("user", "Hello."), ("assistant", "Hi!"), ("user", "Bye?"), ("assistant", "So long")]),
        2: (0, 1, 0, 0, 0, 5, "IKD", [("user", ""), ("assistant", "Well.")]),
        3: (0, 0, 0, 0, 0, 0, "", []),
        4: (0, 0, 0, 0, 0, 2, "KKI", [("system", "Be brief."), ("user", "Why?"), ("assistant", "")]),
        None: (0, 1, 0, 0, 1, 6, "DD", []),
    }
    assert repair.repair_conversations(turns.limit(0)).collect() == []
