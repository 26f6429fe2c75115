"""Repair of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn, or nothing. Turns may be kept, given another role,
deleted or inserted; blank and repeated turns must go. The prices span a
lattice: a node is a number of turns read and the role written last.

Two Dijkstra searches cross it, one from the start and one from the end. They
stop when no path as cheap as the best one can be left, so that all its equals
are known, and of these the one whose letters come first is taken. Only one
character a turn goes to Python; the texts stay where they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Role written last: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Turns that one search crosses; longer conversations are searched in pieces.
PIECE = 64
# What a turn is to the search: its role's initial (o: any other), in capitals
# if it is cut off, or this if it must go.
DOOMED = "x"

Node = tuple[int, int]
Path = tuple[int, str]

PLAN = (
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "turns array<struct<place: int, role: string>>"
)


def _next(last: int) -> int:
    """The role that an inserted turn, or one with a new role, takes."""
    return ASSISTANT if last == USER else USER


def _kept(turn: str, last: int) -> int | None:
    """The role written last after a turn is kept; None if it may not stand there."""
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
    fits = {SYSTEM: last == START, USER: last != USER, ASSISTANT: last == USER}
    return role if role is not None and fits[role] else None


def _edits(shape: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """(letter, price, next node) of every edit at a node."""
    place, last = node
    yield INSERT, PRICE[INSERT], (place, _next(last))
    if place == len(shape):
        return
    turn = shape[place]
    yield DELETE, PRICE[DELETE], (place + 1, last)
    if turn == DOOMED:
        return
    cut_off = int(turn.isupper())
    yield REROLE, PRICE[REROLE] + cut_off, (place + 1, _next(last))
    kept = _kept(turn, last)
    if kept is not None:
        yield KEEP, PRICE[KEEP] + cut_off, (place + 1, kept)


def _edits_into(shape: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """(letter, price, previous node) of every edit that leads to a node."""
    for place in {node[0], max(node[0] - 1, 0)}:
        for last in range(4):
            for letter, price, after in _edits(shape, (place, last)):
                if after == node:
                    yield letter, price, (place, last)


@lru_cache(maxsize=50_000)
def cheapest(shape: str, start: int, goal: int) -> Path | None:
    """(cost, letters) of the cheapest edits of ``shape`` that lead from one role
    written last to another; of equals the least in text order, None if there
    is no way."""
    ends = (0, start), (len(shape), goal)
    known: tuple[dict[Node, Path], dict[Node, Path]] = ({}, {})
    # Of equal costs the node nearer to the search's own end comes first: only
    # keeping is free and it always moves on, so a node's letters are final then.
    heaps: list[list] = [[(0, 0, "", ends[0])], [(0, 0, "", ends[1])]]
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = min((0, 1), key=lambda s: (heaps[s][0][0], len(known[s])))
        cost, _, letters, node = heapq.heappop(heaps[side])
        if node in known[side]:
            continue
        known[side][node] = cost, letters
        if node in known[1 - side]:
            best = min(best, cost + known[1 - side][node][0])
        for letter, price, other in (_edits_into if side else _edits)(shape, node):
            if other in known[1 - side]:
                best = min(best, cost + price + known[1 - side][other][0])
            if other not in known[side]:
                moved = abs(other[0] - ends[side][0])
                heapq.heappush(heaps[side], (cost + price, moved, letter + letters if side else letters + letter, other))
    ahead, back = known
    whole = [(cost + back[node][0], letters + back[node][1]) for node, (cost, letters) in ahead.items() if node in back]
    for node, (cost, letters) in ahead.items():
        for letter, price, other in _edits(shape, node):
            if other in back and cost + price + back[other][0] == best:
                whole.append((int(best), letters + letter + back[other][1]))
    return min(whole, default=None)


def cheapest_audit(shape: str) -> Path:
    """(cost, letters) of the cheapest edits of a whole conversation."""
    reached: dict[int, Path] = {START: (0, "")}
    for at in range(0, len(shape), PIECE):
        piece = shape[at : at + PIECE]
        ways = [(end, cost, letters, cheapest(piece, last, end)) for last, (cost, letters) in reached.items() for end in range(4)]
        reached = {}
        for end, cost, letters, way in ways:
            if way is not None:
                path = cost + way[0], letters + way[1]
                reached[end] = min(reached.get(end, path), path)
    # Turns may still be inserted after the last one.
    ends = [(cost + way[0], letters + way[1]) for last, (cost, letters) in reached.items() for end in (START, ASSISTANT) if (way := cheapest("", last, end))]
    return min(ends)


def repaired_turns(shape: str, audit: str) -> list[dict]:
    """Turns after the edits: the place of each among the old ones (None:
    inserted) and its new role (None: its own)."""
    turns, place, last = [], 0, START
    for letter in audit:
        if letter == KEEP:
            last = _kept(shape[place], last)
            turns.append({"place": place, "role": None})
        elif letter != DELETE:
            last = _next(last)
            turns.append({"place": None if letter == INSERT else place, "role": NAMES[last]})
        place += letter != INSERT
    return turns


def _plan(codes: pd.Series, digests: pd.Series) -> pd.DataFrame:
    """Faults and edits of conversations given by two characters a turn (role,
    fault) and a digest of each turn's role and text."""
    rows = []
    for code, digest in zip(codes, digests):
        roles, faults = code[::2], list(code[1::2])
        seen: set[int] = set()
        for place, own in enumerate(digest):
            if own in seen and faults[place] != "b":
                faults[place] = "d"
            seen.add(own)
        shape = "".join(DOOMED if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, faults))
        cost, audit = cheapest_audit(shape)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        rows.append((faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, repaired_turns(shape, audit)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id, the faults found, and the repaired turns.

    Turns are read by number, nulls first, then by role and text. The first
    fault of a turn counts: ``blank`` (no word), ``duplicate`` (an earlier turn
    has its role and text), ``truncated`` (no ``.``, ``!`` or ``?`` at the end).
    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring turns
    whose roles may not follow each other. ``cost`` and ``audit`` tell the
    edits, a letter each: Keep, Rerole, Delete, Insert. ``turns`` holds (role,
    text) of the repaired conversation.

    A null role or text is an empty one. A row without both stands for no turn,
    and a conversation with only such rows has no faults and no turns. A null
    conversation id is one conversation. Since a repaired conversation is one
    value, so are the turns of one conversation.
    """
    ship_package(turns.sparkSession)
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    present = F.col(role_col).isNotNull() | F.col(text_col).isNotNull()
    whole = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(F.when(present, turn))).alias("old"))

    initial = lambda t: F.when(F.left(t["role"], F.lit(1)).isin("s", "u", "a"), F.left(t["role"], F.lit(1))).otherwise("o")
    fault = lambda t: (
        F.when(~t["text"].rlike(r"[^\x20\x09-\x0D]"), "b").when(~t["text"].rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("k")
    )
    codes = F.array_join(F.transform("old", lambda t: F.concat(initial(t), fault(t))), "")
    digests = F.transform("old", lambda t: F.xxhash64(t["role"], t["text"]))
    planned = whole.withColumn("plan", F.pandas_udf(_plan, PLAN)(codes, digests))

    numbers = F.array_distinct(F.filter(F.transform("old", lambda t: t["turn"]), lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("bigint")
    new = F.transform("plan.turns", lambda t: F.struct(
        F.coalesce(t["role"], F.get("old", t["place"])["role"]).alias("role"),
        F.coalesce(F.get("old", t["place"])["text"], F.lit("")).alias("text"),
    ))
    found = [F.col(f"plan.{c}") for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    return planned.select(F.col("conv").alias(conv_col), gaps.alias("gaps"), *found, new.alias("turns"))
