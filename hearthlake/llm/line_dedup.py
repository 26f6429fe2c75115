"""Removal of repeated runs of lines across documents by winnowing.

Every run of lines with at least ``MIN_WORDS`` words that occurs again later,
in another document or further down in the same one, is deleted there; its
first occurrence stays. Documents stand in the order of their ids.

Lines are hashed, and a window slides over them that always holds just enough
lines for ``MIN_WORDS`` words, once counted from its first and once from its
last line. The line with the least hash in a window is selected as its
fingerprint. A run that long holds a whole window wherever it occurs, so no
repeated run can escape.

Positions are joined by fingerprint: those whose fingerprint is selected nowhere
else, which is most of a corpus, go no further. From the others a match is
extended up and down to the windows around the fingerprint, which are compared
with their first occurrence; windows that hit side by side extend it to the whole
repeated run. Where a run follows directly on itself, the overlap counts as
repeated.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.session import materialize, ship_package

MIN_WORDS = 50

POSITIONS = "array<struct<fingerprint: bigint, windows: array<struct<window: bigint, first: int, last: int>>>>"


def _digest(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def selected_positions(text: str | None, min_words: int = MIN_WORDS) -> list[dict]:
    """The lines selected as fingerprints, each with the windows that it is the
    least of, as (digest, first line, last line).

    Lines are compared without blanks around them; blank lines are passed over.
    """
    lines = [(i, line.strip()) for i, line in enumerate((text or "").split("\n"))]
    lines = [(i, line) for i, line in lines if line]
    upto = np.concatenate([[0], np.cumsum([len(line.split()) for _, line in lines], dtype=np.int64)])
    if upto[-1] < min_words:
        return []
    codes = [_digest(line.encode("utf-8", "replace")) for _, line in lines]
    raw = np.array(codes, np.int64).tobytes()
    n = len(lines)
    ends = np.searchsorted(upto, upto[:-1] + min_words)
    starts = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1
    spans = {(a, b) for a, b in enumerate(ends.tolist()) if b <= n} | {(a, b + 1) for b, a in enumerate(starts.tolist()) if a >= 0}
    around: dict[int, list[dict]] = {}
    for a, b in sorted(spans):
        window = {"window": _digest(raw[8 * a : 8 * b]), "first": lines[a][0], "last": lines[b - 1][0]}
        around.setdefault(min(range(a, b), key=codes.__getitem__), []).append(window)
    return [{"fingerprint": codes[at], "windows": windows} for at, windows in around.items()]


def cut_lines(text: str, runs: list[dict]) -> tuple[str, int]:
    """The text without the lines in ``runs`` and how many lines went."""
    lines = text.split("\n")
    keep = np.ones(len(lines), bool)
    for run in runs:
        keep[run["first"] : run["last"] + 1] = False
    return "\n".join(line for line, k in zip(lines, keep) if k), int((~keep).sum())


def _cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    done = [(None, 0) if t is None else cut_lines(t, r) for t, r in zip(texts, runs)]
    return pd.DataFrame(done, columns=["text", "cut"])


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated runs cut from the text, and ``lines_cut``.

    Every row stays, with an empty text if all of it was repeated. Null texts
    stay null. Rows that share an id are ordered by a hash of their text; rows
    equal in both count as one document and are cut alike. A null id comes
    first. A column named ``lines_cut`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(POSITIONS)
    def positions_of(texts: pd.Series) -> pd.Series:
        return pd.Series([selected_positions(t, min_words) for t in texts], dtype=object)

    keyed = docs.drop("lines_cut").withColumns({"__id": F.col(id_col), "__copy": F.xxhash64(text_col)})
    positions = materialize(keyed.select("__id", "__copy", F.inline(positions_of(text_col))))
    shared = positions.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    windows = materialize(
        positions.join(shared.hint("merge"), "fingerprint", "left_semi").select("__id", "__copy", "fingerprint", F.inline("windows"))
    )
    place = F.struct("__id", "__copy", "first")
    firsts = materialize(
        windows.groupBy("fingerprint", "window").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
        .where("origin < latest").select("fingerprint", "window", "origin")
    )
    later = windows.join(firsts, ["fingerprint", "window"]).where(place > F.col("origin"))
    runs = materialize(later.groupBy("__id", "__copy").agg(F.collect_set(F.struct("first", "last")).alias("__runs")))
    runs = runs.select(F.col("__id").alias("__of"), F.col("__copy").alias("__of_copy"), "__runs")
    # The runs grow with the corpus, so they are never broadcast to its texts.
    joined = keyed.join(runs.hint("merge"), F.col("__id").eqNullSafe(F.col("__of")) & (F.col("__copy") == F.col("__of_copy")), "left")
    hit = F.col("__runs").isNotNull()
    joined = joined.withColumn("__cut", F.pandas_udf(_cut, "text: string, cut: int")(F.when(hit, F.col(text_col)), F.col("__runs")))
    return joined.withColumns({
        text_col: F.when(hit, F.col("__cut.text")).otherwise(F.col(text_col)),
        "lines_cut": F.col("__cut.cut"),
    }).select(*[c for c in docs.columns if c != "lines_cut"], "lines_cut")
