"""Removal of repeated passages with a compacted De Bruijn graph.

Every window of ``WINDOW`` words is an edge of the graph. Edges that follow
each other in a text and share the least of their five-word grams form a path,
so equal passages are cut into equal paths wherever they lie. Joins over the
paths then sort them out:

* a gram that occurs once belongs to no repeated edge, and its path is done;
* equal paths collapse into their first source, and all later ones are repeats;
* different paths with one gram are branches: only the first source of each
  goes back to its text and is compared edge by edge.

What is repeated is kept as spans of words with their document, which are cut
from the texts at the end. Most text takes one small row for about eight words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.bytes_np import encoded_slices, range_digests, word_hashes
from hearthlake.session import materialize, ship_package

# Words of an edge, and of the grams that hold a path together.
WINDOW, GRAM = 20, 5
# Keys that are joined by broadcast at most.
MOST_HEAVY = 1_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPAN = "array<struct<first: int, upto: int>>"


def paths(blobs: list[bytes], window: int = WINDOW) -> pd.DataFrame:
    """(text, at, edges, gram, path) of every path of the texts: the number of
    the text, the word it starts at, how many windows it has, and the digests
    of its gram and of all its words."""
    words, sizes = word_hashes(blobs, lower=False)
    n = len(words) - window + 1
    if n <= 0:
        return pd.DataFrame({"text": [], "at": [], "edges": [], "gram": [], "path": []}, dtype=np.int64)
    at = np.arange(len(words) - GRAM + 1)
    grams = range_digests(words, at, at + GRAM)
    least = np.arange(n) + sliding_window_view(grams, window - GRAM + 1).argmin(axis=1)
    text = np.repeat(np.arange(len(blobs)), sizes)[:n]
    ends = np.cumsum(sizes)
    start = np.flatnonzero(np.arange(n) + window <= ends[text])
    new = np.flatnonzero((np.diff(text[start], prepend=-1) != 0) | (np.diff(least[start], prepend=-1) != 0))
    first, edges = start[new], np.diff(np.append(new, len(start)))
    return pd.DataFrame({
        "text": text[first], "at": first - (ends - sizes)[text[first]], "edges": edges,
        "gram": grams[least[first]].view(np.int64), "path": range_digests(words, first, first + edges + window - 1).view(np.int64),
    })


def edges_of(text: str, branches: list[dict], window: int = WINDOW) -> list[tuple[int, int, int]]:
    """(gram, digest, first word) of every window in the paths ``branches`` of a text."""
    words = word_hashes([text.encode("utf-8", "replace")], lower=False)[0]
    at = np.concatenate([np.arange(b["at"], b["at"] + b["edges"]) for b in branches])
    gram = np.concatenate([np.full(b["edges"], b["gram"], np.int64) for b in branches])
    return list(zip(gram.tolist(), range_digests(words, at, at + window).view(np.int64).tolist(), at.tolist()))


def cut_words(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text without the words in ``spans`` and the blanks after them, and
    how many words went."""
    blob = text.encode("utf-8", "replace")
    starts = np.array([m.start() for m in _WORD.finditer(blob)] + [len(blob)])
    edge = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edge, [s["first"] for s in spans], 1)
    np.add.at(edge, [s["upto"] for s in spans], -1)
    gone = np.cumsum(edge)[: len(starts)] > 0
    gone[-1] = False
    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0))
    bounds = [0, *starts[turns].tolist(), len(blob)]
    return b"".join(blob[a:b] for a, b in zip(bounds[::2], bounds[1::2])).decode("utf-8", "replace"), int(gone.sum())


def _all_paths(keyed: DataFrame, window: int) -> DataFrame:
    """Rows (id, copy, at, edges, gram, path) for all texts."""
    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            done = 0
            for blobs in encoded_slices(part["text"]):
                found = paths(blobs, window)
                own = part.iloc[done + found.pop("text").to_numpy(np.int64)]
                done += len(blobs)
                yield found.assign(id=own["id"].to_numpy(), copy=own["copy"].to_numpy())

    kind = keyed.schema["id"].dataType.simpleString()
    return keyed.mapInPandas(read, f"id {kind}, copy bigint, at int, edges int, gram bigint, path bigint")


def _same_document(left: str, right: str) -> F.Column:
    return F.col(f"{left}.id").eqNullSafe(F.col(f"{right}.id")) & (F.col(f"{left}.copy") == F.col(f"{right}.copy"))


def _join_counted(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``table``, which has a row per key and in ``n`` how
    many of ``rows`` have that key.

    At most ``MOST_HEAVY`` keys can hold more than their share of the rows each.
    Those are broadcast, so that their rows stay where they are; all others
    are light enough to be shuffled by key.
    """
    heavy = F.col("n") > F.lit(rows.count() / MOST_HEAVY)
    few, many = table.where(heavy).drop("n"), table.where(~heavy).drop("n")
    others = rows.join(F.broadcast(few.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(few), keys).unionByName(others.join(many.hint("merge"), keys))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the words of repeated windows, and ``words_cut``.

    A window of ``window`` words (at least five) is repeated if the same words
    also start earlier: in a document with a smaller id, or further up in the
    same one. All windows are judged on the texts as given. Every row stays;
    null texts stay null, texts without repeats stay as they are. Rows that
    share an id are told apart, and put in order, by a hash of their text; rows
    equal in both count as one document and are cut alike. A null id comes
    first. A column named ``words_cut`` is replaced.
    """
    ship_package(docs.sparkSession)
    repeated_ids = docs.groupBy(id_col).count().where("count > 1").limit(1).count() > 0
    copy = F.xxhash64(text_col) if repeated_ids else F.lit(0).cast("bigint")
    keyed = docs.select(F.col(id_col).alias("id"), copy.alias("copy"), F.col(text_col).alias("text"))
    place = F.struct("id", "copy", "at")

    # The tables of paths grow with the corpus, so none is ever broadcast.
    found = materialize(_all_paths(keyed, window))
    grams = materialize(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    shared = materialize(_join_counted(found, grams, ["gram"]))
    firsts = materialize(shared.groupBy("gram", "path").agg(F.min(place).alias("origin"), F.first("edges").alias("edges"), F.count(F.lit(1)).alias("n")))
    span = lambda size: F.struct(F.col("at").alias("first"), (F.col("at") + size).cast("int").alias("upto")).alias("span")
    later = _join_counted(shared, firsts.where("n > 1").drop("edges"), ["gram", "path"]).where(place > F.col("origin"))
    whole = later.select("id", "copy", span(F.col("edges") + (window - 1)))

    @F.pandas_udf("array<struct<gram: bigint, edge: bigint, at: int>>")
    def edges(texts: pd.Series, branches: pd.Series) -> pd.Series:
        names = ("gram", "edge", "at")
        return pd.Series([[dict(zip(names, e)) for e in edges_of(t, b, window)] for t, b in zip(texts, branches)], dtype=object)

    split = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("paths")).where("paths > 1")
    branches = firsts.join(split.hint("merge"), "gram", "left_semi").select("origin.*", "edges", "gram").groupBy("id", "copy").agg(F.collect_list(F.struct("at", "edges", "gram")).alias("branches"))
    open_texts = keyed.alias("d").join(branches.alias("b").hint("merge"), _same_document("d", "b")).select("d.*", "b.branches")
    single = materialize(open_texts.select("id", "copy", F.inline(edges("text", "branches"))))
    origins = materialize(single.groupBy("gram", "edge").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    parts = _join_counted(single, origins, ["gram", "edge"]).where(place > F.col("origin")).select("id", "copy", span(window))

    spans = whole.unionByName(parts).groupBy("id", "copy").agg(F.collect_set("span").alias("spans"))

    @F.pandas_udf("text: string, cut: int")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if t is None else cut_words(t, r) for t, r in zip(texts, runs)]
        return pd.DataFrame(done, columns=["text", "cut"])

    kept = docs.drop("words_cut")
    rows = kept.select(F.struct(*kept.columns).alias("row"), F.col(id_col).alias("id"), copy.alias("copy"))
    joined = rows.alias("d").join(spans.alias("s").hint("merge"), _same_document("d", "s"), "left").select("d.row", "s.spans")
    hit = F.col("spans").isNotNull()
    joined = joined.withColumn("cut", cut(F.when(hit, F.col("row")[text_col]), "spans"))
    new = F.when(hit, F.col("cut.text")).otherwise(F.col("row")[text_col])
    return joined.select(*[new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept.columns], F.coalesce("cut.cut", F.lit(0)).alias("words_cut"))
