"""Removal of benchmark text from a corpus with suffix arrays.

The corpus is cut into shards (the record batches that Spark hands to a
task). Each shard gets a suffix array over its words, in which every window
of every benchmark item is binary-searched; windows that hit on one
diagonal join up to the longest verbatim match with its place in both
texts. A document lies whole in one shard, so nothing is shuffled.

Words that no benchmark item uses end a suffix, and runs shorter than the
shortest window are left out of the array: neither can be part of a match,
and what remains to be sorted is a small part of the corpus.

Benchmark texts travel to the tasks in blocks of at most ``BLOCK_CHARS``
characters; a larger benchmark takes several passes over the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.bytes_np import encoded_slices
from hearthlake.session import ship_package

WINDOW = 13
BLOCK_CHARS = 8_000_000

# A word is a run of ASCII letters, digits and characters beyond ASCII;
# everything else separates words. A-Z count as a-z.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

MATCHES = "n_words: bigint, matches: array<struct<item: string, item_start: int, start: int, length: int>>"


def words_of(blob: bytes) -> list[bytes]:
    return blob.translate(_TO_WORDS).split()


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Start positions in the lexicographic order of the suffixes.

    Ranks by the first 1, 2, 4, ... words are refined until all differ or
    every suffix has ended at a zero, which stands for a foreign word.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    step, order = 1, np.argsort(rank, kind="stable")
    while step < n:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        after[rank == 0] = 0
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        done = fresh[-1] == rank.max()
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if done:
            break
        step *= 2
    return order


class Benchmark:
    """The windows of a block of benchmark items as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        rows, self.of, self.at = [], [], []
        for k, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text.encode())]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                rows.append(words[i : i + size] + [0] * (window - size))
                self.of.append(k)
                self.at.append(i)
        self.windows = np.array(rows, np.int64).reshape(-1, window)
        self.lengths = (self.windows > 0).sum(axis=1)
        self.shortest = int(self.lengths.min()) if rows else 0

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of every occurrence of a window in the shard."""
        none = np.zeros(0, np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], (words > 0).astype(np.int8), [0]])))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= max(self.shortest, 1)
        if not self.shortest or not long.any():
            return none, none
        starts, ends = starts[long], ends[long]
        # The kept runs, each with a zero behind it.
        sizes = ends - starts + 1
        before = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) + np.repeat(starts - before, sizes)
        kept = np.append(words, 0)[place]
        kept[before + sizes - 1] = 0
        order = suffix_array(kept)
        order = order[kept[order] > 0]
        padded = np.concatenate([kept, np.zeros(self.windows.shape[1], np.int64)])
        low, high = self._bound(padded, order, False), self._bound(padded, order, True)
        found = high - low
        which = np.repeat(np.arange(len(found)), found)
        within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        return which, place[order[low[which] + within]]

    def _bound(self, text: np.ndarray, order: np.ndarray, upper: bool) -> np.ndarray:
        """Binary search of all windows at once; a shorter window is a prefix."""
        low = np.zeros(len(self.windows), np.int64)
        high = np.full(len(self.windows), len(order), np.int64)
        span = np.arange(self.windows.shape[1])
        inside = span < self.lengths[:, None]
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            differ = np.where(inside[open_], text[order[mid][:, None] + span] - self.windows[open_], 0)
            first = np.argmax(differ != 0, axis=1)
            sign = differ[np.arange(len(open_)), first]
            right = sign <= 0 if upper else sign < 0
            low[open_[right]] = mid[right] + 1
            high[open_[~right]] = mid[~right]
        return low

    def matches(self, texts: pd.Series) -> pd.DataFrame:
        counts, found = [], []
        for blobs in encoded_slices(texts):
            number = self.numbers.get
            words = [[number(w, 0) for w in words_of(blob)] for blob in blobs]
            sizes = np.array([len(w) for w in words])
            counts.extend(sizes.tolist())
            begin = np.cumsum(sizes + 1) - sizes - 1
            shard = np.zeros((sizes + 1).sum(), np.int64)
            for at, own in zip(begin.tolist(), words):
                shard[at : at + len(own)] = own
            which, place = self.search(shard)
            here: list[list[dict]] = [[] for _ in blobs]
            for doc, item, item_start, start, length in self._joined(which, place, begin):
                here[doc].append({"item": self.items[item], "item_start": item_start, "start": start, "length": length})
            found.extend(here)
        return pd.DataFrame({"n_words": pd.Series(counts, dtype="int64"), "matches": pd.Series(found, dtype=object)})

    def _joined(self, which, place, begin):
        """Longest matches: windows that follow each other in both texts."""
        if not len(which):
            return
        item, at = np.array(self.of)[which], np.array(self.at)[which]
        doc = np.searchsorted(begin, place, side="right") - 1
        start = place - begin[doc]
        order = np.lexsort((start, start - at, item, doc))
        doc, item, at, start, size = (x[order] for x in (doc, item, at, start, self.lengths[which]))
        same = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(start) == 1) & (np.diff(at) == 1)
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        last = np.append(first[1:], len(doc)) - 1
        length = start[last] + size[last] - start[first]
        yield from zip(*(x.tolist() for x in (doc[first], item[first], at[first], start[first], length)))


def _search_in(shared):
    def search(texts: pd.Series) -> pd.DataFrame:
        return shared.value.matches(texts)

    return F.pandas_udf(search, MATCHES)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches`` (item, places, length in words).

    Every run of ``window`` words of an item is looked for, or the whole item
    if it is shorter. A null text has no words; items without words or id
    match nothing; repeated items match each for itself. Columns named
    ``n_words`` or ``matches`` in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body")).where(
        "item is not null and body is not null"
    )
    size = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    passes: list[Column] = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(sorted((r.item, r.body) for r in rows), window))

        passes.append(_search_in(shared)(F.col(text_col)))
    found = docs.select("*", *[p.alias(f"__pass{i}") for i, p in enumerate(passes)])
    names = [f"__pass{i}" for i in range(blocks)]
    return found.withColumns({
        "n_words": F.col("__pass0.n_words"),
        "matches": F.concat(*[F.col(f"{n}.matches") for n in names]),
    }).drop(*names)


def hit_words(matches: Column) -> Column:
    """Number of distinct word places that the matches cover."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        ordered, start,
        lambda s, m: F.struct(
            F.greatest(s["upto"], m["b"]).alias("upto"),
            (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["upto"], m["a"]))).cast("bigint").alias("n"),
        ),
        lambda s: s["n"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, **names) -> DataFrame:
    """:func:`benchmark_matches` with ``n_hit`` and ``contaminated``: at least
    ``share`` of a document's words lie in text that a benchmark item has."""
    found = benchmark_matches(docs, benchmark, **names).withColumn("n_hit", hit_words(F.col("matches")))
    per = round(1 / share)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (per * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    flagged = contamination(docs.select(F.struct("*").alias("__row"), F.col(options.pop("text_col", "text")).alias("text")), benchmark, **options)
    return flagged.where(~F.col("contaminated")).select("__row.*")
