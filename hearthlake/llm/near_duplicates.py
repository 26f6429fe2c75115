"""Near-duplicate documents: a similarity join on word shingles.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles reaches the threshold. The join goes through these steps:

1. Documents with equal shingle sets collapse to one text.
2. Each text gets MinHash values in bands; texts that agree in a whole band
   become candidates.
3. Bayesian pruning compares the MinHash values of a candidate pair a few at
   a time and drops it as soon as the posterior probability of reaching the
   threshold falls below a tolerance.
4. The exact similarity of the remaining pairs decides.
5. Linked texts form classes (connected components).

A band shared by many texts, such as the edited copies of one original, would
give pairs by the square of its size. Texts joined by such bands form a crowd,
in which every two texts of similar size are compared exactly: blocks of the
crowd meet in one task each, which counts the shared shingles of all pairs by a
matrix product. It returns links per text and a spanning forest, not the pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.bytes_np import encoded_slices, mix, word_hashes
from hearthlake.operators.graph import connected_components, star_edges
from hearthlake.session import materialize, ship_package

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 40, 8
HASHES = BANDS * ROWS
# Buckets up to this size give their pairs as rows; larger ones make crowds.
SMALL_BUCKET = 16
# Most texts, and about the most shingles, in a block of a crowd.
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 2_000_000
# Shingles in one step of the matrix product.
COLUMNS = 2048
# Pruning: MinHash values compared at a time, and the least posterior
# probability of reaching the threshold with which a pair goes on.
STEP, TOLERANCE = 32, 1e-4

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, HASHES, np.uint32)


def shingle_sets(texts: pd.Series, words: int = WORDS) -> list[np.ndarray]:
    """Per text its sorted distinct shingles, as 64-bit hashes.

    Words are split at blanks and A-Z lower-cased. A text of fewer words is
    one shingle; a text without words has none.
    """
    out = []
    for blobs in encoded_slices(texts):
        hashes, counts = word_hashes(blobs)
        ends = np.cumsum(counts)
        for start, end in zip((ends - counts).tolist(), ends.tolist()):
            own = hashes[start:end]
            size = min(words, len(own))
            if not size:
                out.append(own)
                continue
            run = own[: len(own) - size + 1].copy()
            for k in range(1, size):
                run = run * np.uint64(0x9E3779B97F4A7C15) + own[k : len(own) - size + 1 + k]
            out.append(np.unique(mix(run)))
    return out


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (short[i : i + 2048, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


PRINT = "shingles: int, set_hash: bigint, bands: array<bigint>, minhashes: binary"


def _prints(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for shingles in shingle_sets(texts):
        if not len(shingles):
            rows.append((0, 0, [], b""))
            continue
        least = minhashes(shingles)
        powers = _FACTORS[:ROWS].astype(np.uint64) << np.uint64(20) | np.uint64(1)
        bands = mix((least.reshape(BANDS, ROWS).astype(np.uint64) * powers).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
        whole = mix(shingles).sum() ^ np.uint64(len(shingles))
        rows.append((len(shingles), int(whole.astype(np.int64)), bands.astype(np.int64), least.astype(np.uint8).tobytes()))
    return pd.DataFrame(rows, columns=["shingles", "set_hash", "bands", "minhashes"])


@lru_cache
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """After 32, 64, ... comparisons, the fewest equal values that keep a pair.

    With a uniform prior the similarity has a beta posterior; its tail above
    the threshold is integrated numerically.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        equal = np.arange(n + 1)[:, None]
        logs = equal * np.log(grid) + (n - equal) * np.log1p(-grid)
        density = np.exp(logs - logs.max(axis=1, keepdims=True))
        tail = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        out.append(int(np.argmax(tail >= tolerance)))
    return tuple(out)


def _buckets_to_pairs(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that share a band: candidate pairs (a, b), a < b, and the crowds
    (text_id, crowd) of those in large buckets. No pair lies within a crowd."""
    rows = texts.select("text_id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size"))
    shared = materialize(rows.join(materialize(sizes.where("size > 1")), "bucket"))
    large = shared.where(F.col("size") > SMALL_BUCKET)
    crowds = materialize(connected_components(large.select("text_id").distinct(), star_edges(large, "text_id", "bucket"), "text_id")
                         .withColumnRenamed("component", "crowd"))
    small = shared.where(F.col("size") <= SMALL_BUCKET).join(crowds, "text_id", "left")
    pairs = small.alias("x").join(small.alias("y"), "bucket").where("x.text_id < y.text_id and not (x.crowd <=> y.crowd and x.crowd is not null)")
    return pairs.select(F.col("x.text_id").alias("a"), F.col("y.text_id").alias("b")).distinct(), crowds


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    one, other = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(one, other)
    out = np.zeros((len(left), len(right)), np.float64)
    if not len(common):
        return out

    def places(values: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        column = np.searchsorted(common, values)
        column[column == len(common)] = 0
        hit = np.flatnonzero(common[column] == values)
        hit = hit[np.argsort(column[hit], kind="stable")]
        return column[hit], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit]

    sides = [(len(sets), *places(values, sets)) for values, sets in ((one, left), (other, right))]
    for start in range(0, len(common), COLUMNS):
        dense = []
        for n, column, row in sides:
            part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            matrix = np.zeros((n, min(COLUMNS, len(common) - start)), np.float32)
            matrix[row[part], column[part] - start] = 1
            dense.append(matrix)
        out += dense[0] @ dense[1].T
    return out


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the first node of its component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start]) if root[start] < 0 else np.zeros(0, int)
        while len(reached):
            root[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def _links_in_crowds(crowds: DataFrame, texts: DataFrame, contents: DataFrame, threshold: float) -> DataFrame:
    """(text_id, root, n): links of each text found where two blocks of its crowd
    meet, and a text that these links lead to."""
    # Sets whose sizes differ by more than the threshold allows are never
    # similar, so only texts of the same or the next size level meet.
    level = F.floor(F.log(F.col("shingles")) / float(np.log(1.001 / threshold))).cast("int")
    sized = crowds.join(texts.select("text_id", "shingles"), "text_id").withColumn("level", level)
    blocks = sized.groupBy("crowd", "level").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"), F.count("*").alias("size")
    )
    members = materialize(
        sized.join(blocks, ["crowd", "level"]).select("text_id", "crowd", "level", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int").alias("block"))
    )
    places = materialize(blocks.select("crowd", "level", "size", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    x, y = places.alias("x"), places.alias("y")
    alone = "x.level = y.level and x.block = y.block"
    meetings = x.join(y, F.expr("x.crowd = y.crowd and (x.level = y.level and x.block <= y.block or x.level + 1 = y.level)")).where(f"not ({alone} and x.size = 1)")
    meetings = meetings.select(
        F.col("x.crowd").alias("crowd"), F.struct("x.level", "x.block", F.col("y.level").alias("level2"), F.col("y.block").alias("block2")).alias("meeting"),
        F.explode(F.when(F.expr(alone), F.array(F.struct("x.level", "x.block", F.lit(0).alias("side")))).otherwise(
            F.array(F.struct("x.level", "x.block", F.lit(0).alias("side")), F.struct("y.level", "y.block", F.lit(1).alias("side"))))).alias("p"),
    ).select("crowd", F.xxhash64("crowd", "meeting").alias("meeting"), "p.*")

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in shingle_sets(column)], dtype=object)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["side", "text_id"])
        ids, side = part["text_id"].to_numpy(), part["side"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in part["set"]]
        sizes, cut = np.array([len(s) for s in sets], float), int((side == 0).sum())
        inner = cut == len(sets)
        left, right = slice(0, cut), slice(0 if inner else cut, None)
        if not cut or not len(sets[right]):
            return pd.DataFrame({"text_id": ids[:0], "root": ids[:0], "n": np.zeros(0, np.int64)})
        both = shared_counts(sets[left], sets[right])
        similar = both / (sizes[left, None] + sizes[None, right] - both) >= threshold
        similar &= ids[left, None] != ids[None, right]
        linked = np.zeros((len(sets),) * 2, bool)
        linked[left, right] = similar
        linked[right, left] = similar.T
        n = linked.sum(axis=1)
        some = np.flatnonzero(n)
        return pd.DataFrame({"text_id": ids[some], "root": ids[some][_forest(linked[np.ix_(some, some)])], "n": n[some]})

    words = materialize(contents.join(members.hint("merge"), "text_id").select("text_id", "crowd", "level", "block", packed("text").alias("set")).distinct())
    kind = texts.schema["text_id"].dataType.simpleString()
    met = words.join(meetings, ["crowd", "level", "block"]).select("crowd", "meeting", "side", "text_id", "set")
    return materialize(met.groupBy("crowd", "meeting").applyInPandas(compare, f"text_id {kind}, root {kind}, n bigint"))


def _links_of_pairs(pairs: DataFrame, texts: DataFrame, contents: DataFrame, threshold: float) -> DataFrame:
    """Those of the candidate pairs (a, b) that reach the threshold."""
    limits = least_matches(threshold)

    @F.pandas_udf("boolean")
    def promising(one: pd.Series, other: pd.Series) -> pd.Series:
        a = np.frombuffer(b"".join(one), np.uint8).reshape(-1, HASHES)
        b = np.frombuffer(b"".join(other), np.uint8).reshape(-1, HASHES)
        alive, equal = np.arange(len(a)), np.zeros(len(a))
        for step, least in enumerate(limits):
            part = slice(step * STEP, (step + 1) * STEP)
            equal[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
            alive = alive[equal[alive] >= least]
        kept = np.zeros(len(a), bool)
        kept[alive] = True
        return pd.Series(kept)

    @F.pandas_udf("array<bigint>")
    def sets(column: pd.Series) -> pd.Series:
        return pd.Series([s.astype(np.int64) for s in shingle_sets(column)], dtype=object)

    @F.pandas_udf("double")
    def jaccard(one: pd.Series, other: pd.Series) -> pd.Series:
        shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(one, other)]
        return pd.Series([n / (len(a) + len(b) - n) for n, a, b in zip(shared, one, other)], dtype=float)

    signed = lambda name: texts.select(F.col("text_id").alias(name), F.col("minhashes").alias(f"m{name}"), F.col("shingles").alias(f"n{name}"))
    close_sizes = F.least("na", "nb") >= threshold * F.greatest("na", "nb")
    close = pairs.join(signed("a"), "a").join(signed("b"), "b").where(close_sizes)
    kept = materialize(close.where(promising("ma", "mb")).select("a", "b").distinct())
    needed = kept.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    # The ids grow with the corpus, so they are never broadcast to its texts.
    words = materialize(contents.join(needed.hint("merge"), "text_id").select("text_id", sets("text").alias("set")))
    side = lambda name: words.select(F.col("text_id").alias(name), F.col("set").alias(f"s{name}"))
    return materialize(kept.join(side("b"), "b").join(side("a"), "a").where(jaccard("sa", "sb") >= threshold).select("a", "b").distinct())


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(id, class_id, n_links, n_copies) for every row of ``docs``.

    ``class_id`` is the least id of the document's class. ``n_links`` counts
    the other texts similar to it, ``n_copies`` the further documents with its
    own shingle set. Documents without words (null, empty, blank)
    have no copies and each form a class alone. Rows that repeat an id share
    one class. Rows without an id are left out, since no class can name them.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    prints = materialize(own.select("id", F.pandas_udf(_prints, PRINT)("text").alias("p")).select("id", "p.*"))
    worded = prints.where("shingles > 0")
    texts = materialize(
        worded.groupBy("set_hash", "shingles").agg(F.min(F.struct("id", "bands", "minhashes")).alias("r"), F.count("*").alias("copies"))
        .select("set_hash", "shingles", "copies", F.col("r.id").alias("text_id"), "r.bands", "r.minhashes")
    )
    contents = own.withColumnRenamed("id", "text_id")
    pairs, crowds = _buckets_to_pairs(texts)
    links = _links_of_pairs(pairs, texts, contents, threshold)
    crowded = _links_in_crowds(crowds, texts, contents, threshold)
    ends = links.select(F.explode(F.array("a", "b")).alias("text_id"), F.lit(1).alias("n")).unionByName(crowded.select("text_id", "n"))
    degree = ends.groupBy("text_id").agg(F.sum("n").alias("n_links"))
    edges = links.toDF("src", "dst").unionByName(crowded.select(F.col("text_id").alias("src"), F.col("root").alias("dst")))
    classes = connected_components(ends.select("text_id").distinct(), edges, "text_id")
    named = materialize(
        texts.select("set_hash", "shingles", "text_id", "copies").join(degree, "text_id", "left").join(classes, "text_id", "left")
        .select("set_hash", "shingles", F.coalesce("component", "text_id").alias("class_id"),
                F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), (F.col("copies") - 1).alias("n_copies"))
    )
    alone = prints.where("shingles = 0").select(
        F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"), F.lit(0).cast("bigint").alias("n_copies")
    )
    return worded.join(named, ["set_hash", "shingles"]).select(F.col("id").alias(id_col), "class_id", "n_links", "n_copies").unionByName(alone)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class: the one with the least id.

    Documents without words or id all stay."""
    classes = near_duplicate_classes(docs, id_col, text_col, threshold)
    spare = classes.where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("__spare")).distinct()
    return docs.join(spare, docs[id_col] == F.col("__spare"), "left_anti")
