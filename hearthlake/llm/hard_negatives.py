"""Hard negatives for contrastive training, found by a vertical scan.

For each anchor and each of its nearest vectors of the same label, the search
returns the best vectors of other labels whose inner product with the anchor
lies in a window below that of the positive: hard, but not mislabelled copies.

Vectors are dealt into blocks stored by dimension. A scan reads the dimensions
in the order of the anchor's largest components and keeps partial products.
What the dimensions still to come can add at least and at most, from the range
of each in the block, decides which rows stay candidates; they are few when the
last dimensions are read, and only theirs are read. Results are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.session import materialize, ship_package

# Vectors and anchors that meet in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 4_096
# Dimensions read between two looks at the candidates.
STEP = 8
# Components are held within this range, so that all products are exact.
MOST = 1 << 20


def by_dimension(vectors: pd.Series, dims: int = 0) -> np.ndarray:
    """One row per dimension; shorter vectors end in zeros."""
    lengths = np.array([len(v) for v in vectors], int)
    table = np.zeros((max(dims, lengths.max(initial=0)), len(vectors)))
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        table[:size, rows] = np.array([vectors.iloc[r] for r in rows], float).reshape(len(rows), size).T
    return table


class Block:
    """Vectors stored by dimension, with the least and greatest value of each."""

    def __init__(self, table: np.ndarray):
        self.table, self.least, self.most = table, table.min(axis=1), table.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that stay wanted to the end, and their products.

        ``wanted`` says, from the least and greatest product that each row can
        still reach, whether it stays.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        rest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
        score = np.zeros(len(rows))
        for start in range(0, len(order), STEP):
            dims = order[start : start + STEP]
            score = score + anchor[dims] @ self.table[np.ix_(dims, rows)]
            low, high = rest[:, min(start + STEP, len(order))]
            stays = wanted(score + low, score + high)
            rows, score = rows[stays], score[stays]
            if not len(rows):
                break
        return rows, score.astype(np.int64)


def _greatest(values: np.ndarray, k: int) -> float:
    """The k-th greatest value; minus infinity if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    order = np.lexsort((ids[rows], -scores))[:k]
    return list(zip(ids[rows[order]].tolist(), scores[order].tolist()))


def find_positives(vectors: pd.DataFrame, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` other rows of each anchor's label in one block."""
    table = by_dimension(vectors["vector"])
    queries = by_dimension(anchors["vector"], len(table))
    block, ids, label = Block(np.pad(table, ((0, len(queries) - len(table)), (0, 0)))), vectors["id"].to_numpy(), vectors["label"].to_numpy()
    out = []
    for at, (own, kind) in enumerate(zip(anchors["id"], anchors["label"])):
        rows = np.flatnonzero((label == kind) & (ids != own))
        rows, scores = block.scan(queries[:, at], rows, lambda low, high: high >= _greatest(low, k))
        out += [(own, *hit) for hit in _first(rows, scores, ids, k)]
    return pd.DataFrame(out, columns=["anchor_id", "id", "score"])


def find_negatives(vectors: pd.DataFrame, anchors: pd.DataFrame, k: int, low: int, high: int) -> pd.DataFrame:
    """The best ``k`` rows of other labels in one block for each positive, with
    ``low`` to ``high`` percent of its product."""
    table = by_dimension(vectors["vector"])
    queries = by_dimension(anchors["vector"], len(table))
    block, ids, label = Block(np.pad(table, ((0, len(queries) - len(table)), (0, 0)))), vectors["id"].to_numpy(), vectors["label"].to_numpy()
    out = []
    for at, (own, kind, positives) in enumerate(zip(anchors["id"], anchors["label"], anchors["positives"])):
        windows = [(p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
        windows = [w for w in windows if w[2] <= w[3]]

        def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            stays = np.zeros(len(least), bool)
            for _, _, start, end in windows:
                sure = least[(least >= start) & (most <= end)]
                stays |= (most >= max(start, _greatest(sure, k))) & (least <= end)
            return stays

        rows, scores = block.scan(queries[:, at], np.flatnonzero(label != kind), wanted)
        for positive, score, start, end in windows:
            inside = (scores >= start) & (scores <= end)
            out += [(own, positive, score, *hit) for hit in _first(rows[inside], scores[inside], ids, k)]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "id", "score"])


def _numbers(n: int) -> Column:
    """A row for every number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` says which rows are anchors. Components times ``scale`` are
    rounded down to whole numbers, held within 2**20 either way. Per anchor the
    first ``positives`` other rows of its label count, and for each of them the
    first ``negatives`` rows of other labels whose product is ``low`` to
    ``high`` percent of the positive's. Greater products come first, then
    smaller ids. Rows with a null id, label or vector, or with a component that
    is null or not finite, take no part. Vectors of different length are
    compared over the dimensions that both have. Of rows that share an id, the
    one with the least label and vector counts.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(MOST)), F.lit(-MOST)).cast("int"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound)
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.struct(F.col(label_col).alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    points = materialize(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", F.xxhash64("row.label").alias("label"), "row.vector", "row.anchor"))
    counts = points.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks, groups = counts.rows // BLOCK_ROWS + 1, counts.anchors // BLOCK_ANCHORS + 1
    own_block, own_group = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(groups))
    # Every block of vectors meets every group of anchors once, each in a task of its own.
    stored = points.select("id", "label", "vector", own_block.alias("block"), _numbers(groups).alias("group"))
    asked = points.where("anchor").select("id", "label", "vector")

    def meet(queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        dealt = queries.select("*", own_group.alias("group"), _numbers(blocks).alias("block"))
        return stored.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInPandas(
            lambda v, a: search(v, a) if len(v) and len(a) else pd.DataFrame(), schema
        )

    near = meet(asked, lambda v, a: find_positives(v, a, positives), "anchor_id bigint, id bigint, score bigint")
    best = _ranked(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = meet(
        materialize(asked.join(best, "id")), lambda v, a: find_negatives(v, a, negatives, low, high),
        "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint",
    )
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
