"""Near-duplicate texts: word shingles, MinHash banding and exact Jaccard.

Texts with the same shingle set are first collapsed to one entry, so copied
text costs one signature. Each distinct set gets a MinHash signature of
``bands * rows`` values computed with Spark's hash function as compiled
column expressions (no Python). Sets whose signatures agree on a whole
band become candidates, unless their sizes alone rule the threshold out;
candidates are kept only if their exact Jaccard similarity, computed from the
shingle arrays, reaches the threshold. With 25 bands of 6 rows a pair at
similarity 0.8 is a candidate with probability 1 - (1 - 0.8**6)**25, about
0.9995, a pair at 0.5 with about 0.33 and one at 0.3 with about 0.02; false
candidates only cost an exact check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.functions.text import WS_CLASS
from hearthlake.session import materialize


def word_shingles(docs: DataFrame, id_col: str, text_col: str, k: int = 5) -> DataFrame:
    """(id, sh): the sorted distinct runs of ``k`` consecutive words of each
    text (lower-cased, split at white space); a text of fewer than ``k``
    words is one shingle.

    Each set is built inside its text's own row, so no word is shuffled.
    """
    words = F.filter(F.split(F.lower(text_col), rf"(?U){WS_CLASS}+"), lambda w: w != "")
    split = docs.select(id_col, F.coalesce(words, F.array().cast("array<string>")).alias("__w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("__w") - k + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice("__w", i, k), " "))
    return split.select(id_col, F.array_sort(F.array_distinct(runs)).alias("sh"))


def minhash_signatures(sets: DataFrame, id_col: str, shingles_col: str, num_hashes: int) -> DataFrame:
    """(id, sig): ``num_hashes`` minimum hash values per shingle set.

    Shingles are exploded to rows and hashed with ``num_hashes`` seeds as
    plain columns, then reduced by ``min`` per set; both steps are compiled
    expressions (whole-stage code generation), and the reduction is a
    partial aggregation.
    """
    rows = sets.select(id_col, F.explode(shingles_col).alias("__s"))
    hashed = rows.select(id_col, *[F.hash("__s", F.lit(i)).alias(f"__h{i}") for i in range(num_hashes)])
    mins = hashed.groupBy(id_col).agg(*[F.min(f"__h{i}").alias(f"__h{i}") for i in range(num_hashes)])
    return mins.select(id_col, F.array(*[F.col(f"__h{i}") for i in range(num_hashes)]).alias("sig"))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.8,
    k: int = 5,
    bands: int = 25,
    rows: int = 6,
) -> DataFrame:
    """Pairs (id_a < id_b) of documents whose shingle sets have Jaccard
    similarity of at least ``threshold``, with the exact similarity.

    The shingle sets are written as tables in the shared folder
    because the candidate and scoring steps read them several times.
    """
    sets = word_shingles(docs, id_col, text_col, k).withColumnRenamed(id_col, "id")
    sets = materialize(sets.withColumn("set_id", F.sha2(F.to_json("sh"), 256)))
    members = sets.select("set_id", "id")
    distinct = materialize(sets.select("set_id", "sh").dropDuplicates(["set_id"]))
    sig = minhash_signatures(distinct, "set_id", "sh", bands * rows)
    buckets = sig.join(distinct.select("set_id", F.size("sh").alias("n")), "set_id").select(
        "set_id", "n",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda j: F.hash(F.slice("sig", j * rows + 1, rows)))
        ).alias("band", "bucket"),
    )
    a, b = buckets.alias("a"), buckets.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where("a.set_id < b.set_id")
        .where(F.least("a.n", "b.n") >= threshold * F.greatest("a.n", "b.n"))
        .select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb"))
        .distinct()
    )
    sh_a = distinct.select(F.col("set_id").alias("sa"), F.col("sh").alias("sh_a"))
    sh_b = distinct.select(F.col("set_id").alias("sb"), F.col("sh").alias("sh_b"))
    scored = cand.join(sh_a, "sa").join(sh_b, "sb").select("sa", "sb", jaccard(F.col("sh_a"), F.col("sh_b")).alias("jaccard"))
    close = scored.where(F.col("jaccard") >= threshold)
    ma = members.select(F.col("set_id").alias("sa"), F.col("id").alias("ia"))
    mb = members.select(F.col("set_id").alias("sb"), F.col("id").alias("ib"))
    across = close.join(ma, "sa").join(mb, "sb").select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "jaccard"
    )
    same_a = members.select("set_id", F.col("id").alias("id_a"))
    same_b = members.select("set_id", F.col("id").alias("id_b"))
    within = same_a.join(same_b, "set_id").where(F.col("id_a") < F.col("id_b")).select(
        "id_a", "id_b", F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(within)
