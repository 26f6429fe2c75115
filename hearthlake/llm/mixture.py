"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is handed out in blocks of equally many words. Sources get whole
numbers of blocks by highest quotients of their target; each source's blocks
are then apportioned in the same way to its shards, by the words that each
shard holds. Inside a shard the documents stand in a seeded order, and the
quota takes blocks from its head, starting again when it has used all.

A shard is a hash class of documents, so a source that holds most of the
corpus is spread over all shards, and every step works on small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.session import materialize

BLOCK_WORDS = 64
MAX_REPEATS = 3
SHARD_DOCS = 2_000
# Beyond this number of shards they grow instead; a row of a shard is a few
# dozen bytes, and one source's list of shards stays below a megabyte.
MOST_SHARDS = 65_536


def word_count(text: Column | str) -> Column:
    """Number of runs without blanks (space, tab to carriage return); null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def highest_quotients(votes: Column, seats: Column) -> Column:
    """Sainte-Laguë: whole seats for an array of votes, ``seats`` in all.

    A seat goes to the highest quotient votes / (2 k + 1), k being the seats
    held. That gives everybody round(votes / d) seats for one divisor d, which
    bisection finds; seats tied at d go to the earlier places. Zero or no
    votes get no seat.
    """
    def held(divisor: Column) -> Column:
        return F.transform(votes, lambda v: F.ceil(v / divisor - 0.5).cast("bigint"))

    def total(divisor: Column) -> Column:
        return F.aggregate(votes, F.lit(0).cast("bigint"), lambda s, v: s + F.ceil(v / divisor - 0.5).cast("bigint"))

    sum_ = F.aggregate(votes, F.lit(0.0), lambda s, v: s + v)
    # At the upper divisor too few or just enough seats are held, at the lower one enough.
    start = F.struct((sum_ / (seats + F.size(votes) + 1)).alias("low"), (2 * sum_ + 1).alias("high"))

    def halve(s: Column, _: Column) -> Column:
        middle = (s["low"] + s["high"]) / 2
        few = total(middle) <= seats
        return F.struct(F.when(few, s["low"]).otherwise(middle).alias("low"), F.when(few, middle).otherwise(s["high"]).alias("high"))

    bounds = F.aggregate(F.sequence(F.lit(1), F.lit(80)), start, halve)

    def spread(b: Column) -> Column:
        sure, most = held(b["high"]), held(b["low"])
        left = seats - F.aggregate(sure, F.lit(0).cast("bigint"), lambda s, x: s + x)
        first = F.struct(left.alias("left"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(
            F.arrays_zip(sure.alias("sure"), most.alias("most")), first,
            lambda s, x: F.struct(
                (s["left"] - F.least(s["left"], x["most"] - x["sure"])).alias("left"),
                F.concat(s["out"], F.array(x["sure"] + F.least(s["left"], x["most"] - x["sure"]))).alias("out"),
            ),
            lambda s: s["out"],
        )

    none = F.transform(votes, lambda v: F.lit(0).cast("bigint"))
    return F.when((seats <= 0) | (sum_ <= 0), none).otherwise(F.element_at(F.transform(F.array(bounds), spread), 1))


def targets(sources: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, words) with ``target``: the words it shall give.

    The sources, by code point and null last, take the weights in turn and
    share all words by them. No target exceeds ``max_repeats`` times the
    words of its source; what is over is shared again by weight. The sources
    reach their limits in the order of limit per weight, so one pass in that
    order finds the level at which the rest share.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("weight", F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
    weighted = weighted.withColumn("limit", F.col("words") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, after, all_ = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("words").over(all_) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The level rises until a source's limit exceeds its share and falls after that.
    levelled = weighted.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= F.col("limit"))
    fixed = F.max(F.when(F.col("free"), F.col("level"))).over(all_)
    return levelled.withColumn(
        "target", F.least(F.col("limit"), F.coalesce(fixed, F.lit(float("inf"))) * F.col("weight"))
    ).select("source", "words", "target")


def mix(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """(id, size, source, source_size, target, taken) for every row of ``docs``.

    ``taken`` counts the words that the mix takes of a document, repeats
    included: whole passes and, for one document in each shard of a source, a
    part. A null text has size 0 and gives nothing. Rows that repeat an id are
    documents of their own; equal rows share their words in any order.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"),
    ))
    shards = min(MOST_SHARDS, sized.count() // SHARD_DOCS + 1)
    sized = sized.withColumn("shard", F.pmod("draw", F.lit(shards)))
    cells = sized.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    cells = materialize(cells)
    wanted = targets(cells.groupBy("source").agg(F.sum("words").alias("words")), weights)

    named = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "words", "target")))
    one = wanted.agg(named.alias("s"))
    blocks = F.round(F.aggregate("s", F.lit(0.0), lambda a, x: a + x["target"]) / block_words).cast("bigint")
    quotas = one.select(
        F.inline(F.arrays_zip("s", highest_quotients(F.transform("s", lambda x: x["target"]), blocks).alias("blocks")))
    ).select("s.source", "s.words", "s.target", "blocks")
    held = cells.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("shard", "words"))).alias("c"))
    per_shard = held.alias("h").join(quotas.alias("q"), F.col("h.source").eqNullSafe(F.col("q.source"))).select(
        "q.source", F.col("q.words").alias("source_size"), "target",
        F.inline(F.arrays_zip(
            "c", highest_quotients(F.transform("c", lambda x: x["words"].cast("double")), F.col("blocks")).alias("quota")
        )),
    ).select("source", "source_size", "target", F.col("c.shard").alias("shard"), F.col("c.words").alias("held"),
             F.least(F.col("quota") * block_words, F.col("c.words") * MAX_REPEATS).alias("quota"))
    per_shard = materialize(per_shard)

    stream = Window.partitionBy("source", "shard").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(stream), F.lit(0).cast("bigint")))
    p, q = placed.alias("p"), per_shard.alias("q")
    passes = F.floor(F.col("quota") / F.greatest(F.col("held"), F.lit(1)))
    rest = F.col("quota") - passes * F.col("held")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return p.join(q, F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.shard") == F.col("q.shard"))).select(
        F.col("id").alias(id_col), "size", F.col("p.source").alias("source"), "source_size", "target",
        (passes * F.col("size") + part).cast("bigint").alias("taken"),
    )


def apply_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that the mix takes words of, with ``size`` and ``taken``.

    ``taken`` tells a packer how many words to emit: whole passes over the
    text and then its beginning. Rows that repeat an id get the largest share
    among them; rows without an id are left out.
    """
    shares = mix(docs, id_col=id_col, **options).where("taken > 0").groupBy(F.col(id_col).alias("__id")).agg(
        F.max("size").alias("size"), F.max("taken").alias("taken")
    )
    return docs.drop("size", "taken").join(shares, F.col(id_col) == F.col("__id")).drop("__id")
