"""A training corpus from raw documents, in five stages.

Toxic documents go, repeated runs of lines are cut, one document of each
class of near-duplicates stays, documents with benchmark text go, and the
sources are mixed to their target weights. Each stage works on what the one
before kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.llm import decontaminate, line_dedup, mixture, near_duplicates, queries, toxicity
from hearthlake.session import materialize
from hearthlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("row"), "text"), queries.toxicity_model(spark, data_dir))
    return scored.where("score < 0.5").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated runs; one that was all repeated goes."""
    cut = line_dedup.dedup_lines(docs)
    emptied = (F.col("lines_cut") > 0) & ~F.col("text").rlike(r"\S")
    kept = cut.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("lines_cut") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no more than a trace of benchmark text."""
    return decontaminate.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix with ``size`` and ``taken``, the words to emit."""
    return mixture.apply_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
