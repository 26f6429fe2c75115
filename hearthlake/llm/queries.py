"""The corpus operators applied to the tables ``documents``, ``labels`` and
``benchmark`` with their production settings.

Each function takes the session and the folder of the tables and returns one
row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.llm import (
    decontaminate, language, licenses, line_dedup, mixture, near_duplicates, passage_dedup, ppm, secret_scan, toxicity,
)
from hearthlake.operators.semi_filter import with_likely_partner
from hearthlake.sources.tables import read_table


def in_fold(folds: int, fold: int = 0) -> Column:
    """Whether a document belongs to a fold, dealt by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses", "license_sentences")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Model learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").where(~in_fold(5)).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    # Most documents have no label; their texts are not shuffled.
    return toxicity.train(with_likely_partner(docs, labels, "doc_id").join(labels.hint("shuffle_hash"), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", in_fold(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of the known forms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    found = secret_scan.find_secrets(docs, model)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~in_fold(5)).select("text", "lang"))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold(5).alias("held_out"), "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixture.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document and its number of links."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probabilities of every document; a seventh of them is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = ppm.score_texts(docs, learn=~in_fold(7, 2))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document, as a digest, after runs of 20 words that an
    earlier document or an earlier place has are removed."""
    found = passage_dedup.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    cut = F.col("words_cut").cast("bigint")
    return found.select("doc_id", (mixture.word_count("text") + cut).alias("n_words"), cut.alias("n_removed"), F.sha2(kept, 256).alias("kept_sha256"))
