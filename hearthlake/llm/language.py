"""Language identification in two steps: family, then language.

Linear support vector machines over hashed byte trigrams first decide the
language family; inside a family one machine for each pair of languages
votes. Languages that look alike are thus only told apart by machines that
saw nothing else.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.bytes_np import _LOWER, encoded_slices
from hearthlake.session import materialize, ship_package

# Families by ISO 639-1 code; a language that is not listed forms its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "baltic": "lt lv",
    "celtic": "ga cy gd br",
    "finnic": "fi et",
    "indic": "hi bn mr ur pa gu ne si",
    "turkic": "tr az kk uz ky tk",
    "semitic": "ar he mt am",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKETS = 2048
UNKNOWN = "und"


def family_of(lang: str) -> str:
    return _FAMILY.get(lang.lower().split("-")[0].split("_")[0], lang)


def trigram_profiles(texts: pd.Series) -> np.ndarray:
    """One row of hashed trigram frequencies per text, of length 1 (or 0)."""
    rows = []
    for blobs in encoded_slices(texts):
        for blob in blobs:
            data = np.frombuffer((b" " + blob + b" ").translate(_LOWER), np.uint8).astype(np.uint32)
            grams = data[:-2] * np.uint32(65599 * 65599 % (1 << 32)) + data[1:-1] * np.uint32(65599) + data[2:]
            seen = np.bincount((grams * np.uint32(2654435769)) >> np.uint32(21), minlength=BUCKETS).astype(np.float64)
            seen = np.sqrt(seen)
            rows.append(seen / max(np.sqrt((seen * seen).sum()), 1e-9))
    return np.array(rows).reshape(-1, BUCKETS)


class PairwiseMachines:
    """One-versus-one linear machines over a set of classes."""

    def __init__(self, classes: list[str], machines: dict[tuple[int, int], tuple[np.ndarray, float]]):
        self.classes, self.machines = classes, machines

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class number with most (weighted) votes and the mean vote for it."""
        votes = np.zeros((len(profiles), len(self.classes)))
        for (a, b), (weights, bias) in self.machines.items():
            share = 1 / (1 + np.exp(-np.clip(2 * (profiles @ weights + bias), -50, 50)))
            votes[:, b] += share
            votes[:, a] += 1 - share
        best = votes.argmax(axis=1)
        rounds = max(len(self.classes) - 1, 1)
        return best, votes[np.arange(len(votes)), best] / rounds if self.machines else np.ones(len(votes))


def _pairwise(table: DataFrame, column: str, classes: list[str]) -> PairwiseMachines:
    machines = {}
    for a, b in combinations(range(len(classes)), 2):
        pair = table.where(F.col(column).isin(classes[a], classes[b])).select(
            (F.col(column) == classes[b]).cast("double").alias("label"), "features"
        )
        fit = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(pair)
        machines[a, b] = (fit.coefficients.toArray(), float(fit.intercept))
    return PairwiseMachines(classes, machines)


class LanguageModel:
    def __init__(self, families: PairwiseMachines, members: dict[str, PairwiseMachines]):
        self.families, self.members = families, members

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        lettered = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts], bool)
        lang = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        if self.families.classes and lettered.any():
            for start in range(0, len(texts), 1000):
                rows = start + np.flatnonzero(lettered[start : start + 1000])
                if not len(rows):
                    continue
                profiles = trigram_profiles(texts.iloc[rows])
                family, sure = self.families.decide(profiles)
                for k, name in enumerate(self.families.classes):
                    own = family == k
                    if own.any():
                        best, vote = self.members[name].decide(profiles[own])
                        lang[rows[own]] = np.array(self.members[name].classes, object)[best]
                        score[rows[own]] = sure[own] * vote
        return pd.DataFrame({"lang": lang, "score": score})


def train(labelled: DataFrame, max_docs: int = 6_000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from texts with a known language, at most about ``max_docs``.

    The bound holds for the labelled sample alone, drawn by a hash of the
    text, at least a fair share for each language, and at least the text with
    the least hash. Repeated texts count once. Null or empty texts and null
    languages are skipped. Languages found are exactly the labels seen.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    seen = known.groupBy("lang").agg(F.count("*").alias("n"), F.min(draw).alias("least")).collect()
    counts, least = {r.lang: r.n for r in seen}, {r.lang: r.least for r in seen}
    if not counts:
        return LanguageModel(PairwiseMachines([], {}), {})
    each = max_docs / len(counts)
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max(int(1e6 * min(1.0, each / n)), least[lang]))])
    sample = known.where(draw <= rate[F.col("lang")]).distinct()

    @F.pandas_udf("array<double>")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series(list(trigram_profiles(texts)), dtype=object)

    table = materialize(sample.select("lang", profile("text").alias("p")))
    langs = sorted(counts)
    family = F.create_map(*[F.lit(x) for lang in langs for x in (lang, family_of(lang))])
    table = table.select("lang", family[F.col("lang")].alias("family"), array_to_vector("p").alias("features")).coalesce(4).cache()
    names = sorted({family_of(lang) for lang in langs})
    model = LanguageModel(
        _pairwise(table, "family", names),
        {name: _pairwise(table, "lang", [x for x in langs if family_of(x) == name]) for name in names},
    )
    table.unpersist()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: how clear the votes are).

    A text that is null or has no letter is ``und`` with score 0. Columns of
    these names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang: string, score: double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    found = docs.withColumn("__found", predict(text_col))
    return found.withColumn("lang_pred", F.col("__found.lang")).withColumn("score", F.col("__found.score")).drop("__found")
