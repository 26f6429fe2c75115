"""Toxicity scores from boosted trees over a few dense text features.

The features are densities of insulting words, how near they stand to a
second-person word, and rates of capitals, punctuation and obfuscated words.
The list of insults starts from :data:`SEED_WORDS` and grows by the words and
word beginnings that labelled toxic documents have and clean ones lack, which
also covers languages without a list. Isotonic regression on documents that
the trees did not see turns their output into a calibrated score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.session import materialize, ship_package

# Common English insults.
SEED_WORDS = (
    "bastard", "clown", "disgusting", "dumb", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic",
    "pig", "scum", "stupid", "trash", "vermin", "worthless",
)
# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu toi te ton ta tes vous votre vos tú ti tus usted ustedes".split()
)
# Digits and signs that stand for letters in disguised words.
_DISGUISE = str.maketrans("013457@$!", "oieastasi")
_PREFIXES = (4, 5, 6)
# A learned term needs this many lines of toxic documents and this share of
# them, and must be this many times likelier there than in clean ones. The share
# bounds the number of terms by 100,000 times the words of an average line.
LEAST_LINES, LEAST_SHARE, LEAST_ODDS = 8, 1e-5, 25.0
NEAR = 5

FEATURES = ("insults", "any_insult", "insult_near_you", "second_person", "disguised", "capitals", "shouted", "marks", "exclaims")
_CACHE_WORDS = 500_000
_HIT, _YOU, _DISGUISED, _SHOUTED = 1, 2, 4, 8
_EDGES = re.compile(r"^\W+|\W+$")


class Lexicon:
    """Tells for a blank-separated token which kinds of word it is."""

    def __init__(self, terms: set[str]):
        self.words = {t[:-1] for t in terms if t.endswith("$")} | set(SEED_WORDS)
        self.beginnings = {t for t in terms if not t.endswith("$")}
        self.kinds: dict[str, int] = {}

    def kind(self, token: str) -> int:
        found = self.kinds.get(token)
        if found is None:
            if len(self.kinds) >= _CACHE_WORDS:
                self.kinds.clear()
            found = self.kinds[token] = self._kind(token)
        return found

    def _insult(self, word: str) -> bool:
        return word in self.words or any(word[:n] in self.beginnings for n in _PREFIXES if len(word) >= n)

    def _kind(self, token: str) -> int:
        bare = _EDGES.sub("", token)
        word = bare.lower()
        plain = word.translate(_DISGUISE)
        disguised = plain != word and plain.isalpha() and self._insult(plain)
        return (
            _HIT * (self._insult(word) or disguised) + _YOU * (word in SECOND_PERSON)
            + _DISGUISED * disguised + _SHOUTED * (len(bare) > 2 and bare.isupper())
        )


_MARKS = np.array([33 <= c < 48 or 58 <= c < 65 or 91 <= c < 97 or 123 <= c < 127 for c in range(256)])


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The values named in :data:`FEATURES`; zeros for a text without words."""
    tokens = (text or "").split()
    if not tokens:
        return [0.0] * len(FEATURES)
    kinds = np.fromiter(map(lexicon.kind, tokens), np.int64, len(tokens))
    hits = np.flatnonzero(kinds & _HIT)
    you = np.flatnonzero(kinds & _YOU)
    near = 0
    if len(hits) and len(you):
        after = np.searchsorted(you, hits)
        gap = np.minimum(np.abs(you[np.minimum(after, len(you) - 1)] - hits), np.abs(you[np.maximum(after - 1, 0)] - hits))
        near = int((gap <= NEAR).sum())
    seen = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n, size = len(tokens), int(seen.sum())
    return [
        100 * len(hits) / n, float(min(len(hits), 5)), 100 * near / n, 100 * len(you) / n,
        100 * int((kinds & _DISGUISED > 0).sum()) / n, 100 * int(seen[65:91].sum()) / size,
        100 * int((kinds & _SHOUTED > 0).sum()) / n, 100 * int(seen[_MARKS].sum()) / size, 100 * int(seen[33]) / size,
    ]


def learn_terms(labelled: DataFrame) -> set[str]:
    """Words (ending in ``$``) and word beginnings typical of toxic documents.

    A line counts once however many documents repeat it, so that a copied
    text doesn't make its own rare words look toxic. Words are counted first;
    their beginnings add up the counts of the words that have them.
    """
    lines = labelled.select("toxic", F.explode(F.split(F.lower("text"), "\n")).alias("line")).groupBy("line").agg(F.min("toxic").alias("toxic"))
    words = F.array_distinct(F.filter(F.split("line", r"[^\p{L}]+"), lambda w: F.length(w) > 3))
    # The empty word stands for the line itself, so one pass gives the totals too.
    seen = lines.select("toxic", F.explode(F.concat(words, F.array(F.lit("")))).alias("word"))
    seen = materialize(seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")))
    total = seen.where("word = ''").first()
    if total is None or total.t in (0, total.n):
        return set()
    forms = F.array(F.concat("word", F.lit("$")), *[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in _PREFIXES])
    terms = seen.where("word <> ''").select("t", "n", F.explode(forms).alias("term")).where("term is not null")
    counts = terms.groupBy("term").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    odds = ((F.col("t") + 0.5) / total.t) / ((F.col("n") - F.col("t") + 0.5) / (total.n - total.t))
    chosen = counts.where((F.col("t") >= max(LEAST_LINES, LEAST_SHARE * total.t)) & (odds >= LEAST_ODDS))
    return {r.term for r in chosen.select("term").collect()}


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _features_column(spark, lexicon: Lexicon, text: str) -> Column:
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, shared.value) for t in texts], dtype=object)

    return array_to_vector(measure(text))


def train(labelled: DataFrame, max_docs: int = 20_000, seed: int = 0) -> ToxicityModel:
    """Learn from (text, toxic 0/1) rows.

    Insults are counted in all of them. The trees and the calibration are fitted
    on a sample of about ``max_docs`` at most, drawn by a hash of the text. Rows
    with a null text or label are skipped. Without both labels every document
    gets the share of toxic ones as its score.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    known = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    n = known.count()
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    sample = materialize(known.where(draw < int(1e6 * min(1.0, max_docs / max(n, 1)))).withColumn("fold", F.pmod(F.xxhash64(F.lit(seed + 1), "text"), F.lit(4))))
    counts = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    if len(counts) < 2:
        return ToxicityModel(Lexicon(set()), None, None, share)
    lexicon = Lexicon(learn_terms(known))
    table = materialize(sample.select("toxic", "fold", vector_to_array(_features_column(spark, lexicon, "text")).alias("f")))
    table = table.select(F.col("toxic").cast("double").alias("toxic"), "fold", array_to_vector("f").alias("features")).coalesce(4).cache()
    fit, rest = table.where("fold > 0"), table.where("fold = 0")
    if fit.select("toxic").distinct().count() < 2 or rest.select("toxic").distinct().count() < 2:
        fit = rest = table
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=seed).fit(fit)
    raw = trees.transform(rest).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(raw)
    table.unpersist()
    return ToxicityModel(lexicon, trees, calibration, share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1, higher: likelier toxic.

    A null, empty or blank text is scored like any text without insults. A
    column named ``score`` is replaced.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(float(model.share)))
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c != "score"]
    wrapped = docs.select(F.struct(*own).alias("row"), _features_column(docs.sparkSession, model.lexicon, text_col).alias("features"))
    scored = model.trees.transform(wrapped).select("row", vector_to_array("probability")[1].alias("raw"))
    scored = model.calibration.transform(scored)
    return scored.select("row.*", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score"))).alias("score"))
