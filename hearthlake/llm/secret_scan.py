"""Secrets in texts: known patterns and a character model of random strings.

Known forms (assignments to a password-like name, access key ids, long
hexadecimal runs) are found by pattern. For all other long unbroken strings
two first-order Markov models over characters, one of random strings and one
of ordinary identifiers, are compared: a string whose log-likelihood ratio
per character exceeds a threshold is reported as ``random``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.session import ship_package

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")
_NAMES = ("passw", "secret", "token", "api")

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Log-likelihood ratio per character above which a string counts as random.
THRESHOLD = 0.5
# Weight of the plain character shares beside the counted pairs.
BACKOFF = 20.0

SPANS = "array<struct<kind: string, start: int, end: int>>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every known form, in code points."""
    spans = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


class RandomStrings:
    """Log-likelihood ratios between two character Markov models."""

    def __init__(self, pairs: dict[tuple[bool, str], int]):
        n = len(ALPHABET) + 1
        counts = np.zeros((2, n, n))
        for (secret, pair), seen in pairs.items():
            counts[int(secret), ALPHABET.find(pair[0]) + 1, ALPHABET.find(pair[1]) + 1] += seen
        # A character seldom seen after another one is judged by its share in all places.
        share = counts.sum(axis=1, keepdims=True) + 0.5
        share /= share.sum(axis=2, keepdims=True)
        logs = np.log((counts + BACKOFF * share) / (counts.sum(axis=2, keepdims=True) + BACKOFF))
        self.ratio = logs[1] - logs[0]
        self.code = np.zeros(128, np.int64)
        self.code[[ord(c) for c in ALPHABET]] = np.arange(1, n)

    def score(self, string: str) -> float:
        codes = np.append(0, self.code[np.frombuffer(string.encode("ascii"), np.uint8)])
        return float(self.ratio[codes[:-1], codes[1:]].mean())

    def spans(self, text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
        for m in CANDIDATE.finditer(text):
            if not any(a < m.end() and m.start() < b for a, _, b in known) and self.score(m[0]) > THRESHOLD:
                yield m.start(), 3, m.end()


def labelled_strings(docs: DataFrame, text_col: str = "text", max_docs: int = 20_000) -> DataFrame:
    """(string, secret): samples to learn from, out of at most about ``max_docs``
    documents.

    Ordinary identifiers are the words of eight and more characters outside
    known secrets. Random strings are the values in known secrets, joined by
    hash digests written in base 64, hexadecimal and upper-case letters and
    digits, so that alphabets which the documents lack are known too.
    """
    ship_package(docs.sparkSession)
    n = docs.count()
    part = docs if n <= max_docs else docs.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(1e6 * max_docs / n))

    @F.pandas_udf("array<struct<string: string, secret: boolean>>")
    def samples(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            text = text or ""
            known = known_spans(text)
            found = {(text[a:b].split('"')[-1].split("=")[-1].strip(' "\''), True) for a, _, b in known}
            if not known:
                found |= {(w, False) for w in re.findall(r"[A-Za-z_-]{8,}", text)}
            out.append([{"string": s, "secret": y} for s, y in sorted(found)])
        return pd.Series(out, dtype=object)

    own = part.select(F.inline(samples(text_col)))
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = docs.sparkSession.range(0, 6000, 1, 4).select(
        F.when(F.col("id") % 3 == 0, F.substring(F.base64(F.unhex(digest)), 1, 40))
        .when(F.col("id") % 3 == 1, F.substring(digest, 1, 40))
        .otherwise(F.translate(F.upper(F.substring(F.base64(F.unhex(digest)), 1, 24)), "+/=", "")).alias("string"),
        F.lit(True).alias("secret"),
    )
    return own.unionByName(made)


def train(samples: DataFrame) -> RandomStrings:
    """Both Markov models from labelled strings (string, secret).

    Spark counts the character pairs; only the table of pairs, which the
    alphabet bounds, comes to the session. Null strings or labels are skipped.
    """
    known = samples.where("string is not null and secret is not null")
    padded = F.concat(F.lit(" "), F.regexp_replace("string", f"[^{re.escape(ALPHABET)}]", " "))
    pairs = known.select("secret", padded.alias("s")).where("length(s) > 1").select(
        "secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - 1), lambda i: F.substr("s", i, F.lit(2)))).alias("pair")
    )
    return RandomStrings({(r.secret, r.pair): r.n for r in pairs.groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()})


def find_secrets(docs: DataFrame, model: RandomStrings, text_col: str = "text", out_col: str = "spans") -> DataFrame:
    """``docs`` with all spans (kind, start, end) by start and kind.

    Offsets count code points, the end is exclusive. A null or empty text
    has no spans. A column of the output name is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            text = text or ""
            known = known_spans(text)
            spans = sorted(known + list(shared.value.spans(text, known)))
            out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
        return pd.Series(out, dtype=object)

    return docs.withColumn(out_col, scan(text_col))
