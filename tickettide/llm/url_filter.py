"""Allow or block URLs by rules and, where no rule fits, by a trained score.

The score is a logistic regression over hashed character n-grams of host and path. Everything
runs as Spark SQL expressions; the fitted weights are one constant array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_CHARACTERS = 4
FEATURES = 4096


class Rule(NamedTuple):
    """A host with all its subdomains, and the beginning of the paths that the rule covers."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, address: str) -> Rule:
        host, slash, path = address.partition("/")
        return cls(verdict, host.lower(), slash + path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null url or one without ``://``."""
    known = F.coalesce(url.contains("://"), F.lit(False))
    rest = F.substring_index(F.regexp_replace(url, "(?s)^.*?://", ""), "#", 1)
    rest = F.substring_index(rest, "?", 1)
    host = F.translate(F.substring_index(rest, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def features(host: Column, path: Column) -> Column:
    """Buckets of the distinct character n-grams; marks tell host from path, begin and end."""
    n = NGRAM_CHARACTERS
    text = F.concat(F.lit("^^"), host, F.lit("$$|"), path, F.lit("$$"))
    grams = F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i: F.substring(text, i, F.lit(n)))
    return F.array_distinct(F.transform(grams, lambda g: F.pmod(F.xxhash64(g), F.lit(FEATURES)).cast("int")))


def train(labelled: DataFrame) -> np.ndarray:
    """Weights, and the intercept behind them, from a small table of ``url`` and ``blocked`` (0 or 1)."""
    used = features(*host_and_path(F.col("url")))
    table = labelled.where(F.col("blocked").isin(0, 1)).select(F.col("blocked").cast("double").alias("label"), used.alias("used"))
    # The outer transform binds the buckets once; a plain reference would compute them for each feature.
    dense = F.transform(F.array("used"), lambda own: F.transform(
        F.sequence(F.lit(0), F.lit(FEATURES - 1)), lambda i: F.array_contains(own, i.cast("int")).cast("double")))[0]
    model = LogisticRegression(regParam=0.01, maxIter=25).fit(table.select("label", array_to_vector(dense).alias("features")))
    return np.append(model.coefficients.toArray(), model.intercept)


def judge(pages: DataFrame, rules: list[Rule], weights: np.ndarray) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page row.

    The longest rule that fits a URL decides; ``rule`` is null where none does, and a ``score``
    (the probability that the URL should be blocked) of 0.5 or more blocks it. A null URL, or
    one without ``://``, has no host or path and is judged by the score of empty text.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = F.concat(F.lit("."), "host").endswith("." + r.host) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    table = F.lit(weights[:-1].astype(float))
    margin = F.aggregate(features(F.col("host"), F.col("path")), F.lit(float(weights[-1])),
                         lambda total, i: total + F.get(table, i))
    scored = parts.select("*", rule.alias("rule"), verdict.alias("ruled"), (1 / (1 + F.exp(-margin))).alias("score"))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "score")
