"""Quality classifier: an additive model over the statistics of a document's whole text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm import gam
from supplycast.llm.common import fold, read, text

UPPER, LOWER, DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
SYMBOLS = [ord(c) for c in "#$%&*|<>{}[]\\/_=+~^@"]
CUT = 0.3


def features(body: str) -> list[float]:
    """Size, repetition and character mix of one text; zeros for an empty one."""
    words = body.split()
    if not words:
        return [0.0] * 12
    raw = np.bincount(np.frombuffer(body.encode(), np.uint8), minlength=256) if len(body) < 1 << 20 else sum(
        np.bincount(np.frombuffer(body[i:i + (1 << 20)].encode(), np.uint8), minlength=256)
        for i in range(0, len(body), 1 << 20))
    n, counts = len(words), Counter(words)
    lines = [line for line in body.split("\n") if line.strip()]
    letters = raw[UPPER].sum() + raw[LOWER].sum() + 1
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [np.log(n), len(body) / n, len(counts) / n, len(counts) / np.sqrt(n), counts.most_common(1)[0][1] / n,
            repeats / n, 1 - len(set(lines)) / len(lines), raw[UPPER].sum() / letters, raw[DIGIT].sum() / raw.sum(),
            raw[SYMBOLS].sum() / n, raw[ord("!")] / n, (raw[ord(".")] + raw[ord(",")]) / n]


def best_cut(z: np.ndarray, y: np.ndarray, balanced: bool = True) -> float:
    """Score that separates the classes with the fewest errors (as shares of each class if ``balanced``)."""
    if len(np.unique(y)) < 2:
        return 0.0
    order = np.argsort(z, kind="stable")
    z, y = z[order], y[order]
    low, high = ((1 - y).sum(), y.sum()) if balanced else (1.0, 1.0)
    right = np.cumsum(1 - y) / low + (y.sum() - np.cumsum(y)) / high
    right[:-1][z[:-1] == z[1:]] = -1
    at = int(np.argmax(right[:-1]))
    return float((z[at] + z[at + 1]) / 2)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    return docs.select("doc_id", text().alias("text")).join(F.broadcast(chosen), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000):
    """Fit on at most ``rows`` labelled documents; returns a column function from text to score.

    Scores lie between 0 and 1; the best separation of the training rows lies at 0.3.
    """
    vector = F.pandas_udf(lambda s: s.map(features), "array<double>")
    train = labelled_sample(docs, labels, label, rows).select(vector("text").alias("x"), "label").collect()
    x, y = np.array([r.x for r in train]).reshape(-1, 12), np.array([r.label for r in train], float)
    model = gam.fit(x, y)
    shift = np.log(CUT / (1 - CUT)) - best_cut(model.logits(x), y)

    def score(s: pd.Series) -> pd.Series:
        z = model.logits(np.array([features(t) for t in s]).reshape(-1, 12)) + shift
        return pd.Series(1 / (1 + np.exp(-z)))

    return F.pandas_udf(score, "double")


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every document; labels of the ``held_out`` fold are never read.

    Null counts as the empty text. Rows repeat as they do in ``docs``, other columns are
    ignored, and without labels of both classes every score is the same.
    """
    known = labels.where(fold(F.col("doc_id"), folds) != held_out)
    score = fit_quality(docs, known)
    return (docs.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                        score(text()).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def drop_poor(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier, learned from ``labelled`` texts, rejects."""
    score = fit_quality(labelled, labels.where(fold(F.col("doc_id"), 5) != 0))
    return docs.where(score(text()) >= CUT)
