"""Repeated passages across documents, by a sparse suffix array.

Only suffixes at minimiser positions are kept: the places where the hash of a few words is
the smallest within a window of words. They depend on content alone, so a passage that two
documents share starts the same suffixes in both. Suffixes of different documents that begin alike
are matches. Each match is extended to both sides, to every run of ``length`` words around it.

Words are compared through hashes, runs through two independent ones (96 bits). Equal beginnings
are counted before they are shuffled, so a passage that a third of all documents hold costs one row
per task.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm.common import read, stored, text

LENGTH = 50
WINDOW = 32
GRAM = 8
BASE, OTHER = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


HASHES = WordHashes()


def word_hashes(body: str) -> np.ndarray:
    words = body.encode().split()
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def prefix_sums(hashes: np.ndarray, base: int = BASE) -> np.ndarray:
    """Sums from which the hash of any run of words follows in one step."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64)) if len(hashes) else hashes
    return np.r_[np.uint64(0), np.cumsum(hashes * powers, dtype=np.uint64)]


def run_hashes(sums: np.ndarray, start: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Hash of the ``length`` words from each ``start``, the same wherever they stand."""
    unshift = np.cumprod(np.full(len(sums), pow(base, -1, 1 << 64), np.uint64))
    mixed = (sums[start + length] - sums[start]) * unshift[start]
    return mixed ^ (mixed >> np.uint64(31))


def anchors(sums: np.ndarray, reach: int) -> np.ndarray:
    """Minimiser positions from which at least ``reach`` words follow."""
    n = len(sums) - 1
    if n < WINDOW + GRAM - 1:
        return np.zeros(0, np.int64)
    grams = run_hashes(sums, np.arange(n - GRAM + 1), GRAM) * np.uint64(BASE)
    at = np.unique(np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(1) + np.arange(len(grams) - WINDOW + 1))
    return at[at + reach <= n]


def _merge(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Spans covered by runs of ``length`` words from each start."""
    starts = np.unique(starts)
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(p[0]), int(p[-1]) + length) for p in np.split(starts, cut) if len(p)]


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``start`` and ``first_doc_id`` of runs of ``length`` words that several documents hold.

    ``doc_id`` can be of any type that sorts. Overlapping runs together cover each repeated
    passage to its last word.
    """
    reach = length - WINDOW + 1
    if reach < GRAM:
        raise ValueError(f"passages must have at least {WINDOW + GRAM - 1} words")
    rows = docs.where("doc_id is not null").select("doc_id", text().alias("text"))

    @F.pandas_udf("array<struct<key: long, at: int>>")
    def suffixes(bodies: pd.Series) -> pd.Series:
        def of(body):
            sums = prefix_sums(word_hashes(body))
            at = anchors(sums, reach)
            return [(k, p) for k, p in zip(run_hashes(sums, at, reach).view(np.int64).tolist(), at.tolist())]
        return bodies.map(of)

    @F.pandas_udf("array<struct<run: long, check: int, start: int>>")
    def extended(bodies: pd.Series, ats: pd.Series) -> pd.Series:
        def of(body, at):
            hashes, at = word_hashes(body), np.unique(np.asarray(at, np.int64))
            start = np.unique((at[:, None] - np.arange(WINDOW)).ravel())
            start = start[(start >= 0) & (start + length <= len(hashes))]
            runs, checks = (run_hashes(prefix_sums(hashes, base), start, length, base) for base in (BASE, OTHER))
            return list(zip(runs.view(np.int64).tolist(), checks.astype(np.uint32).view(np.int32).tolist(), start.tolist()))
        return pd.Series([of(b, a) for b, a in zip(bodies, ats)])

    found = stored(rows.select("doc_id", F.inline(suffixes("text"))), "suffixes")
    shared = found.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    matched = found.join(stored(shared.select("key"), "beginnings"), "key").groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    runs = stored(rows.join(matched, "doc_id").select("doc_id", F.inline(extended("text", "at"))), "runs")
    first = stored(runs.groupBy("run", "check").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("high"))
                   .where("first_doc_id < high").select("run", "check", "first_doc_id"), "runs")
    return runs.join(first, ["run", "check"]).select("doc_id", "start", "first_doc_id")


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Passages of at least ``length`` words that more than one document holds.

    One row per document and passage: ``doc_id``, ``start`` and ``n_words`` (in words split
    at ASCII white space), ``first_doc_id`` (the smallest id among documents that share a
    part of it) and ``kept`` (this document is that first one). Documents without such a
    passage do not appear; null ids take no part, rows with one id count as one document,
    and other columns are ignored.
    """
    @F.pandas_udf("array<struct<start: int, n_words: int>>")
    def spans(starts: pd.Series) -> pd.Series:
        return starts.map(lambda s: [(a, b - a) for a, b in _merge(np.asarray(s), length)])

    runs = repeated_runs(docs, length)
    grouped = runs.groupBy("doc_id", "first_doc_id").agg(F.collect_list("start").alias("starts"))
    return (grouped.select("doc_id", F.inline(spans("starts")), "first_doc_id")
            .withColumn("kept", F.col("doc_id") == F.col("first_doc_id")))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read(spark, tables_dir, "documents"))


def cut_words(body: str, starts: np.ndarray, length: int = LENGTH) -> str:
    """The text without the runs of ``length`` words from each start, and the space after them."""
    raw = body.encode()
    words = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", raw)] + [len(raw)]
    kept, last = [], 0
    for a, b in _merge(np.asarray(starts), length):
        kept.append(raw[last:words[a]])
        last = words[b]
    return b"".join([*kept, raw[last:]]).decode()


def _identity() -> Column:
    """Tells rows apart also where ids repeat or are missing, and sorts like the id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64(text()).alias("text"))


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with each repeated passage left only in the document with the smallest id.

    All rows stay, and all columns but ``text`` and ``n_chars`` are unchanged. Rows with one id but
    different texts are documents of their own, as are rows without an id, which come last; rows
    equal in both count as one document and stay alike. Null and empty texts have no passages.
    """
    runs = repeated_runs(docs.select(_identity().alias("doc_id"), "text"), length)
    later = runs.where("doc_id > first_doc_id").groupBy(F.col("doc_id").alias("key")).agg(F.collect_list("start").alias("starts"))
    cut = F.pandas_udf(lambda bodies, starts: pd.Series([cut_words(b, s, length) for b, s in zip(bodies, starts)]), "string")
    rows = docs.select(_identity().alias("own"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = rows.join(later, F.col("own").eqNullSafe(F.col("key")), "left")
    body = F.when(F.col("starts").isNull(), F.col("doc.text")).otherwise(cut(text("doc.text"), F.coalesce("starts", F.array().cast("array<int>"))))
    out = joined.select("doc", "starts", body.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("starts").isNull(), F.col("doc.n_chars")).otherwise(F.length("text")) if "n_chars" in docs.columns else None}
    return out.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
