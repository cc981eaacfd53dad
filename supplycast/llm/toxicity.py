"""Toxicity by compression distance.

Two zstandard dictionaries are learned: one holds phrases that mark toxic texts, the other
what ordinary texts say. Each window of a document, eight words long, is compressed with the
ordinary dictionary alone and with the toxic phrases before it. The bytes that the toxic phrases
save are the window's gain. How strongly each gain speaks for toxicity is measured on labelled
texts that the dictionaries were not learned from, and all windows of a text count.

The compressor only reuses stretches of six bytes and more, so that syllables which toxic and
ordinary words share give no gain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm.common import fold, read, stored, text
from supplycast.llm.quality import best_cut, labelled_sample

CUT = 0.7
DICTIONARY_BYTES = 16_000
WINDOW, STEP = 8, 4
PHRASE = 3
GAINS = 16
# scripts written without spaces count every character as a word; longer words are cut into pieces
WORD = re.compile(r"[฀-໿぀-ヿ㐀-鿿]|[^\W_]{1,32}")


def split_words(body: str) -> list[str]:
    return WORD.findall(body.lower())


def windows(words: list[str]) -> Iterator[bytes]:
    """Stretches of ``WINDOW`` words that overlap by half and cover the whole text."""
    for i in range(0, max(len(words) - WINDOW + STEP, 1) if words else 0, STEP):
        yield f" {' '.join(words[i:i + WINDOW])} ".encode()


def phrases(words: list[str]) -> set[str]:
    """Distinct runs of one to ``PHRASE`` words."""
    return set(words).union(*(map(" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, PHRASE + 1)))


def compressor(content: bytes):
    """Function from bytes to their compressed length with ``content`` as dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_LAZY, min_match=6, search_log=5, hash_log=15, chain_log=15, window_log=17,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params).compress
    return lambda data: len(compress(data))


class Gains:
    """Counts how many windows of a text gain 0, 1, 2... bytes from the toxic phrases."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = ordinary, toxic
        self.lengths = None

    def __getstate__(self):
        return {"ordinary": self.ordinary, "toxic": self.toxic, "lengths": None}  # compressors stay in their process

    def __call__(self, body: str) -> np.ndarray:
        if self.lengths is None:
            self.lengths = compressor(self.ordinary), compressor(self.toxic + self.ordinary)
        plain, marked = self.lengths
        filler = self.ordinary[-40:]  # zstandard stores very short input as it is
        found = np.zeros(GAINS, np.int64)
        for window in windows(split_words(body)):
            data = filler + window
            found[min(max(plain(data) - marked(data), 0), GAINS - 1)] += 1
        return found


def count_phrases(texts: DataFrame, known: frozenset[str] | None = None) -> DataFrame:
    """``phrase`` and the number ``n`` of texts that hold it; beside single words only ``known`` ones, if given."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for body in batch["text"]:
                words = split_words(body)
                counts.update(phrases(words) if known is None else set(words) | (known & phrases(words)))
            yield pd.DataFrame({"phrase": list(counts.keys()), "n": list(counts.values())})

    return texts.mapInPandas(count, "phrase string, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def learn_dictionaries(texts: DataFrame) -> tuple[bytes, bytes]:
    """Dictionary contents, learned from ``text`` and ``label``: ordinary text's common words, and toxic phrases.

    Copies of a text count once. A phrase marks toxic text if it stands in three toxic texts
    and one of fifty at least, and its share of toxic texts is over 50 times its share of ordinary ones;
    longer phrases around a marking one add nothing. The commonest come last, where
    zstandard reaches them most cheaply.
    """
    texts = texts.select("text", "label").distinct()
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    n, m = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    toxic = {r.phrase: r.n for r in count_phrases(texts.where("label = 1")).where(F.col("n") >= max(3, m / 50)).collect()}
    counts = stored(count_phrases(texts.where("label = 0"), frozenset(toxic)), "phrases")
    known = texts.sparkSession.createDataFrame([(p,) for p in toxic], "phrase string")
    ordinary = {r.phrase: r.n for r in counts.join(known, "phrase").collect()}
    odds = {p: np.log((c + 0.5) / m) - np.log((ordinary.get(p, 0) + 0.5) / n) for p, c in toxic.items()}
    marks = {p for p in odds if odds[p] > np.log(50)}

    def is_new(phrase: str) -> bool:
        words = phrase.split()
        parts = (" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1) if j - i < len(words))
        return marks.isdisjoint(parts)

    common = [r.phrase for r in counts.where(~F.col("phrase").contains(" ")).orderBy(F.desc("n"), "phrase").limit(3000).collect()]
    join = lambda found: f" {'  '.join(found)} ".encode()[-DICTIONARY_BYTES:]
    return (join([w for w in common if odds.get(w, 0) < 1][::-1]).rjust(40),
            join(sorted(filter(is_new, marks), key=lambda p: (toxic[p], p))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 20_000):
    """Learn from at most ``rows`` labelled documents; returns a column function from text to score."""
    train = stored(labelled_sample(docs, labels, label, rows)
                   .select("text", "label", (fold(F.col("doc_id"), 4) != 0).alias("first")), "labelled")
    gains = Gains(*learn_dictionaries(train.where("first")))
    count = F.pandas_udf(lambda s: s.map(lambda body: gains(body).tolist()), "array<long>")
    seen = train.where("not first").select("label", count("text").alias("gains")).collect()
    y, found = np.array([r.label for r in seen], float), np.array([r.gains for r in seen], float).reshape(-1, GAINS)
    # evidence of a gain: how much more frequent it is in toxic texts; a gain never seen counts as the next lower one
    toxic, whole = found[y == 1].sum(0), found.sum(0)
    share = (toxic.sum() + 0.5) / (whole.sum() + 1)
    with_prior = (toxic + share) / (whole + 1)
    evidence = np.log(with_prior / (1 - with_prior)) - np.log(share / (1 - share))
    evidence[0] = 0
    evidence = np.maximum.accumulate(evidence)

    def strength(found: np.ndarray) -> np.ndarray:
        return found @ evidence / np.sqrt(found.sum(1) + 1)

    z = strength(found)
    shift = np.log(CUT / (1 - CUT)) - (best_cut(z, y, balanced=False) if len(np.unique(y)) == 2 else 5.0)

    def score(s: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-strength(np.array([gains(body) for body in s]).reshape(-1, GAINS)) - shift)))

    return F.pandas_udf(score, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every document; labels of the ``held_out`` fold are never read.

    Null counts as the empty text, which gets the lowest score. Rows repeat as they do in
    ``docs``, other columns are ignored, and without toxic labels nothing is toxic.
    """
    score = fit_toxicity(docs, labels.where(fold(F.col("doc_id"), folds) != held_out))
    return (docs.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                        score(text()).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
