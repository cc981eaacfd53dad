"""Document scores from a masked language model.

A small network predicts each word from the two words before and the two after it. It is
trained in numpy on the whole corpus: every task trains on its own documents, and the
tasks' weights are averaged. A document's score is the sum of the log probabilities of its
words, each given both sides.

Every word of the corpus has a probability of its own. The network knows the frequent words,
and more of them the larger the corpus is; it first predicts a group of words, then the word
within the group, so the cost of a word grows with the root of their number only. The other
words lie in hash buckets that the network predicts like words. Such a word's probability is
that of its bucket times the word's share of the bucket, from counts over all documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm.common import read, slices, stored, text

LEAST_SIDE = 32
RARE = 32
SIDE = 2
WIDTH, HIDDEN = 16, 32
BATCH = 4096
KNOWN = 1 << 17
COUNTED = 1 << 19
SLICE_BYTES = 1_000_000  # of text that is held as single words at a time
SUMS = 16  # tasks that add up learned weights before the driver does


class Numbers(dict):
    """Numbers of the known words; other words are numbered after them by hash bucket."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + zlib.crc32(word) % RARE


@dataclass
class Vocabulary:
    """The network has ``side`` groups of ``side`` ids: frequent words, then the buckets.

    ``ids`` and ``log_shares`` give, by a word's number, its id and the log of its share of
    that id. For words that are not known, the log of their count is still to be added.
    """

    numbers: Numbers
    ids: np.ndarray
    log_shares: np.ndarray
    side: int


def shapes(side: int) -> dict[str, tuple[int, ...]]:
    return {"embed": (side * side + 1, WIDTH), "inner": (2 * SIDE * WIDTH, HIDDEN), "inner_bias": (HIDDEN,), "group": (HIDDEN, side),
            "group_bias": (side,), "member": (side, HIDDEN, side), "member_bias": (side, side)}


def views(weights: np.ndarray, side: int) -> dict[str, np.ndarray]:
    """The network's matrices as views of one flat array."""
    out, at = {}, 0
    for name, shape in shapes(side).items():
        size = int(np.prod(shape))
        out[name] = weights[at:at + size].reshape(shape)
        at += size
    return out


def initial_weights(side: int) -> np.ndarray:
    size = sum(int(np.prod(s)) for s in shapes(side).values())
    return np.random.default_rng(7).normal(0, 0.1, size).astype(np.float32)


def split_words(body: str) -> list[bytes]:
    return body.encode().lower().split()


def layout(texts: list[list[bytes]], words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids of all texts with padding between them, the places of the words, and the words' numbers."""
    lengths = np.array([len(t) for t in texts], np.int64)
    numbers = np.fromiter(map(words.numbers.__getitem__, chain.from_iterable(texts)), np.int32, int(lengths.sum()))
    places = np.arange(len(numbers)) + SIDE * (np.repeat(np.arange(len(texts)), lengths) + 1)
    ids = np.full(len(numbers) + SIDE * (len(texts) + 1), words.side ** 2, np.int32)
    ids[places] = words.ids[numbers]
    return ids, places, numbers


def _softmax(logits: np.ndarray) -> np.ndarray:
    # numpy reduces short rows slowly: take the maximum down the columns of the transpose, and the sum as a product
    e = np.exp(logits - logits.T.copy().max(0)[:, None])
    return e / (e @ np.ones(e.shape[1], e.dtype))[:, None]


def _forward(w: dict, ids: np.ndarray, at: np.ndarray):
    """Batch sorted by the group of its words: contexts, inputs, hidden layer, group odds, groups and their ranges."""
    side = len(w["group_bias"])
    at = at[np.argsort((ids[at] // side).astype(np.int16), kind="stable")]
    context = ids[at[:, None] + [o for o in range(-SIDE, SIDE + 1) if o]]
    x = np.take(w["embed"], context, axis=0).reshape(len(at), -1)
    hidden = np.tanh(x @ w["inner"] + w["inner_bias"])
    groups = ids[at] // side
    bounds = np.searchsorted(groups, np.arange(side + 1))
    return at, context, x, hidden, _softmax(hidden @ w["group"] + w["group_bias"]), groups, bounds


def _members(w: dict, hidden: np.ndarray, groups: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Odds of all words of each row's group."""
    logits = w["member_bias"][groups]
    for g in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[g], bounds[g + 1])
        logits[part] += hidden[part] @ w["member"][g]
    return _softmax(logits)


def log_probabilities(weights: np.ndarray, side: int, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log probability of the id at each place, given its neighbours."""
    w, out = views(weights, side), np.zeros(len(ids))
    for i in range(0, len(places), BATCH):
        at, _, _, hidden, odds, groups, bounds = _forward(w, ids, places[i:i + BATCH])
        row = np.arange(len(at))
        own = odds[row, groups] * _members(w, hidden, groups, bounds)[row, ids[at] % side]
        out[at] = np.log(np.maximum(own, 1e-30))
    return out[places]


def train(weights: np.ndarray, side: int, scale: np.ndarray, ids: np.ndarray, places: np.ndarray, rate: float = 0.05) -> None:
    """One pass of Adagrad over the words at ``places``, changing ``weights`` and ``scale`` in place."""
    w, gradient, change = views(weights, side), np.zeros_like(weights), np.empty_like(weights)
    d = views(gradient, side)
    for i in range(0, len(places), BATCH):
        gradient[:] = 0
        at, context, x, hidden, odds, groups, bounds = _forward(w, ids, places[i:i + BATCH])
        row, members = np.arange(len(at)), _members(w, hidden, groups, bounds)
        odds[row, groups] -= 1
        members[row, ids[at] % side] -= 1
        d["group"][:], d["group_bias"][:] = hidden.T @ odds, odds.sum(0)
        back = odds @ w["group"].T
        for g in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[g], bounds[g + 1])
            p = members[part]
            d["member"][g], d["member_bias"][g] = hidden[part].T @ p, p.sum(0)
            back[part] += p @ w["member"][g].T
        back *= 1 - hidden * hidden
        d["inner"][:], d["inner_bias"][:] = x.T @ back, back.sum(0)
        order = np.argsort(context.astype(np.min_scalar_type(side * side)), axis=None, kind="stable")  # up to 16 bits: radix sort
        found = context.ravel()[order]
        start = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        d["embed"][found[start]] = np.add.reduceat(np.take((back @ w["inner"].T).reshape(-1, WIDTH), order, axis=0), start)
        gradient /= len(at)
        np.multiply(gradient, gradient, out=change)
        scale += change
        np.sqrt(scale, out=change)
        change += 1e-6
        np.divide(gradient, change, out=change)
        change *= rate
        weights -= change


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for body in batch.column(0):
                counts.update(split_words(body.as_py()))
                if len(counts) > COUNTED:
                    yield table()
                    counts.clear()
        yield table()

    return docs.select(text().alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, known: int = KNOWN) -> Vocabulary:
    """The vocabulary for a corpus with these word counts; at most ``known`` words are held in memory.

    The network gets the words seen at least half as often as the root of the corpus's
    length, and as many more as fill its groups.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    total = int((sizes["n"] * sizes["words"]).sum())
    frequent = int(sizes["words"][sizes["n"] >= math.sqrt(total) / 2].sum())
    side = max(LEAST_SIDE, math.ceil(math.sqrt(frequent + RARE)))
    held = sizes["n"][sizes["words"].cumsum() <= known]
    top = counts.where(F.col("n") >= int(held.min())).collect() if len(held) else []
    top.sort(key=lambda r: (-r.n, r.word))
    own = min(len(top), side * side - RARE)

    in_bucket = np.zeros(RARE)
    for r in counts.groupBy((F.crc32("word") % RARE).alias("bucket")).agg(F.sum("n").alias("n")).collect():
        in_bucket[r.bucket] = r.n
    buckets = np.array([zlib.crc32(r.word) % RARE for r in top] + list(range(RARE)))
    seen = np.array([r.n for r in top] + [1] * RARE, float)
    np.subtract.at(in_bucket, buckets[:own], seen[:own])
    log_shares = np.log(seen / np.maximum(in_bucket, 1)[buckets])
    log_shares[:own] = 0
    ids = side * side - RARE + buckets
    ids[:own] = np.arange(own)
    return Vocabulary(Numbers({bytes(r.word): i for i, r in enumerate(top)}), ids.astype(np.int32), log_shares, side)


def fit(docs: DataFrame, words: Vocabulary) -> np.ndarray:
    """Weights learned from every document, each in one of two rounds.

    An eighth of the texts, chosen by hash, gives all tasks a common start for the rest. A
    task's weights are one packed row; a few tasks add them up, and the driver adds those sums.
    """
    schema, names = "weights binary, words long", ["weights", "words"]
    row = lambda total, seen: pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([seen], pa.int64())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(len(weights)), 0
        for batch in batches:
            for packed, n in zip(*batch.columns):
                total += np.frombuffer(packed.as_py())
                seen += n.as_py()
        yield row(total, seen)

    weights = initial_weights(words.side)
    rows = docs.select(text().alias("text"))
    first = F.pmod(F.xxhash64("text"), F.lit(8)) == 0
    for part in (rows.where(first), rows.where(~first)):
        start = weights

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, scale, seen = start.copy(), np.full_like(start, 1e-4), 0
            for batch in batches:
                for bodies in slices(batch.column(0), SLICE_BYTES):
                    ids, places, _ = layout([split_words(body) for body in bodies.to_pylist()], words)
                    train(own, words.side, scale, ids, places)
                    seen += len(places)
            if seen:
                yield row(own.astype(float) * seen, seen)

        sums = part.mapInArrow(learn, schema).repartition(SUMS).mapInArrow(add, schema).collect()
        if seen := sum(r.words for r in sums):
            weights = (sum(np.frombuffer(r.weights) for r in sums) / seen).astype(np.float32)
    return weights


def score_documents(docs: DataFrame, known: int = KNOWN) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` of every row of ``docs``.

    Texts without words (null, empty, blank) have log likelihood 0 and no mean. Rows repeat
    as they do in ``docs``; other columns are ignored. Counts of words beyond the ``known``
    most frequent are joined from a table.
    """
    counts = stored(count_words(docs), "words")
    words = vocabulary(counts, known)
    weights = fit(docs, words)

    def scores(bodies: pa.Array) -> pa.Array:
        texts = [split_words(body) for body in bodies.to_pylist()]
        ids, places, numbers = layout(texts, words)
        lengths = np.array([len(t) for t in texts], np.int64)
        logs = log_probabilities(weights, words.side, ids, places) + words.log_shares[numbers]
        ends = np.cumsum(lengths)
        others = [[t[i] for i in np.flatnonzero(numbers[end - len(t):end] >= len(words.numbers))] for t, end in zip(texts, ends)]
        sums = np.bincount(np.repeat(np.arange(len(texts)), lengths), logs, len(texts)).astype(float)
        return pa.StructArray.from_arrays([pa.array(lengths), pa.array(others, pa.list_(pa.binary())), pa.array(sums)],
                                          ["n_words", "others", "log_likelihood"])

    @F.arrow_udf("n_words long, others array<binary>, log_likelihood double")
    def score(bodies: pa.Array) -> pa.Array:
        return pa.chunked_array([scores(part) for part in slices(bodies, SLICE_BYTES)]).combine_chunks()

    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", score(text()).alias("s"))
                    .select("row", "doc_id", "s.*"), "scores")
    # the log of a count of one is zero
    rest = (scored.select("row", F.explode("others").alias("word")).join(counts.where("n > 1"), "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("rest")))
    whole = F.col("log_likelihood") + F.coalesce("rest", F.lit(0.0))
    return (scored.join(rest, "row", "left").select("doc_id", "n_words", whole.alias("log_likelihood"),
                                                    F.when(F.col("n_words") > 0, whole / F.col("n_words")).alias("mean_log_likelihood")))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document."""
    return score_documents(read(spark, tables_dir, "documents"))
