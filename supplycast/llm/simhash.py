"""Near duplicates by SimHash fingerprints and a Gray-ordered hierarchical index.

Two fingerprints that differ in at most d bits agree on at least two of d + 2 blocks of
bits, so only fingerprints that share two blocks are compared. Within such a bucket the
fingerprints are sorted by their rank in the Gray code, which puts similar ones next to
each other. Runs of neighbours form nodes that hold the bits all their members share; a
search adds up the differences from the top and leaves a whole node out as soon as they
exceed d.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm.common import read, stored, text, without_copies
from supplycast.llm.components import components

FAN = 8
BUCKET = 50_000
PAIRS_AT_ONCE = 4_000_000


def fingerprint(body: str, width: int = 4) -> int:
    """SimHash over the text's shingles of ``width`` words; 0 for a text without words."""
    words = body.encode().lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - width + 1), np.zeros(64, np.int64)
    for i in range(0, total, 65_536):
        part = words[i:min(i + 65_536, total) + width - 1]
        shingles = map(b" ".join, zip(*(part[j:] for j in range(width)))) if len(words) >= width else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _levels(bucket: np.ndarray, codes: np.ndarray) -> list[tuple]:
    """Index over sorted codes, leaves first: per node its first child, shared bits, their values and last leaf."""
    start = np.arange(len(codes))
    levels = [(start, np.full(len(codes), ~np.uint64(0)), codes, start)]
    both, either, last = codes, codes, start
    while len(bucket) > len(np.unique(bucket)):
        new = np.r_[True, bucket[1:] != bucket[:-1]]
        place = np.arange(len(bucket)) - np.maximum.accumulate(np.where(new, np.arange(len(bucket)), 0))
        start = np.flatnonzero(place % FAN == 0)
        both, either = np.bitwise_and.reduceat(both, start), np.bitwise_or.reduceat(either, start)
        last = last[np.r_[start[1:], len(last)] - 1]
        levels.append((start, ~(both ^ either), both, last))
        bucket = bucket[start]
    return levels


def close_pairs(bucket: np.ndarray, codes: np.ndarray, bits: int):
    """Yield arrays of row pairs of one bucket whose codes differ in at most ``bits`` bits.

    Rows are sorted by bucket and Gray rank.
    """
    levels = _levels(bucket, codes)
    new = np.r_[True, bucket[1:] != bucket[:-1]]
    root, sizes = np.cumsum(new) - 1, np.bincount(np.cumsum(new) - 1)
    cost = np.cumsum(sizes[root])
    for part in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(cost // PAIRS_AT_ONCE)) + 1):
        row, node = part, root[part]
        known, apart = np.zeros(len(row), np.uint64), np.zeros(len(row), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            _, shared, values, last = levels[depth]
            apart = apart + np.bitwise_count((codes[row] ^ values[node]) & shared[node] & ~known)
            keep = (apart <= bits) & (last[node] > row)
            row, node, apart = row[keep], node[keep], apart[keep]
            if depth:
                first, below = levels[depth][0], len(levels[depth - 1][0])
                begin, end = first[node], np.r_[first, below][node + 1]
                count, known = end - begin, shared[node]
                at = np.repeat(begin - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                row, known, apart, node = np.repeat(row, count), np.repeat(known, count), np.repeat(apart, count), at
        if len(row):
            yield row, node


def spanning_links(bucket: np.ndarray, codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same codes as all close pairs do, at most one per row."""
    label = np.arange(len(codes))
    for a, b in close_pairs(bucket, codes, bits):
        while True:
            low = np.minimum(label[a], label[b])
            if (label[a] == low).all() and (label[b] == low).all():
                break
            for side in (a, b):
                np.minimum.at(label, label[side], low)
            while (label[label] != label).any():
                label = label[label]
    moved = np.flatnonzero(label != np.arange(len(codes)))
    return codes[moved], codes[label[moved]]


def _buckets(codes: DataFrame, bits: int) -> DataFrame:
    """Every code in the buckets of all pairs of blocks; very large buckets as pairs of slices."""
    cuts = np.linspace(0, 64, bits + 3).astype(int)
    masks = [sum(1 << b for i in pair for b in range(cuts[i], cuts[i + 1])) for pair in combinations(range(bits + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("code").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)
    ])).alias("k")).select("code", "k.*")
    large = (keyed.groupBy("blocks", "value").count().where(F.col("count") > BUCKET)
             .select("blocks", "value", F.ceil(F.col("count") / BUCKET).alias("slices")))
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("code"), slices)
    return (keyed.join(large, ["blocks", "value"], "left")
            .select("code", "blocks", "value", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("other"))
            .select("code", F.xxhash64("blocks", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))


def near_duplicates(docs: DataFrame, width: int = 4, bits: int = 4) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (``doc_id``, ``text``).

    Rows whose fingerprints differ in at most ``bits`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` that links reach. Texts without words (null, empty, blank)
    share fingerprint zero. Rows with a null id link others, but never name a component.
    Other columns are ignored.
    """
    signed = F.pandas_udf(lambda s: pd.Series(np.array([fingerprint(t, width) for t in s], "<u8").view("<i8")), "long")
    marked = stored(docs.select("doc_id", signed(text()).alias("code")), "fingerprints")
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("first"))

    def search(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            buckets = table["bucket"].to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            rest = table.slice(whole)
            yield from links(table.slice(0, whole))
        if rest is not None:
            yield from links(rest)

    def links(table: pa.Table):
        if table.num_rows < 2:
            return
        bucket, code = table["bucket"].to_numpy(), table["code"].to_numpy().view("<u8")
        order = np.lexsort((gray_rank(code), bucket))
        a, b = spanning_links(bucket[order], code[order], bits)
        yield pa.RecordBatch.from_arrays([pa.array(a.view("<i8")), pa.array(b.view("<i8"))], ["a", "b"])

    found = (_buckets(codes.select("code"), bits).repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(search, "a long, b long"))
    linked = components(found)
    named = codes.join(linked, codes["code"] == linked["node"], "left").select(
        "code", "first", F.coalesce("component", "code").alias("component"))
    named = stored(named, "components")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    reached = stored(named.join(smallest, "component").select("code", "component_id"), "components")
    return marked.join(reached, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash component of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each component."""
    return without_copies(docs, lambda rows: near_duplicates(rows).where(F.col("doc_id") != F.col("component_id")))
