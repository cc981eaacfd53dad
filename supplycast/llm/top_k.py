"""Exact top-k inner-product search by branch and bound over dimension blocks.

Vectors are kept in blocks, stored dimension by dimension. A query's scores against a
block grow one group of dimensions at a time. What the remaining dimensions can still add
is at most the product of the two remaining norms; candidates that cannot reach the
query's k-th best score so far are dropped and the rest compacted.

Every pair of a query block and a candidate block is one unit of work that Spark places
freely, so no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycast.llm.common import read

DIMENSIONS = 16


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Yield (query id, ids, scores) of each query's k best of one block. ``vectors`` is dimensions x rows."""
    order = np.argsort(ids, kind="stable")  # so that the first of equal scores has the smallest id
    vectors, ids = np.ascontiguousarray(vectors[:, order]), ids[order]
    size, n = vectors.shape
    cuts = [*range(0, size, DIMENSIONS), size]
    rest = lambda m: [np.sqrt(np.square(m[c:], dtype=np.float64).sum(0)) for c in cuts]
    left_v, left_q = rest(vectors), rest(queries.T)
    norms = np.argsort(-left_v[0], kind="stable")[:4 * k]  # long vectors give an early bound
    floors = queries @ vectors[:, norms]
    first = queries[:, :cuts[1]] @ vectors[:cuts[1]] if size else np.zeros((len(queries), n))
    for i, query_id in enumerate(query_ids):
        own = ids[norms] != query_id
        known = floors[i][own]
        floor = np.partition(known, -k)[-k] if len(known) >= k else -np.inf
        scores = first[i]
        live = np.flatnonzero((scores + left_q[1][i] * left_v[1] * (1 + 1e-9) + 1e-6 >= floor) & (ids != query_id)) \
            if size else np.flatnonzero(ids != query_id)
        scores = scores[live]
        for b in range(1, len(cuts) - 1):
            scores = scores + queries[i, cuts[b]:cuts[b + 1]] @ vectors[cuts[b]:cuts[b + 1], live]
            keep = scores + left_q[b + 1][i] * left_v[b + 1][live] * (1 + 1e-9) + 1e-6 >= floor
            live, scores = live[keep], scores[keep]
        if len(live) > k:
            kth = np.partition(scores, -k)[-k]
            above, ties = np.flatnonzero(scores > kth), np.flatnonzero(scores == kth)
            best = np.concatenate([above, ties[:k - len(above)]])
            live, scores = live[best], scores[best]
        yield query_id, ids[live], scores


def nearest(vectors: DataFrame, is_query, k: int = 20, block: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query row with all rows but its own.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of whole numbers as doubles);
    ``is_query`` is a condition on ``vec_id``. Ties go to the smaller id. Rows with a null
    id, a null vector or null or non-finite components take no part; shorter vectors count
    as padded with zeros, and all rows with the query's id are its own. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad).select("vec_id", "vector")
    size, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0

    def pack(batches):
        slot = TaskContext.get().partitionId()
        for batch in batches:
            for i in range(0, batch.num_rows, block):
                part = batch.slice(i, block)
                m = np.zeros((width, part.num_rows))
                for j, v in enumerate(part.column(1)):
                    m[:len(v.values), j] = v.values
                kind = "<f8" if np.abs(m).max(initial=0) > 30000 else "<i2"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([slot]), pa.array([part.column(0).to_numpy().astype("<i8").tobytes()], pa.binary()),
                     pa.array([m.astype(kind).tobytes()], pa.binary())], ["slot", "ids", "dims"])

    def blocks(df: DataFrame, slots: int) -> DataFrame:
        return df.repartition(slots).mapInArrow(pack, "slot long, ids binary, dims binary")

    asked = rows.where(is_query)
    slots = max(1, -(-size // block))
    q = blocks(asked, max(1, -(-asked.count() // block))).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"),
        F.col("ids").alias("q_ids"), F.col("dims").alias("q_dims"))
    pairs = q.join(blocks(rows, slots), "slot")

    def unpack(ids, dims) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(ids, "<i8")
        m = np.frombuffer(dims, "<i2" if len(dims) == 2 * width * len(ids) else "<f8").reshape(width, len(ids))
        return ids, m

    def search(batches):
        for batch in batches:
            for r in batch.to_pylist():
                (q_ids, qm), (ids, m) = unpack(r["q_ids"], r["q_dims"]), unpack(r["ids"], r["dims"])
                most = float(np.abs(qm).max(initial=0)) * float(np.abs(m).max(initial=0)) * width
                kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
                found = list(_search(np.ascontiguousarray(qm.T.astype(kind)), q_ids, m.astype(kind), ids, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.full(len(i), q, np.int64) for q, i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64), pa.int64())],
                    ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest embeddings of every twentieth one, by the inner product of components in 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read(spark, tables_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
