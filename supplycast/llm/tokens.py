"""BPE encoding and decoding through a table of distinct words.

Documents are read in chunks. A chunk lists its distinct words once and notes for each
document which of them stand where. The lists are dealt out by a hash of the word, so every
distinct word of the corpus reaches one task, which encodes it once. The ids return to each
chunk by the word's position in its list, and the documents' ids follow from the notes.
Decoding joins the ids to the table of pieces. Only packed word lists, ids and notes are
shuffled, never one row per word of text.

The input must be a stored table (or checkpointed), so that a task that runs again reads
the same rows in the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from supplycast.llm.byte_bpe import Encoder, load_vocabulary, units, vocabulary_path
from supplycast.llm.common import read, text

CHUNK_CHARS = 24_000_000


def packed(column: pa.Array) -> bytes:
    """A column as compressed bytes."""
    batch, out = pa.RecordBatch.from_arrays([column], ["x"]), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_all().column(0).combine_chunks()


def _chunks(batches: Iterator[pa.RecordBatch], special: dict, buckets: int) -> Iterator[tuple]:
    """This task's documents in chunks: chunk, document ids, distinct words and their buckets in
    order of the bucket, and per document the places of its words in that order."""
    part, count = TaskContext.get().partitionId(), 0
    doc_ids, seen, refs, size = [], {}, [], 0

    def chunk() -> tuple:
        words = list(seen)
        bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int32, len(words))
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(words), np.int32)
        place[order] = np.arange(len(words), dtype=np.int32)
        return (part << 32) + count, doc_ids, [words[i] for i in order], bucket[order], [place[r] for r in refs]

    for batch in batches:
        for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
            body = body.as_py()
            found = units(body, special)
            refs.append(np.fromiter([seen.setdefault(u, len(seen)) for u in found], np.int32, len(found)))
            doc_ids.append(doc_id)
            size += len(body)
            if size >= CHUNK_CHARS:
                yield chunk()
                doc_ids, seen, refs, size, count = [], {}, [], 0, count + 1
    if doc_ids:
        yield chunk()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, token ``ids`` and ``decoded`` text of every row of ``docs``.

    ``vocabulary`` is a byte-level BPE file; special tokens in a text count as such. Null
    counts as the empty text, which has no ids. Ids of documents may repeat or be null;
    other columns are ignored.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType
    vocab = spark.sparkContext.broadcast(load_vocabulary(vocabulary))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, id_type = docs.select("doc_id", text().alias("text")), to_arrow_type(kind)

    def word_lists(batches):
        for chunk, _, words, bucket, _ in _chunks(batches, vocab.value[1], buckets):
            column, bounds = pa.array(words, pa.string()), np.searchsorted(bucket, np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                data = packed(column.slice(bounds[b], bounds[b + 1] - bounds[b]))
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([chunk], pa.int64()), pa.array([data])],
                                                 ["bucket", "chunk", "words"])

    def notes(batches):
        for chunk, doc_ids, _, _, refs in _chunks(batches, vocab.value[1], buckets):
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int64()), pa.array([packed(pa.array(doc_ids, id_type))]),
                 pa.array([packed(pa.array([len(r) for r in refs], pa.int64()))]), pa.array([packed(pa.array(np.concatenate(refs)))])],
                ["chunk", "doc_ids", "lengths", "refs"])

    def encode(batches):
        encoder = Encoder(*vocab.value)
        for batch in batches:
            for bucket, chunk, words in zip(*(c.to_pylist() for c in batch.columns)):
                found = [encoder.cached_ids(w) for w in unpacked(words).to_pylist()]
                offsets = np.r_[0, np.cumsum([len(x) // 4 for x in found])].astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([chunk], pa.int64()), pa.array([packed(ids)])],
                                                 ["bucket", "chunk", "ids"])

    def assemble(noted: pa.Table, encoded: pa.Table) -> pa.Table:
        row = noted.to_pylist()[0]
        lists = [unpacked(x) for x in encoded.sort_by("bucket")["ids"].to_pylist()]
        words = pa.concat_arrays(lists or [pa.array([], pa.list_(pa.int32()))]).take(unpacked(row["refs"]))
        starts = np.r_[0, np.cumsum(unpacked(row["lengths"]).to_numpy())]
        ends = np.r_[0, np.cumsum(words.value_lengths().to_numpy())].astype(np.int64)[starts]
        ids = words.flatten()
        ranks, special = vocab.value
        pieces = np.full(1 + max([*ranks.values(), *special.values()]), b"", object)
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            pieces[i] = piece
        spelled = pa.array(pieces, pa.large_binary()).take(ids)
        at = np.frombuffer(spelled.buffers()[1], np.int64)[:len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
        decoded = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(at[ends].tobytes()), spelled.buffers()[2]])
        return pa.table({"doc_id": unpacked(row["doc_ids"]), "ids": pa.ListArray.from_arrays(ends.astype(np.int32), ids),
                         "decoded": decoded.cast(pa.string())})

    encoded = (rows.mapInArrow(word_lists, "bucket int, chunk long, words binary").repartition("bucket")
               .mapInArrow(encode, "bucket int, chunk long, ids binary"))
    noted = rows.mapInArrow(notes, "chunk long, doc_ids binary, lengths binary, refs binary")
    return noted.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        assemble, f"doc_id {kind.simpleString()}, ids array<int>, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read(spark, tables_dir, "documents"), vocabulary_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
