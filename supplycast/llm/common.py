"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.session import shared_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: later jobs, and recomputation after a lost executor, start from
    the files.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(bodies: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts, each of about ``size`` bytes or a single longer text.

    An empty array is its own only part.
    """
    ends, start = np.cumsum(pc.binary_length(bodies).to_numpy()), 0
    if not len(bodies):
        yield bodies
    while start < len(bodies):
        stop = max(start + 1, int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), "right")))
        yield bodies.slice(start, stop - start)
        start = stop


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def without_copies(docs: DataFrame, copies: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``copies`` does not return.

    ``copies`` gets the texts with a ``doc_id`` that no two rows share. It sorts like the
    document's own id, null last, so rows are told apart also where ids repeat or are missing.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])  # no helper column can clash with its fields
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole.alias("doc")), "rows")
    key = F.struct(F.col("doc.doc_id").isNull().alias("missing"), "doc.doc_id", "row")
    gone = copies(rows.select(key.alias("doc_id"), "doc.text")).select("doc_id.row")
    return rows.join(gone, "row", "left_anti").select("doc.*")
