"""Exact deduplication of whole texts, in DataFrame operations only.

Texts are grouped by a 128-bit hash together with the text itself, so Spark compares the
bytes of all texts whose hashes agree and two different texts never share a group. Copies
are combined before the shuffle: however many copies a text has, each task sends one row
for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm.common import read, text, without_copies

# runs of white space that are not already a single space
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(column: Column) -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(column, UNEVEN_SPACE, " ")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the group of its text.

    ``keep_id`` is the smallest ``doc_id`` with an equal text, ``kept`` marks its row.
    Null counts as the empty text, and all empty texts are equal. A null ``doc_id`` stays
    only if no copy has an id. Rows that repeat id and text are each marked kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", normalised(text()).alias("body"))
    groups = (rows.groupBy(digest(F.col("body")).alias("hash"), "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    keyed = rows.select("doc_id", digest(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    return (keyed.join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-copy group of every document."""
    return exact_duplicates(read(spark, tables_dir, "documents"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies: one document of each text stays, with all its columns."""
    return without_copies(docs, lambda rows: exact_duplicates(rows).where(~F.col("kept")))
