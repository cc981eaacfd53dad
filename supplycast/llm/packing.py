"""Packing documents into training sequences with a controlled mixture of sources.

Each source is a queue of documents. A window is a batch of sequences that all sources
fill in turn, each up to its share of the tokens. What a share leaves over as a fraction
of a token is carried to the next window, so the mixture stays on target however long the
queues are. Because shares are fixed, the window of every token follows from its place in
its queue: windows need not be filled one after the other, and deficits carry over
between partitions without any task waiting for another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycast.llm.byte_bpe import Encoder, load_vocabulary, vocabulary_path
from supplycast.llm.common import read, stored, text

SEQUENCE = 1024
WINDOW_SEQUENCES = 256
GROUP = 4096


def running_total(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """``df`` with the total of ``value`` over earlier rows of the same keys, in order of the whole number ``order``.

    Totals of groups of consecutive numbers come first, so no task sees all rows of a key.
    """
    groups = df.groupBy(*keys, F.floor(F.col(order) / GROUP).alias("_group")).agg(F.sum(value).alias("_sum"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = groups.groupBy(*keys, F.floor(F.col("_group") / GROUP).alias("_block")).agg(F.sum("_sum").alias("_all"))
    earlier = lambda column, parts, by: F.coalesce(F.sum(column).over(
        Window.partitionBy(*parts).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    key = keys or [F.lit(0)]
    blocks = blocks.select(*keys, "_block", earlier("_all", key, "_block").alias("_far"))
    groups = (groups.withColumn("_block", F.floor(F.col("_group") / GROUP)).join(blocks, [*keys, "_block"])
              .select(*keys, "_group", (F.col("_far") + earlier("_sum", [*keys, "_block"], "_group")).alias("_near")))
    return (df.withColumn("_group", F.floor(F.col(order) / GROUP)).join(groups, [*keys, "_group"])
            .withColumn(name, F.col("_near") + earlier(value, [*keys, "_group"], order)).drop("_group", "_near"))


def pack(docs: DataFrame, vocabulary: str, shares: dict[str, float] | None = None, end_id: int = 0,
         sequence: int = SEQUENCE, window: int = SEQUENCE * WINDOW_SEQUENCES) -> DataFrame:
    """Pieces of all documents in sequences of ``sequence`` tokens; only the last is not full.

    ``docs`` has ``doc_id``, ``text`` and ``source``. A document's tokens are its BPE ids and
    ``end_id``. ``shares`` gives the sources' target shares of each window; without it, each
    source's share is its share of all tokens, so that all queues end together. A source
    not in ``shares`` shares alike with the largest. When a queue has ended, later windows
    hold the others in their proportions.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``source``. ``ids``
    holds the piece's token ids as little-endian unsigned 32-bit integers; a sequence is its
    pieces' ids in order of ``offset``.
    Null text counts as empty (one token), a null source is a queue of its own, and rows
    with equal or null ids are packed one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocab = spark.sparkContext.broadcast(load_vocabulary(vocabulary))
    end, state = np.array([end_id], "<u4").tobytes(), {}

    def ids_of(bodies: pd.Series) -> pd.Series:
        if not state:
            state["encoder"] = Encoder(*vocab.value)
        return bodies.map(lambda body: state["encoder"].ids(body) + end)

    source = F.coalesce(F.col("source"), F.lit("")) if "source" in docs.columns else F.lit("")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", source.alias("source"),
                       F.pandas_udf(ids_of, "binary")(text()).alias("ids"))
    tokens = stored(rows.withColumn("n", (F.octet_length("ids") / 4).cast("long")), "tokens")
    queues = running_total(tokens.select("row", "source", "n"), ["source"], "row", "n", "first")

    totals = tokens.groupBy("source").agg(F.sum("n").alias("total"))
    whole = tokens.agg(F.sum("n")).first()[0] or 0
    if shares is None:
        # tokens k * windows / total: the window number grows by one with each share
        per_window = F.col("total") / F.lit(max(1, -(-whole // window)))
    else:
        weight, most = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), max(shares.values())
        per_window = F.greatest(F.coalesce(weight[F.col("source")], F.lit(most)) * window / sum(shares.values()), F.lit(1e-3))
    quota = F.broadcast(totals.select("source", per_window.alias("quota"))) if shares else totals.select("source", per_window.alias("quota"))

    # a document's tokens first .. first + n of its queue, cut where a window ends
    begins = lambda w: F.ceil(w * F.col("quota") - 1e-6).cast("long")
    in_window = (queues.join(quota, "source")
                 .withColumn("w", F.explode(F.sequence(F.greatest(F.floor(F.col("first") / F.col("quota")).cast("long") - 1, F.lit(0)),
                                                       F.floor((F.col("first") + F.col("n")) / F.col("quota")).cast("long") + 1)))
                 .withColumn("from", F.greatest("first", begins(F.col("w"))))
                 .withColumn("to", F.least(F.col("first") + F.col("n"), begins(F.col("w") + 1))).where("from < to")
                 .select("row", "source", "w", (F.col("from") - F.col("first")).alias("start"),
                         (F.col("to") - F.col("from")).alias("length"), (F.col("from") - begins(F.col("w"))).alias("within")))
    in_window = stored(in_window, "windows")
    parts = in_window.groupBy("w", "source").agg(F.sum("length").alias("size"))
    turn = parts.withColumn("ahead", F.coalesce(F.sum("size").over(
        Window.partitionBy("w").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    window_at = running_total(parts.groupBy("w").agg(F.sum("size").alias("size")), [], "w", "size", "base").select("w", "base")
    placed = in_window.join(stored(turn.join(window_at, "w").select("w", "source", (F.col("base") + F.col("ahead")).alias("base")), "turns"),
                            ["w", "source"]).withColumn("at", F.col("base") + F.col("within"))

    # cut again where a sequence ends, and take the pieces' tokens from the stored ids
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / sequence), F.floor((F.col("at") + F.col("length") - 1) / sequence))))
    lo = F.greatest("at", F.col("sequence_id") * sequence)
    hi = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * sequence)
    pieces = cut.select("row", F.struct((F.col("start") + lo - F.col("at")).alias("start"), (hi - lo).alias("length"), "sequence_id",
                                        (lo - F.col("sequence_id") * sequence).alias("offset")).alias("piece"))
    own = pieces.groupBy("row").agg(F.collect_list("piece").alias("pieces"))
    filled = F.transform("pieces", lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"),
        F.substring(F.col("ids"), (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("ids"),
        p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset")))
    return (tokens.join(own, "row").select("doc_id", "source", F.col("n").alias("doc_tokens"), F.inline(filled))
            .select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "source"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, sources in the corpus's own proportions.

    The pieces' token ids are given as their CRC-32.
    """
    pieces = pack(read(spark, tables_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
