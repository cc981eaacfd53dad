"""Fill-in-the-middle training texts, cut from texts stored as seekable compressed frames.

A stored text is a row of independent zstandard frames, each with the number of characters up to
its end. To take a part of a text, only the frames that a cut goes through are decompressed; the
frames between two cuts move as they are. A rearranged text is again such a row of frames, and its
data, joined, is a file that any zstandard reader can read. Digests are taken frame by frame, in
order, so no text has to be put together for them.

A text is cut into prefix, middle and suffix. With the marks ``<P>``, ``<S>`` and ``<M>`` before
them, it is written either prefix, suffix, middle ("psm") or suffix, prefix, middle ("spm"), so that
a model that reads from left to right learns to fill a gap. Some texts stay as they are ("plain").
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm.common import read, text

FRAME_CHARS = 1 << 16
ROWS = 500  # held as Python objects at a time
FRAMES = "array<struct<ends: long, data: binary>>"
FRAME_TYPE = pa.list_(pa.struct([("ends", pa.int64()), ("data", pa.binary())]))
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
Frame = dict  # ends: characters up to the frame's end; data: the compressed frame


class Codec:
    """Compresses and decompresses single frames; made anew in every task."""

    def __init__(self):
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.decompress = zstandard.ZstdDecompressor().decompress
        self.marks = {mark: self.compress(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE)}

    def frames(self, body: str, size: int) -> list[Frame]:
        return [{"ends": min(i + size, len(body)), "data": self.compress(body[i:i + size].encode())} for i in range(0, len(body), size)]

    def part(self, frames: list[Frame], start: int, stop: int) -> Iterator[tuple[int, bytes]]:
        """Number of characters and compressed data of the frames of a part of a text."""
        begins = 0
        for frame in frames:
            ends, data = frame["ends"], frame["data"]
            low, high = max(start, begins), min(stop, ends)
            if low < high:
                if (low, high) != (begins, ends):
                    data = self.compress(self.decompress(data).decode()[low - begins:high - begins].encode())
                yield high - low, data
            begins = ends

    def joined(self, parts: Iterable[tuple[int, bytes]]) -> list[Frame]:
        """Frames in this order, as one stored text."""
        out, ends = [], 0
        for length, data in parts:
            ends += length
            out.append({"ends": ends, "data": data})
        return out


def _per_row(kind: str, arrow_type: pa.DataType, compute: Callable, *columns: Column) -> Column:
    """``compute(codec, *values)`` of every row."""
    @F.arrow_udf(kind)
    def rows(*arrays: pa.Array) -> pa.Array:
        codec = Codec()
        parts = [pa.array([compute(codec, *(x.as_py() for x in values)) for values in zip(*(a.slice(i, ROWS) for a in arrays))], arrow_type)
                 for i in range(0, len(arrays[0]), ROWS)]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return rows(*columns)


def store_text(body: Column, size: int = FRAME_CHARS) -> Column:
    """A text as frames of ``size`` characters; null and the empty text have none."""
    return _per_row(FRAMES, FRAME_TYPE, lambda codec, body: codec.frames(body, size), F.coalesce(body, F.lit("")))


def read_text(frames: Column) -> Column:
    """The whole text of stored frames."""
    return _per_row("string", pa.string(), lambda codec, frames: b"".join(codec.decompress(f["data"]) for f in frames).decode(), frames)


def text_sha256(frames: Column) -> Column:
    """Hexadecimal SHA-256 of the text of stored frames, in UTF-8."""
    def digest(codec: Codec, frames: list[Frame]) -> str:
        whole = hashlib.sha256()
        for frame in frames:
            whole.update(codec.decompress(frame["data"]))
        return whole.hexdigest()

    return _per_row("string", pa.string(), digest, frames)


def rearrange(frames: Column, form: Column, first: Column, second: Column) -> Column:
    """Stored text in the given form, with the middle from character ``first`` up to ``second``."""
    def arranged(codec: Codec, frames: list[Frame], form: str, first: int, second: int) -> list[Frame]:
        if form == "plain":
            return frames
        spans = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, frames[-1]["ends"] if frames else 0)}
        order = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
        return codec.joined(x for mark in order for x in [(len(mark), codec.marks[mark]), *codec.part(frames, *spans[mark])])

    return _per_row(FRAMES, FRAME_TYPE, arranged, frames, form, first, second)


def restore(frames: Column, form: Column) -> Column:
    """The stored text that ``rearrange`` brought into ``form``: its parts in order again, without marks."""
    def restored(codec: Codec, frames: list[Frame], form: str) -> list[Frame]:
        if form == "plain":
            return frames
        names, parts, now, before = {data: mark for mark, data in codec.marks.items()}, {}, None, 0
        for frame in frames:
            if frame["data"] in names:
                now = parts.setdefault(names[frame["data"]], [])
            else:
                now.append((frame["ends"] - before, frame["data"]))
            before = frame["ends"]
        return codec.joined(parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX])

    return _per_row(FRAMES, FRAME_TYPE, restored, frames, form)


def fill_in_middle(docs: DataFrame, seed: int = 1, arranged: int = 90, suffix_first: int = 20, size: int = FRAME_CHARS) -> DataFrame:
    """``docs`` without ``text``, with its ``form``, ``n`` characters, cuts and rearranged ``output``.

    ``arranged`` percent of the texts are rearranged, ``suffix_first`` percent of those with the
    suffix first; empty texts and texts that hold a mark stay plain. The choice and the two cuts
    depend on ``seed`` and ``doc_id`` alone, so rows with one id are cut alike in proportion to
    their length. ``output`` is stored text: ``read_text`` gives it back, ``text_sha256`` its digest.
    ``prefix_chars`` and ``middle_chars`` count characters (Unicode code points) and are null in
    plain rows. A null text counts as empty, a null id as the empty text. Columns with the names of
    results are replaced.
    """
    names = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in docs.columns if c.lower() not in (*names, "text")]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    n = F.char_length(text()).cast("long")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text(), F.lit(mark))
    form = (F.when((n == 0) | marked | (number(2) % 100 >= arranged), "plain")
            .when(number(3) % 100 < suffix_first, "spm").otherwise("psm"))
    rows = docs.select(*kept, F.struct(n.alias("n"), form.alias("form"), F.least(number(0) % (n + 1), number(1) % (n + 1)).alias("first"),
                                       F.greatest(number(0) % (n + 1), number(1) % (n + 1)).alias("second"),
                                       store_text(F.col("text"), size).alias("frames")).alias("n"))
    cut = F.col("n.form") != "plain"
    return rows.select(*kept, "n.n", "n.form", F.when(cut, F.col("n.first")).alias("prefix_chars"),
                       F.when(cut, F.col("n.second") - F.col("n.first")).alias("middle_chars"),
                       rearrange(F.col("n.frames"), F.col("n.form"), F.col("n.first"), F.col("n.second")).alias("output"))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every document rearranged for filling in the middle, and of the text restored from it."""
    found = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", text_sha256(F.col("output")).alias("output_sha256"),
                        text_sha256(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))
