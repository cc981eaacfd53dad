"""Byte-level BPE with the tokenizers library, over Arrow batches.

The vocabulary is a file of ranks: byte strings, each with its id. The library works on
characters, so every byte is written as a character of its own (printable bytes as
themselves). Where two tokens in a row make up a longer one, they are merged, lowest id first,
whichever two they are; the library wants all such pairs listed.

Texts are cut before each space that a visible character follows. No token crosses such a
place. Each distinct piece of a batch slice is split into words once, each distinct word is encoded
once, and Arrow lays the ids out wherever it stands. Decoding looks up the bytes of each id and joins them before it reads
them as text, so a character that two or three tokens share comes out whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from supplycast.llm.byte_bpe import character_bytes
from supplycast.llm.common import read, slices, text

CUT = re.compile(r"(?= \S)")
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
SLICE_BYTES = 2_500_000


def ranks_path(folder: str | None = None) -> str:
    """The multilingual 50k rank file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def load_ranks(path: str) -> dict[bytes, int]:
    """Bytes of each token with its id, from lines of base 64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(i) for piece, i in map(bytes.split, filter(bytes.strip, lines))}


def byte_level_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that splits texts at the byte-level pattern and merges by rank."""
    character = {b: c for c, b in character_bytes().items()}
    spell = lambda piece: "".join(map(character.__getitem__, piece))
    merges = [(spell(piece[:i]), spell(piece[i:])) for piece in sorted(ranks, key=ranks.get)
              for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={spell(p): i for p, i in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class Codec:
    """The merging model, the characters that stand for bytes, and the bytes of every id."""

    def __init__(self, spec: str):
        tokenizer, byte_of = Tokenizer.from_str(spec), character_bytes()
        self.model, self.splitter = tokenizer.model, tokenizer.pre_tokenizer
        self.characters = str.maketrans({chr(b): c for c, b in byte_of.items()})
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        pieces = [b""] * (1 + max(vocabulary.values()))
        for piece, i in vocabulary.items():
            pieces[i] = bytes(map(byte_of.__getitem__, piece))
        self.pieces = pa.array(pieces, pa.large_binary())

    def words(self, piece: str) -> list[str]:
        """The stretches of a text that are merged each by itself."""
        if piece.isascii():
            return ASCII_WORD.findall(piece)
        return [piece[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(piece)]

    def ids(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(self.characters))]


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """The codec of a tokenizer, made once in each Python worker."""
    return Codec(spec)


def _each_once(parts: list[str], compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``compute`` of every part, done once for equal ones."""
    coded = pa.array(parts, pa.string()).dictionary_encode()
    return compute(coded.dictionary).take(coded.indices)


def _joined(lists: pa.Array, bounds: list[int]) -> pa.Array:
    """Lists put together from each bound to the next."""
    ends = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())][bounds]
    return pa.ListArray.from_arrays(ends.astype(np.int32), lists.flatten())


def _split(bodies: pa.Array, cut: Callable[[str], list[str]]) -> tuple[list[str], list[int]]:
    """All parts of the texts, and where each text's parts begin (and the last ones end)."""
    parts, bounds = [], [0]
    for body in bodies.to_pylist():
        parts += cut(body)
        bounds.append(len(parts))
    return parts, bounds


def _encoded(bodies: pa.Array, own: Codec) -> pa.Array:
    """Packed ids of each text."""
    def of_words(words: pa.Array) -> pa.Array:
        return pa.array(map(own.ids, words.to_pylist()), pa.list_(pa.uint32()))

    def of_pieces(pieces: pa.Array) -> pa.Array:
        words, bounds = _split(pieces, own.words)
        return _joined(_each_once(words, of_words), bounds)

    pieces, bounds = _split(bodies, CUT.split)
    ids = _joined(_each_once(pieces, of_pieces), bounds)
    ends = (4 * ids.offsets.to_numpy()).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bodies), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.values.to_numpy().astype("<u4").tobytes())])


def _spans(bodies: pa.Array, ids: pa.Array, pieces: pa.Array) -> pa.StructArray:
    """First character of each token, and the one after its last."""
    data = np.frombuffer(b"".join(bodies.cast(pa.binary()).to_pylist()), np.uint8)
    character = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]  # characters begun up to each byte
    counts = pc.binary_length(ids).to_numpy() // 4
    ends = np.cumsum(pc.binary_length(pieces).take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4"))).to_numpy())
    starts, sizes = np.r_[0, ends[:-1]][:len(ends)], pc.binary_length(bodies).to_numpy()
    before, bounds = np.repeat(character[np.cumsum(sizes) - sizes], counts), np.r_[0, np.cumsum(counts)].astype(np.int32)
    spans = (character[starts + 1] - 1 - before, character[ends] - before)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, x.astype(np.int32)) for x in spans], ["starts", "ends"])


def _decoded(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """Bytes behind the ids of each row."""
    numbers = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
    spelled = pieces.take(pa.array(numbers))
    at = np.r_[0, np.cumsum(pc.binary_length(spelled).to_numpy())]
    ends = at[np.r_[0, np.cumsum(pc.binary_length(ids).to_numpy()) // 4]].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), spelled.buffers()[2] or pa.py_buffer(b"")])


def _codec_of(spark: SparkSession, ranks: str) -> Callable[[], Codec]:
    """Gives a task the codec of a rank file, which only Spark's driver reads."""
    spec = spark.sparkContext.broadcast(byte_level_tokenizer(load_ranks(ranks)).to_str())
    return lambda: codec(spec.value)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the token ``ids`` of every text, as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file. Null counts as the empty text, which has no ids. Special
    tokens in a text are ordinary text. Rows stay as they are, also with equal or missing document
    ids; a column named ``ids`` is replaced.
    """
    of_task = _codec_of(docs.sparkSession, ranks)

    @F.arrow_udf("binary")
    def encoded(bodies: pa.Array) -> pa.Array:
        return pa.chunked_array([_encoded(part, of_task()) for part in slices(bodies, SLICE_BYTES)]).combine_chunks()

    return docs.withColumn("ids", encoded(text()))


def token_spans(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``starts`` and ``ends``: the characters of ``text`` that each of its ``ids`` covers.

    Token i covers the characters from ``starts[i]`` up to ``ends[i]``; one that holds a part of a
    character covers that whole character. Columns with these names are replaced.
    """
    of_task = _codec_of(encoded.sparkSession, ranks)

    @F.arrow_udf("struct<starts: array<int>, ends: array<int>>")
    def spans(bodies: pa.Array, ids: pa.Array) -> pa.Array:
        parts, start = [], 0
        for part in slices(bodies, SLICE_BYTES):
            parts.append(_spans(part, ids.slice(start, len(part)), of_task().pieces))
            start += len(part)
        return pa.chunked_array(parts).combine_chunks()

    columns = [c for c in encoded.columns if c.lower() not in ("starts", "ends")]
    return encoded.select(*columns, spans(text(), "ids").alias("starts")).select(*columns, "starts.*")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with the bytes ``decoded`` from its ``ids``, and the same as ``decoded_text``.

    Ids may be any part of a text's ids. Where they begin or end within a character, the bytes
    are those of the ids, and the text has U+FFFD there. Null ids decode to null.
    """
    of_task = _codec_of(encoded.sparkSession, ranks)

    @F.arrow_udf("binary")
    def spelled(ids: pa.Array) -> pa.Array:
        return pa.chunked_array([_decoded(part, of_task().pieces) for part in slices(ids, SLICE_BYTES)]).combine_chunks()

    return (encoded.withColumn("decoded", F.when(F.col("ids").isNotNull(), spelled(F.coalesce("ids", F.lit(b"")))))
            .withColumn("decoded_text", F.make_valid_utf8(F.col("decoded").cast("string"))))


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes decoded from them."""
    encoded = encode(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks_path())
    return decode(encoded, ranks_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
