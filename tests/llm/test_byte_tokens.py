"""Byte-level tokens against the tiktoken library. All texts are made up for the tests."""

import random

import numpy as np
import tiktoken

from supplycast.llm import byte_tokens
from supplycast.llm.byte_bpe import SPLIT

TEXTS = ["One  text\n here", "", None, " \t\r\n ", "naïve <|endoftext|> 'll  x  y\n\n  z's 12³ 漢字 🙂", "漢字" * 4000, "a" * 5000,
         "x\x00y  z　  w", "One  text\n here"]


def reference():
    ranks = byte_tokens.load_ranks(byte_tokens.ranks_path())
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_spans_and_decoding(spark, monkeypatch):
    monkeypatch.setattr(byte_tokens, "SLICE_BYTES", 40)  # several slices a batch
    expected = reference()
    rows = [(i if i != 5 else None, t, "kept", 1.5) for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ends string, n double")
    ranks = byte_tokens.ranks_path()
    encoded = byte_tokens.token_spans(byte_tokens.encode(frame, ranks), ranks)
    assert encoded.columns == ["doc_id", "text", "n", "ids", "starts", "ends"]
    found = byte_tokens.decode(encoded, ranks).collect()
    assert len(found) == len(rows)
    for r in found:
        body = r.text or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == expected.encode_ordinary(body)
        assert bytes(r.decoded).decode() == r.decoded_text == body
        ends = np.cumsum([len(expected.decode_single_token_bytes(i)) for i in ids])
        for start, end, low, high in zip(r.starts, r.ends, [0, *ends], ends):
            piece = body.encode()[low:high].decode(errors="ignore")
            assert piece in body[start:end] and 0 < len(body[start:end]) <= len(piece) + 2
    assert byte_tokens.decode(byte_tokens.encode(frame.limit(0), ranks), ranks).count() == 0


def test_a_cut_character_decodes_to_a_replacement(spark):
    ids = reference().encode_ordinary("𓀀")  # four bytes in several tokens
    assert len(ids) > 1
    frame = spark.createDataFrame([(np.array(part, "<u4").tobytes(),) for part in (ids, ids[:-1], [])] + [(None,)], "ids binary")
    whole, part, empty, missing = byte_tokens.decode(frame, byte_tokens.ranks_path()).collect()
    assert whole.decoded_text == "𓀀" and empty.decoded_text == "" and missing.decoded is None
    assert "𓀀".encode().startswith(bytes(part.decoded)) and "�" in part.decoded_text


def test_repetitive_texts_merge_in_the_same_order():
    tokenizer, expected, rng = byte_tokens.byte_level_tokenizer(byte_tokens.load_ranks(byte_tokens.ranks_path())), reference(), random.Random(1)
    parts = ["a", "aa", "ab", "b", " ", "  ", "\n", "é", "漢", ".", "..", "-", "=", "0", "00", "то", "ا", "🙂", "'s", "\t"]
    for _ in range(3000):
        body = "".join(rng.choices(rng.choices(parts, k=3), k=rng.randint(1, 40)))
        assert tokenizer.encode(body).ids == expected.encode_ordinary(body)
