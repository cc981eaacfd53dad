"""Byte-level BPE vocabulary files: encoding words, and the piece of text behind each id."""

from __future__ import annotations

import json
import os

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def character_bytes() -> dict[str, int]:
    """Vocabulary files write a byte as itself if it is printable, else as the next character from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Bytes of each piece with its id, and the special tokens."""
    with open(path, encoding="utf-8") as fh:
        spec = json.load(fh)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = character_bytes()
    return {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}, special


class Encoder:
    """Encodes whole texts, or single units with a cache for those that come again.

    A unit is a piece of text that no token crosses: a word with the space before it.
    """

    CACHE_UNITS = 400_000

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.cache: dict[str, bytes] = {}

    def ids(self, body: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return self.encoding.encode_to_numpy(body, allowed_special="all").astype("<u4", copy=False).tobytes()

    def cached_ids(self, unit: str) -> bytes:
        ids = self.cache.get(unit)
        if ids is None:
            if len(self.cache) >= self.CACHE_UNITS:
                self.cache.clear()
            ids = self.cache[unit] = self.ids(unit)
        return ids


def units(body: str, special: dict[str, int]) -> list[str]:
    """Cut a text before each space that a visible character follows.

    No token crosses such a place, so the units can be encoded one by one. A text that
    holds a special token stays whole.
    """
    if not body or any(s in body for s in special):
        return [body] if body else []
    words = body.split(" ")
    out = [words[0]]
    for word in words[1:]:
        if word and not word[0].isspace():
            out.append(" " + word)
        else:
            out[-1] += " " + word
    return out if out[0] else out[1:]
