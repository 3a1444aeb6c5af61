"""Words, pre-tokens and ids of BPE vocabularies with word ends, shared by packing and token counts.

These tokenizers put text in NFC and lower case, drop white space, and split what is left into
letters, single digits and runs of other signs. White space never joins two words, so words can be
encoded one by one and remembered; texts repeat few words very often.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import regex

_EXPECTED = {
    "normalizer": ["NFC", "Replace", "Lowercase"],
    "pre_tokenizer": ["Split", "ByteLevel"],
}
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The same pieces for words of ASCII and Western letters, which need no Unicode tables.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

#: Words that one Python worker remembers; beyond that it starts afresh.
REMEMBERED = 400_000


def check_kind(spec: str) -> dict:
    """The parsed tokenizer file, if it is of this kind; ValueError otherwise."""
    parsed = json.loads(spec)
    kinds = {
        "normalizer": [n["type"] for n in (parsed["normalizer"] or {}).get("normalizers", [])],
        "pre_tokenizer": [n["type"] for n in (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])],
    }
    if kinds != _EXPECTED or parsed["model"]["type"] != "BPE" or parsed["model"]["end_of_word_suffix"] != "</w>":
        raise ValueError("not a lower-casing BPE vocabulary with word ends")
    return parsed


def split_words(text: str) -> list[str]:
    """Words between blanks and line feeds; other white space stays inside and is dropped later."""
    return text.replace("\n", " ").split(" ")


def pieces(word: str) -> list[str]:
    """The pre-tokens of a word without special tokens."""
    if _PLAIN.fullmatch(word):
        return _PLAIN_PIECES.findall(word.lower())
    # A final sigma has no form of its own when characters are put in lower case one by one.
    return _PIECES.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """Latin-1 code points to the letters that stand for bytes: printable ones for themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def as_letters(piece: str) -> str:
    return piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(byte_letters())


class Memory(dict):
    """Values of words, computed for all new words of a batch at once and then remembered."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def learn(self, batches: Iterable[list[str]]) -> None:
        seen: set[str] = set().union(*batches)
        if len(self) + len(seen) > REMEMBERED:
            self.clear()
        new = list(seen.difference(self))
        self.update(zip(new, self.compute(new)))
