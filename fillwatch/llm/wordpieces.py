"""Token ids of texts from a word-level BPE tokenizer, worked out once per distinct word.

The tokenizer drops white space and never joins text across it, so the ids of
a text are those of its white-space separated chunks, one after the other.
Each task keeps a table of the chunks it has met.  Texts in which that does
not hold (special tokens, separators that only one side takes as white space)
go whole through the library.
"""

from __future__ import annotations

import json
import re

from tokenizers import Tokenizer

from fillwatch.llm.texts import Lookup

# The tokenizer's own split pattern, as it works on the characters of _SIMPLE: composed ones that have one lower-case form.
_PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_SIMPLE = re.compile(r"[\x21-\x7eÀ-ÖØ-öø-įĲ-ž]+")
# The normaliser and split pattern that both stand for.
_NORMALISERS = ["NFC", "Replace", "Lowercase"]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNSURE_SPACE = re.compile(r"[\x1c-\x1f]")


def _byte_characters() -> dict[int, int]:
    """Characters by which byte-level BPE writes bytes: printable Latin-1 stands for itself, the rest follows from 256."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(rest)}


def is_word_level(definition: str) -> bool:
    """Whether the tokenizer lower-cases, splits and ends words as this module does, and drops white space."""
    parts = json.loads(definition)
    normalisers = (parts.get("normalizer") or {}).get("normalizers", [])
    splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [n["type"] for n in normalisers] != _NORMALISERS or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return False
    if splits[0]["pattern"] != {"Regex": _SPLIT} or splits[1].get("add_prefix_space") or parts["model"]["type"] != "BPE":
        return False
    tokenizer = Tokenizer.from_str(definition)
    probe = [tokenizer.encode(x, add_special_tokens=False).ids for x in ("ab cd.", "ab", "cd.", " \n\t ")]
    return probe[0] == probe[1] + probe[2] and not probe[3]


class WordEncoder:
    """``chunk_ids(chunk)`` and ``text_ids(text)``: exactly the library's ids, without added special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._bytes = _byte_characters()
        self._pre_tokens = Lookup(self._pre_token_ids, 150_000)

    def _pre_token_ids(self, word: str) -> tuple[int, ...]:
        written = word if word.isascii() else word.encode().decode("latin-1").translate(self._bytes)
        return tuple([token.id for token in self._tokenizer.model.tokenize(written)])

    def is_plain(self, text: str) -> bool:
        """Whether the ids of the text are those of its chunks.  Also keeps the table of words within bounds."""
        self._pre_tokens.trim()
        return not (any(s in text for s in self._specials) or _UNSURE_SPACE.search(text))

    def text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def chunk_ids(self, chunk: str) -> list[int] | tuple[int, ...]:
        if chunk.isascii() and chunk.isalpha():
            return self._pre_tokens[chunk.lower()]
        if not _SIMPLE.fullmatch(chunk):
            return self.text_ids(chunk)
        words = _PRE_TOKENS.findall(chunk.lower())
        if len(words) == 1:
            return self._pre_tokens[words[0]]
        return [i for word in words for i in self._pre_tokens[word]]
