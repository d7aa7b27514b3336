"""Token ids of whole texts with a public tokenizer file, as packed little-endian integers."""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache
from itertools import islice

# Latin letters with any ASCII punctuation after them; the two always tokenize apart.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Bound on a worker's memory, for whole words and for their stems.
CACHED_WORDS = 400_000


def tokenizer_source(name: str, folder: str | None = None) -> str:
    """Return the content of tokenizer file ``name``; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str, folder: str | None = None) -> str:
    """Return the content of sentencepiece model ``name`` in base 64, which every worker gets as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return base64.b64encode(file.read()).decode()


class _NotPlain(Exception):
    """White space beside a single space or line break, which tokenizers may join."""


def make_room(cache: dict, size: int) -> None:
    """Drop the older half of a cache that holds ``size`` entries."""
    if len(cache) >= size:
        for key in list(islice(cache, size // 2)):
            del cache[key]


class _Letters(dict):
    """What a tokenizer turns each letter into before it looks for vocabulary entries."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def prepared(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def __missing__(self, code: int) -> str:
        self[code] = self.prepared(chr(code))
        return self[code]


class _Words(dict):
    """Packed ids of words with ``before`` in front; a word is tokenized when it is first met."""

    def __init__(self, packer: TokenPacker, before: str):
        super().__init__()
        self.packer, self.before, self.size = packer, before, packer.cached_words
        self.mark = packer.letters.prepared(before + "a")[:-1]
        self.stems: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _NotPlain
        make_room(self, self.size)
        match = WORD.fullmatch(word)
        if match:
            stem, tail = match.groups()
            packed = (self.stems.get(stem) or self._stem(stem)) + self.packer.tail(tail)
        else:
            packed = self.packer.encode(self.before + word)
        self[word] = packed
        return packed

    def _stem(self, stem: str) -> bytes:
        make_room(self.stems, self.size)
        ids = [token.id for token in self.packer.tokenizer.model.tokenize(self.mark + stem.translate(self.packer.letters))]
        packed = self.stems[stem] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class TokenPacker:
    """Packs texts into token ids.

    Words repeat far more often than texts, so most of a text is dictionary lookups. That is exact
    because no pre-tokenizer of the supported files joins a character to white space after it. A
    text in which white space stands beside other white space is tokenized whole, and so is one that may
    hold a special token: written out in a text, it gives its own id. A full cache drops its older half,
    which bounds memory and never changes a result.
    """

    def __init__(self, source: str, cached_words: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.cached_words = Tokenizer.from_str(source), cached_words
        self.special = os.path.commonprefix([token.content for token in self.tokenizer.get_added_tokens_decoder().values()])
        self.letters = _Letters(self.tokenizer)
        self.tail = lru_cache(10_000)(self.encode)
        self.first, self.later = _Words(self, ""), _Words(self, " ")
        self.line_break = self.encode("\n")

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def pack(self, text: str | None, end_id: int) -> bytes:
        """Ids of a text (null: none) and ``end_id``, four bytes each."""
        end = struct.pack("<I", end_id)
        if not text:
            return end
        if self.special in text:
            return self.encode(text) + end
        parts: list[bytes] = []
        try:
            for line in text.split("\n"):
                words = iter(line.split(" "))
                parts.append(self.first[next(words)])
                parts.extend(map(self.later.__getitem__, words))
                parts.append(self.line_break)
        except _NotPlain:
            return self.encode(text) + end
        parts[-1] = end
        return b"".join(parts)


_PACKERS: dict[tuple[int, int], TokenPacker] = {}


def packer(source: str, cached_words: int = CACHED_WORDS) -> TokenPacker:
    """The worker process's packer for a tokenizer, kept from task to task."""
    key = hash(source), cached_words
    if key not in _PACKERS:
        _PACKERS.clear()
        _PACKERS[key] = TokenPacker(source, cached_words)
    return _PACKERS[key]
