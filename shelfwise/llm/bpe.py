"""Byte-pair encoding and decoding with a vocabulary file, written out in Python.

``encode`` merges symbols in the order of their merge ranks.  A word is a
doubly linked list of symbols; a heap holds the possible merges by rank and
place, and an entry whose symbols have changed meanwhile is skipped when it
comes up.  ``decode`` puts the vocabulary's strings back together.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.tokens import WordIds, byte_letters, tokenizer_json


class BytePairs:
    """One vocabulary file: what its words are, their merges and the strings of its ids."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        model, pattern = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.pieces = regex.compile(pattern)
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.words = WordIds(self.encode_word)
        self.tokenizer = tokenizer

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.tokenizer)

    def split(self, part: str) -> list[list[str]]:
        """The pieces of normalised text that merges do not cross, each as one letter for each byte."""
        if not part.isascii() and any(unicodedata.category(x) == "Cn" for x in part):
            # Letters newer than Python's tables: whether they are any, and their lower case, is the library's to say.
            return [list(piece) for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))]
        part = unicodedata.normalize("NFC", part)
        # Letter by letter, as lower-casing a whole word changes a final sigma.
        part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
        return [[self.letters[b] for b in piece.encode()] for piece in self.pieces.findall(part)]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a stretch of text without white space."""
        out: list[int] = []
        for part in self.apart.split(word) if self.apart else [word]:
            if part in self.special:
                out.append(self.special[part])
                continue
            for symbols in self.split(part):
                symbols[-1] += self.suffix
                out += [self.ids[s] for s in self.merge(symbols)]
        return out

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge neighbours, lowest rank first and leftmost among equals, until no merge applies."""
        n, ranks = len(symbols), self.ranks
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j], after[i] = left + right, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for at in (before[i], i):
                if at >= 0 and after[at] >= 0 and (pair := (symbols[at], symbols[after[at]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], at, pair))
        return [s for s in symbols if s]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(tokenizer: str) -> BytePairs:
    return BytePairs(tokenizer)


def encode(text: Column, tokenizer_path: str | None = None) -> Column:
    """Ids of the whole ``text``, four little-endian bytes each; none for a null or empty text."""
    tokenizer = tokenizer_json(tokenizer_path)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        words = byte_pairs(tokenizer).words
        return pa.array((words.of_text(x.as_py()) for x in texts), pa.binary(), size=len(texts))

    return encoded.asNondeterministic()(text)  # so that a use of the ids does not encode again


def there_and_back(text: Column, tokenizer_path: str | None = None) -> Column:
    """``encode`` of the text and ``decode`` of that, as ``ids`` and ``text``, with one vocabulary in memory for both."""
    tokenizer = tokenizer_json(tokenizer_path)

    @F.arrow_udf("ids binary, text string")
    def both(texts: pa.Array) -> pa.Array:
        pairs = byte_pairs(tokenizer)
        ids = [pairs.words.of_text(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.string(), size=len(ids))], ["ids", "text"])

    return both.asNondeterministic()(text)


def decode(ids: Column, tokenizer_path: str | None = None) -> Column:
    """The text of ``ids`` as the vocabulary spells it: its strings with a space between, null for null."""
    tokenizer = tokenizer_json(tokenizer_path)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        spell = byte_pairs(tokenizer).decode
        return pa.array((None if x.as_py() is None else spell(x.as_py()) for x in ids), pa.string(), size=len(ids))

    return decoded(ids)
