"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

Ids travel as binary values, four little-endian bytes per id, which keeps a
column of ids as compact as an array and lets checksums and slices be taken
with ordinary Spark functions.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

import numpy as np

#: Words whose ids a worker remembers, twice as many at most, and the longest word worth remembering.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 64
#: Python's split() also parts words at these four separators; tokenizers keep them as text.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
SPACE = re.compile(r"[^\S\x1c-\x1f]+")
CLOSING = frozenset(",.!?;:")
#: What must not be lower-cased ahead of the tokenizer: its special tokens, and a sigma that could end a word.
SPECIAL = ("<|", "Σ")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordIds(dict):
    """The ids of each word as bytes, worked out when a word is first asked for.

    Words that were not asked for lately are forgotten: once enough new ones
    have come in, all are set aside, and only those asked for again come back.
    """

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode, self.aside = encode, {}
        # Whether a closing mark makes no difference to the tokens of the word before it.
        self.apart = encode("ab,") == encode("ab") + encode(",")
        # Whether upper case makes no difference at all.
        self.lower = encode("AB") == encode("ab")

    def __missing__(self, word: str) -> bytes:
        ids = self.aside.get(word)
        if ids is None and self.apart and word[-1] in CLOSING and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif ids is None:
            found = self.encode(word)
            ids = pack(f"<{len(found)}I", *found)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.aside = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """Ids of a whole text; no token crosses white space, so words can be encoded one by one."""
        text = text or ""
        if self.lower and not any(x in text for x in SPECIAL):
            # Fewer different words; letters whose lower case depends on their neighbours stay as they are.
            lower = text.lower()
            text = lower if text.isascii() or is_normalized("NFC", text) and is_normalized("NFC", lower) else text
        words = filter(None, SPACE.split(text)) if any(x in text for x in NOT_SPACE) else text.split()
        return b"".join(map(self.__getitem__, words))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenizer_json(path: str | None) -> str:
    """The tokenizer file's content, a few MB, which tasks get with their code."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def library_ids(tokenizer: str) -> WordIds:
    """Ids by the library itself, remembered from task to task by a worker."""
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_str(tokenizer)
    loaded.no_truncation()
    loaded.no_padding()
    model, letters = loaded.model, dict(enumerate(byte_letters()))
    spelled = lambda word: word.encode().decode("latin-1").translate(letters)
    whole = loaded.pre_tokenizer.pre_tokenize_str("abé") == [(spelled("abé"), (0, 3))]

    def encode(word: str) -> list[int]:
        # A lower-case word of Latin, Greek or Cyrillic letters is one piece, so the model can have it at once.
        if whole and word.isalpha() and word == word.lower():
            if word.isascii():
                return [token.id for token in model.tokenize(word)]
            if max(word) < "\u0530" and is_normalized("NFC", word):
                return [token.id for token in model.tokenize(spelled(word))]
        return loaded.encode(word, add_special_tokens=False).ids

    return WordIds(encode)


class Encoder:
    """Turns a whole text into its ids, then ``end_id`` if given; a null text counts as empty.

    The tokenizer must be one whose tokens never cross white space and that
    drops the white space itself.  The file is read once, where the encoder is
    made, and travels to the tasks with it.
    """

    def __init__(self, tokenizer_path: str | None = None, end_id: int | None = None) -> None:
        self.tokenizer = tokenizer_json(tokenizer_path)
        self.end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        self.words: WordIds | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "words": None}

    def __call__(self, text: str | None) -> bytes:
        if self.words is None:  # once per task, as comparing a whole tokenizer file takes longer than most texts
            self.words = library_ids(self.tokenizer)
        return self.words.of_text(text) + self.end
