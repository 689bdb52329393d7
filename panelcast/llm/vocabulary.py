"""Tokenizer files applied to text piece by piece, with a bounded memory of pieces.

A tokenizer's split pattern never joins text across the start of a run of white
space, so a text can be cut there and each piece encoded on its own with the
same result.  Words repeat, so most pieces are answered from memory; the
remembered answer always comes from the ``tokenizers`` library itself.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

from panelcast.llm.recent import Recent

#: White space as the tokenizers' patterns see it: Python's, without \x1c to \x1f.
SPACE, NO_SPACE = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
PIECE = re.compile(f"{SPACE}*{NO_SPACE}+|{SPACE}+")
WORD = re.compile(f"{NO_SPACE}+")
ODD_CONTROL = re.compile("[\x1c-\x1f]")

#: Letters that every Unicode version treats alike: one split class, one normal form.
#: Behind them may stand one run of common marks, which is a pre-token of its own.
PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&]*)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _ByteLetters(dict):
    """For ``str.translate``: a character as byte-level vocabularies write its bytes."""

    encoder = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.encoder.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class _Memory(Recent):
    """Encoded pieces of text, the latest ``limit`` of them."""

    def __init__(self, path: str, limit: int = 1 << 20):
        super().__init__(limit)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _ByteLetters()

    def library_ids(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def word_ids(self, word: str) -> list[int]:
        """Ids of one pre-token, given in plain letters and at most one leading space."""
        return [t.id for t in self.model.tokenize(word.translate(self.letters))]


class TokenCounts(_Memory):
    """Number of tokens of a piece, for byte-level vocabularies that keep white space."""

    def answer(self, piece: str) -> int:
        if piece[0] == "\n" and PLAIN_WORD.fullmatch(piece, 1) and piece[1] != " ":
            return self["\n"] + self[piece[1:]]
        plain = PLAIN_WORD.fullmatch(piece)
        if plain and plain[2]:
            return self[plain[1]] + self[plain[2]]
        return len(self.word_ids(piece) if plain else self.library_ids(piece))


class WordIds(_Memory):
    """Packed ids of a word, for lower-casing vocabularies that drop white space."""

    def __init__(self, path: str, limit: int = 1 << 20):
        super().__init__(path, limit)
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.code = "H" if self.dtype == "<u2" else "I"

    def answer(self, word: str) -> bytes:
        if not (word.isascii() and word.isalpha()):
            plain = PLAIN_WORD.fullmatch(word)
            if not plain:
                return self.packed(self.library_ids(word))
            if plain[2]:
                return self[plain[1]] + self[plain[2]]
        lower = word.lower()
        return self[lower] if lower != word else self.packed(self.word_ids(word))

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text without special tokens, packed as ``dtype``."""
        words = WORD.findall(text) if ODD_CONTROL.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


def id_type(vocabulary: int) -> str:
    """Smallest little-endian unsigned type for ids below ``vocabulary``."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def token_counts(path: str) -> TokenCounts:
    """The process's memory of token counts; Python workers keep it between tasks."""
    return TokenCounts(path)


@lru_cache(maxsize=2)
def word_ids(path: str, limit: int = 1 << 20) -> WordIds:
    """The process's memory of word ids; Python workers keep it between tasks."""
    return WordIds(path, limit)
