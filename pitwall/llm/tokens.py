"""Byte-pair encoding of whole texts with a remembered id string per word.

Real corpora repeat their words, while the encoder works each one out again and tracks offsets that
nobody reads. Encoder keeps the ids of each space-delimited word, asks the tokenizers library's model
only for new words, and gives the whole text to the library wherever white space makes that split
unsafe. The result equals encoding the whole text.
"""

from __future__ import annotations

import os
from array import array

import regex

#: Words that a Python worker remembers in each of two generations (about 200 bytes a word).
MAX_WORDS = 500_000

#: How byte-level encoders cut a text before they merge bytes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + k) for k, b in enumerate(others)}


class Encoder(dict):
    """Encodes texts to little-endian unsigned 16-bit ids; the vocabulary must be byte-level and fit in 16 bits.

    As a dict it holds the ids of each word seen; the words of the generation before are in older.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary does not fit in 16-bit ids")
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        self.older: dict[str, bytes | None] = {}

    def library(self, text: str) -> bytes:
        return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; none for a null or empty text."""
        if not text:
            return b""
        if len(self) > MAX_WORDS:
            self.older = dict(self)
            self.clear()
        if "\r" not in text:
            # A word after "\r" has no space before it; all others do.
            words = ("\r" + text.replace("\n", " \n \r")).split(" ")
            try:
                return b"".join(map(self.__getitem__, words))
            except TypeError:  # a word that is not safe on its own
                pass
        return self.library(text)

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = self.older[word] if word in self.older else self.word(word)
        return ids

    def word(self, word: str) -> bytes | None:
        """Ids of one word, or None where white space inside or around it could change the split."""
        if word == "\n":
            return self.library(word)
        if word[-1:] in (",", ".") and word[:-1].isalpha():
            return self[word[:-1]] + self["\r" + word[-1]]
        body = word[1:] if word[:1] == "\r" else word
        if body.split() != [body]:
            return None
        whole = body if body is not word else " " + word
        ids = array("H")
        for piece in [whole] if body.isalpha() else PIECES.findall(whole):
            as_bytes = piece.encode().decode("latin-1").translate(self.alphabet)
            ids.extend([t.id for t in self.model.tokenize(as_bytes)])
        return ids.tobytes()


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This Python worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
