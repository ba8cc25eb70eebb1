"""Token ids of a vocabulary that splits texts into words first, with every word encoded once.

Its tokens end in a mark where a word ends. With a space in place of the mark, they form a
byte-pair vocabulary in which a token's id is its rank, and new words are encoded many times
faster than by the tokenizer, with the same ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: The same for lower-case ASCII, in which letters are a to z.
ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+"
#: Texts with these are left to the tokenizer: its special tokens, control characters that
#: only some call white space, and characters on whose kind versions of Unicode differ.
UNSETTLED = re.compile(r"<\||[\x1c-\x1f՘-῿₀-₟Ꟁ-꯿\U00010000-\U0010ffff]")
WORDS_KEPT = 300_000
WORD_END = "</w>"


def vocabulary_path() -> str:
    """The lower-case vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokens(path: str) -> dict[bytes, int]:
    """The vocabulary's tokens as bytes, with a space where a word ends, and their ids."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # In such files printable bytes stand for themselves, the others for characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + n): b for n, b in enumerate(sorted({*range(0x100)} - {*printable}))}
    words = ((token.removesuffix(WORD_END), token.endswith(WORD_END), number) for token, number in vocabulary.items())
    return {bytes(map(byte_of.get, token)) + b" " * ends: number for token, ends, number in words}


class WordEncoder:
    """Encodes texts as the tokenizer does, but every word only once while it is remembered."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        tokens = byte_tokens(path)
        self.byte_pairs = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=tokens, special_tokens={})
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[number for token, number in tokens.items() if len(token) > 1 and token.endswith(b" ")]] = True
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_ascii = re.compile(ASCII_PATTERN).findall

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return self.split_ascii(text.lower())
        # Python alone writes a sigma that ends a word in another way.
        return self.split(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        ids = np.array(self.byte_pairs.encode_ordinary(" ".join(words) + " "), "<u4")
        ends, data = (np.flatnonzero(self.ends_word[ids]) + 1).tolist(), ids.tobytes()
        self.known.update((word, data[4 * a : 4 * b]) for word, a, b in zip(words, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        settled = [None if UNSETTLED.search(text) else self.words(text) for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list({word for words in settled if words for word in words if word not in self.known})
        if new:
            self.learn(new)
        known = self.known
        return [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if words is None else b"".join([known[word] for word in words])
            for text, words in zip(texts, settled)
        ]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python process."""
    return WordEncoder(path)
