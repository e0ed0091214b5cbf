"""Byte-level BPE ids of whole texts, each distinct word encoded once."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

#: the split pattern that belongs to the vocabulary
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the pattern's \s has it
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: the pattern never joins white space to what stands before it
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
END_OF_TEXT = "<|endoftext|>"
KNOWN_WORDS = 700_000


class ByteBpe(dict):
    """Maps a word with the white space before it to its ids, as little-endian
    unsigned 32-bit numbers; looks up new words in the library."""

    def __init__(self, folder: str, name: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encode_word = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.whole = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[word] = array("I", self.encode_word(word)).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids; none for null and empty text."""
        if not text:
            return b""
        if END_OF_TEXT in text:  # a special token inside the text keeps its own id
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, WORD.findall(text)))


@lru_cache(maxsize=2)
def encoder(folder: str, name: str = "byte_bpe_50k") -> ByteBpe:
    """One encoder per Python worker."""
    return ByteBpe(folder, name)


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, by default TOKENIZER_DIR; every executor reads this path."""
    return folder or os.environ["TOKENIZER_DIR"]
