"""Token ids of whole texts through a cache of their words.

A tokenizer that splits texts at white space gives a word the same ids
wherever it stands, so each task encodes a word once and joins the ids.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: The characters with Unicode's White_Space property.
WHITE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
#: A word with the one space before it, or what white space is left over.
SPACED_WORD = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
WORD = re.compile(f"[^{WHITE}]+")
#: Letters that lower-case and compose alike everywhere, and signs that never join with them.
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-įı-ɏ", r"!-&(-/:-@\[-`{-~"
PLAIN = re.compile(f" ?[{LETTERS}]+")
#: A word of such letters and signs falls into runs of either; apostrophes and digits have rules of their own.
MIXED = re.compile(f" ?[{LETTERS}{SIGNS}]+")
RUN = re.compile(f" ?[{LETTERS}]+| ?[{SIGNS}]+")
#: Byte-level tokenizers show each byte as a character: itself if it can be seen, else one after U+00FF.
_SEEN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SEEN)))}

CACHED_WORDS = 1_500_000
LONGEST_CACHED = 48


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Maps a word to the bytes of its ids, encoding it when it is first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.model, self.dtype = self.tokenizer.model, np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.packed = [i.to_bytes(self.dtype.itemsize, "little") for i in range(size)]
        #: Whether white space has no ids of its own and words no space before them.
        self.drops_space = not self.tokenizer.encode("  ", add_special_tokens=False).ids
        self.lowers = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.split = (WORD if self.drops_space else SPACED_WORD).findall
        # A plain word is one piece for a byte-level tokenizer, with a visible sign for the space.
        self.byte_level = '"ByteLevel"' in json.dumps(json.loads(self.tokenizer.to_str())["pre_tokenizer"])

    def __missing__(self, word: str) -> bytes:
        if self.byte_level and PLAIN.fullmatch(word):
            word_bytes = (word.lower() if self.lowers else word).encode("utf-8")
            ids = [token.id for token in self.model.tokenize(word_bytes.decode("latin-1").translate(BYTE_SIGNS))]
            found = b"".join(map(self.packed.__getitem__, ids))
        elif self.byte_level and MIXED.fullmatch(word) and len(runs := RUN.findall(word)) > 1:
            found = b"".join(map(self.__getitem__, runs))  # mostly a known word with a comma or a full stop
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = b"".join(map(self.packed.__getitem__, ids))
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text, little-endian, ``dtype`` wide each."""
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One cache for each Python worker, kept from task to task."""
    return WordIds(path)
