"""Byte-level BPE by replaying merges over all distinct words at once.

Instead of encoding text by text, a task gathers the words it has not met yet
and lays their bytes end to end.  An index leads from each mergeable pair to
the places where it stands.  Merges are then applied in rank order, each at all
its places, and only the neighbours of a merged pair are looked at again.  The
ids are those that encoding each word on its own gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.frames import documents, with_columns
from sitepulse.llm.word_ids import CACHED_WORDS, LONGEST_CACHED, SPACED_WORD, tokenizer_file

#: The split pattern that goes with the rank files.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Bytes replayed together; longer lists of words are taken in slices.
BYTES_AT_ONCE = 1 << 20
SHIFT = 20
BETWEEN, GONE = -1, -2


class MergeReplay:
    """Encodes and decodes by the ranks of a vocabulary file (base64 token and rank a line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.token = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.token[rank] = token
        self.decimal = list(map(str, range(len(self.token))))
        self.dtype = np.dtype("<u2" if len(self.token) <= 1 << 16 else "<u4")
        self.packed = [i.to_bytes(self.dtype.itemsize, "little") for i in range(len(self.token))]
        self.of_byte = [self.ranks[bytes([b])] for b in range(256)]
        #: Every pair of tokens whose bytes together are a token, with that token's rank.
        self.pairs = {a << SHIFT | b: rank for token, rank in self.ranks.items() for i in range(1, len(token))
                      if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None}
        self.known: dict[str, bytes] = {}

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word."""
        pairs, of_byte = self.pairs, self.of_byte
        symbols = list(chain.from_iterable([*map(of_byte.__getitem__, word), BETWEEN] for word in words))
        n = len(symbols)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        index: dict[int, list[int]] = {}
        for place, (a, b) in enumerate(zip(symbols, symbols[1:])):
            if a >= 0 <= b and (rank := pairs.get(a << SHIFT | b)) is not None:
                index.setdefault(rank, []).append(place)
        heap = list(index)
        heapify(heap)
        while heap:
            rank = heappop(heap)
            places = index.pop(rank)
            places.sort()
            waiting = -1  # a word in which an earlier merge has become possible waits for it
            for place in places:
                if place < waiting:
                    if rank not in index:
                        index[rank] = []
                        heappush(heap, rank)
                    index[rank].append(place)
                    continue
                a, after = symbols[place], right[place]
                if a < 0 or after >= n or (b := symbols[after]) < 0 or pairs.get(a << SHIFT | b) != rank:
                    continue  # changed since it was indexed
                symbols[place], symbols[after] = rank, GONE
                right[place] = after = right[after]
                left[after] = place
                before = left[place]
                for at, a, b in ((before, symbols[before] if before >= 0 else BETWEEN, rank), (place, rank, symbols[after])):
                    if a >= 0 <= b and (new := pairs.get(a << SHIFT | b)) is not None:
                        if new in index:
                            index[new].append(at)
                        else:
                            index[new] = [at]
                            heappush(heap, new)
                        if new < rank:
                            waiting = symbols.index(BETWEEN, place)
        found, word = [], []
        for symbol in symbols:
            if symbol >= 0:
                word.append(symbol)
            elif symbol == BETWEEN:
                found.append(word)
                word = []
        return found

    def learn(self, words: Iterable[str]) -> list[str]:
        """Encode words with the space before them and keep their ids; returns what is too long to be kept for good."""
        known, packed, long, todo = self.known, self.packed, [], []
        split = {word: PATTERN.findall(word) for word in words}
        for piece in set(chain.from_iterable(split.values())).difference(known):
            rank = self.ranks.get(piece.encode("utf-8"))
            if rank is None:
                todo.append(piece)
            else:
                known[piece] = packed[rank]
        held, size = [], 0
        for i, piece in enumerate(todo, 1):
            held.append(piece)
            size += len(piece)
            if size >= BYTES_AT_ONCE or i == len(todo):
                for new, ids in zip(held, self.replay([p.encode("utf-8") for p in held])):
                    known[new] = b"".join(map(packed.__getitem__, ids))
                held, size = [], 0
        for word, pieces in split.items():
            if word not in known:
                known[word] = b"".join(map(known.__getitem__, pieces))
            if len(word) > LONGEST_CACHED:
                long += [word, *(piece for piece in pieces if len(piece) > LONGEST_CACHED)]
        return long

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = list(map(SPACED_WORD.findall, texts))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        long = self.learn(set(chain.from_iterable(split)).difference(self.known))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.dtype) for words in split]
        for word in long:
            self.known.pop(word, None)
        return found

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@lru_cache(maxsize=1)
def merge_replay(path: str) -> MergeReplay:
    """One vocabulary and word cache for each Python worker, kept from task to task."""
    return MergeReplay(path)


def with_bpe_ids(df: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each text by the rank file ``ranks``; none for a null or empty text."""
    return with_columns(df, text_col, "ids array<int>", lambda texts: [merge_replay(ranks).encode_batch(texts)])


def document_bpe_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and hash of each document's token ids, and the hash of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)

    def run(texts: list[str]) -> list[list]:
        bpe, counts, encoded, decoded = merge_replay(ranks), [], [], []
        for some in (texts[i:i + 500] for i in range(0, len(texts), 500)):
            for ids in map(np.ndarray.tolist, bpe.encode_batch(some)):
                counts.append(len(ids))
                encoded.append(sha256(",".join(map(bpe.decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(sha256(bpe.decode(ids)).hexdigest())
        return [counts, encoded, decoded]

    return with_columns(documents(spark, base).select("doc_id", "text"), "text",
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", run).drop("text")
