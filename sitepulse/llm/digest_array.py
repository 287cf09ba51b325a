"""A set of strings as a sorted array of 64-bit digests in one memory-mapped file.

The file holds the XXH64 digests in ascending order, where each full string
starts, one value byte for each string, and the strings.  A lookup searches the
digests of many strings at once and then compares the full strings, so strings
that share a digest are told apart.  Workers map the file instead of loading
it; those on one machine share its pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from xxhash import xxh64_intdigest

from sitepulse.session import new_run_dir


def digests(strings: Iterable[bytes], n: int) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, strings), np.uint64, n)


def encoded(values: Mapping[str, int], digest=digests) -> bytes:
    """The file for strings with a value of 0 to 255 each."""
    strings = [s.encode("utf-8") for s in values]
    keys = digest(strings, len(strings))
    order = np.argsort(keys, kind="stable")
    ends = np.cumsum([0, *(len(strings[i]) for i in order)], dtype="<u8")
    kept = np.fromiter(values.values(), np.uint8, len(strings))
    return b"".join([np.array([len(strings)], "<u8").tobytes(), keys[order].astype("<u8").tobytes(), ends.tobytes(),
                     kept[order].tobytes(), *(strings[i] for i in order)])


class DigestArray:
    """Lookups in such a file."""

    def __init__(self, path: str, digest=digests):
        n = int(np.fromfile(path, "<u8", 1)[0])
        self._digest = digest
        self._keys = np.memmap(path, "<u8", "r", 8, (n,)) if n else np.zeros(0, "<u8")
        self._ends = np.memmap(path, "<u8", "r", 8 * (n + 1), (n + 1,))
        rest = np.memmap(path, np.uint8, "r", 8 * (2 * n + 2)) if n else np.zeros(0, np.uint8)
        self._values, self._strings = rest[:n], rest[n:]

    def find(self, strings: list[str]) -> dict[str, int]:
        """The values of those strings that the file holds."""
        texts = [s.encode("utf-8") for s in strings]
        keys = self._digest(texts, len(texts))
        first, last = np.searchsorted(self._keys, keys, "left"), np.searchsorted(self._keys, keys, "right")
        found = {}
        for i in np.flatnonzero(last > first).tolist():
            for at in range(first[i], last[i]):
                if self._strings[self._ends[at]:self._ends[at + 1]].tobytes() == texts[i]:
                    found[strings[i]] = int(self._values[at])
        return found


@lru_cache(maxsize=4)
def shared_array(name: str) -> DigestArray:
    """The array that :func:`share` sent to the workers under ``name``."""
    return DigestArray(SparkFiles.get(name))


def share(spark: SparkSession, values: Mapping[str, int], name: str) -> str:
    """Write the file to the session's checkpoint folder and send it to every executor; returns its name there."""
    folder = new_run_dir(spark, name)
    name = folder.rsplit("/", 1)[-1]
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(encoded(values)))
    finally:
        out.close()
    context.addFile(f"{folder}/{name}")
    return name
