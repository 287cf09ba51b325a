"""Near-duplicate groups by SimHash fingerprints and a join of binary tries.

A fingerprint has a bit for each majority among the hashes of a text's
shingles, so texts that share most shingles differ in few bits.  Links between
fingerprints come from a trie joined with itself: pairs of nodes are followed
down together, each differing bit is added up, and a pair is left as soon as
it has more than the links allow.

The trie is cut into buckets for that.  Two fingerprints that differ in at
most ``k`` bits agree on one of ``k + 1`` blocks of bits, so each fingerprint
goes to one bucket per block; a bucket that is still large is divided again by
blocks of the bits it has not fixed yet.  Copies share one fingerprint and
count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitepulse.llm.components import components
from sitepulse.llm.frames import documents, fields, kept_of, map_batches, with_columns, written

SEED = 42
BITS = 64
#: Buckets with more fingerprints than this are divided again.
BUCKET = 1 << 15
#: Rows whose buckets are walked together, and node pairs held at once.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 1 << 18, 1 << 20


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64 majority bits over the XXH64 hashes of a text's word shingles, as a signed number.

    A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = [xxhash.xxh64_intdigest(s, SEED) for s in shingles]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add the column ``fingerprint`` (a signed 64-bit number)."""
    return with_columns(df, text_col, "fingerprint long",
                        lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def _blocks(fixed: int, parts: int) -> list[int]:
    """``fixed`` with each of ``parts`` blocks of the other bits, as masks."""
    free = [b for b in range(BITS) if not fixed >> b & 1]
    return [fixed | sum(1 << int(b) for b in block) for block in np.array_split(free, parts) if len(block)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """Rows ``mask, value, fingerprint``; prints in a bucket agree on the bits of its mask."""
    def divided(rows: DataFrame, masks: Column) -> DataFrame:
        return (rows.withColumn("mask", F.explode(masks))
                .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"), "fingerprint"))

    level = _blocks(0, max_bits + 1)
    rows, ready = divided(prints, F.array(*[F.lit(_signed(m)) for m in level])), None
    while True:
        large = written(rows.groupBy("mask", "value").count().where(F.col("count") > BUCKET), "large-buckets")
        if large.isEmpty():
            return rows if ready is None else ready.unionByName(rows)
        small = rows.join(large, ["mask", "value"], "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        below = {m: _blocks(m, max_bits + 1) for m in level}
        following = F.create_map(*[x for m, ms in below.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(n)) for n in ms]))])
        # Blocks of different masks can add up to the same mask.
        rows = divided(rows.join(large, ["mask", "value"], "left_semi"), following[F.col("mask")]).distinct()
        level = sorted({n for ms in below.values() for n in ms})


class _Links:
    """A spanning forest of the links seen so far."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.root, b, a)
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def trie_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same bucket that connect all within ``max_bits`` bits.

    ``prints`` (unsigned) rise within each run of equal ``bucket`` numbers.  A
    trie node is a range of rows; a pair of single rows is compared at once.
    """
    distinct, number = np.unique(prints, return_inverse=True)
    links = _Links(len(distinct))
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    low, high = edges[:-1], edges[1:]
    low, high = low[high - low > 1], high[high - low > 1]
    todo = [(BITS - 1, low, high, low, high, np.zeros(len(low), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while todo:
        bit, a0, a2, b0, b2, differ = todo.pop()
        single = (a2 - a0 == 1) & (b2 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            links.add(number[a[near]], number[b[near]])
            a0, a2, b0, b2, differ = (x[~single] for x in (a0, a2, b0, b2, differ))
        if not len(a0):
            continue
        if len(a0) > PAIRS_AT_ONCE:
            for part in np.array_split(np.arange(len(a0)), 2):
                todo.append((bit, a0[part], a2[part], b0[part], b2[part], differ[part]))
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        below = ones[bit]
        a1, b1 = a2 - (below[a2] - below[a0]), b2 - (below[b2] - below[b0])
        same = a0 == b0
        pairs = [(a0, a1, b0, b1, differ, None), (a1, a2, b1, b2, differ, None),
                 (a0, a1, b1, b2, differ + 1, None), (a1, a2, b0, b1, differ + 1, ~same)]
        kept = []
        for x0, x2, y0, y2, d, only in pairs:
            keep = (x2 > x0) & (y2 > y0) & (d <= max_bits) & ~((x0 == y0) & (x2 - x0 == 1))
            keep = keep if only is None else keep & only
            kept.append([x[keep] for x in (x0, x2, y0, y2, d)])
        todo.append((bit - 1, *(np.concatenate(x) for x in zip(*kept))))
    apart = np.flatnonzero(links.root != np.arange(len(distinct)))
    return distinct[apart], distinct[links.root[apart]]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` bits apart."""
    out = fields("a long, b long")
    schema = to_arrow_schema(out)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        new = np.concatenate([[False], np.any(rows[1:, :2] != rows[:-1, :2], axis=1)])
        a, b = trie_links(np.cumsum(new), rows[:, 2].copy().view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1))
            n += len(held[-1])
            if n >= ROWS_AT_ONCE:
                rows = np.concatenate(held)
                whole = np.flatnonzero(np.any(rows[:, :2] != rows[-1, :2], axis=1))  # the last bucket may go on
                cut = int(whole[-1]) + 1 if len(whole) else 0
                if cut:
                    yield linked(rows[:cut])
                held, n = [rows[cut:]], len(rows) - cut
        if n:
            yield linked(np.concatenate(held))

    # The order of unsigned numbers within a bucket: the sign bit comes last.
    rows = (_buckets(prints, max_bits).repartition("mask", "value")
            .sortWithinPartitions("mask", "value", F.col("fingerprint") < 0, "fingerprint"))
    return map_batches(rows, run, out)


def near_duplicate_groups(df: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                          text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """The near-duplicate group of each document: ``doc_id, fingerprint, component_id, root``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; a group is all that links reach.  ``component_id`` is its least id
    and ``root`` its least fingerprint.  Rows with a null id join groups, but
    name none unless all ids of the group are null.  Repeated rows are returned
    each.  Of the other columns only those ``carried`` are returned.
    """
    prints = written(with_fingerprints(
        df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *carried),
        shingle_words=shingle_words).drop("text"), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    linked = components(fingerprint_links(classes.select("fingerprint"), max_bits))
    classes = (classes.join(linked, classes["fingerprint"] == linked["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    named = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(named, "root").select("fingerprint", "root", "component_id")
    digits = lambda name: F.lpad(F.lower(F.hex(name)), 16, "0").alias(name)
    return prints.join(named, "fingerprint").select(
        "doc_id", digits("fingerprint"), "component_id", digits("root"), *carried)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, up to three differing bits."""
    return near_duplicate_groups(documents(spark, base))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Corpus stage: keep one document of each near-duplicate group, the one with the least id.

    Null ids count as the greatest; texts that share that id are told apart by
    their hashes, and of equal rows one stays.
    """
    key = ["id_key", "text_key"]

    def firsts(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumns({"id_key": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "text_key": F.xxhash64("text")})
        first = (near_duplicate_groups(keyed, carried=tuple(key)).groupBy("root")
                 .agg(F.min(F.struct(*key)).alias("first")).select("first.*"))
        return keyed.join(first, key, "left_semi").dropDuplicates(key)

    return kept_of(docs, firsts)
