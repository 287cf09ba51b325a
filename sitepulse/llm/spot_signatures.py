"""Document fingerprints from the words that follow common words (SpotSigs).

Wherever a common word stands, it and the two content words after it form a
signature.  Boilerplate has few such spots and running text many, so the set
of signatures tells texts apart by their prose.  Two sets are compared by their
Jaccard similarity, which their sizes bound.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitepulse.llm.frames import TEXTS_AT_ONCE, fields, map_batches, small_batches

#: Common words of English, German, French and Spanish.
COMMON = frozenset("""the a an of and to in is it that for on with as was are by this be at from or not
der die das und in zu den mit von ist ein eine nicht sich auf für im dem des auch
le la les de des un une et en est que qui dans pour par sur pas au du il
el los las del y una por con para se su al lo como más""".encode().split())
CHAIN = 2
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MARKS = b".,;:!?\"'()#*$%&|<>"
#: Bytes of text that a task packs together for the exchange.
PACKED = 1 << 26
#: How hard texts are compressed for it.
LEVEL = 9
LEAST_ID = -(1 << 63)


def signatures(text: str) -> np.ndarray:
    """The sorted 32-bit hashes of a text's spot signatures.

    The start of a text counts as a common word, so any text with a word has a
    signature.  In a text without common words, such as a table, each word counts as one.
    """
    words = text.encode("utf-8").translate(LOWER, MARKS).split()
    content = [word for word in words if word not in COMMON]
    spots = [i for i, word in enumerate(words) if word in COMMON]
    chains = {b" ".join((words[i], *content[i - k:i - k + CHAIN])) for k, i in enumerate(spots)}
    if not spots:
        chains = {b" ".join(words[i:i + 1 + CHAIN]) for i in range(len(words))}
    if content:
        chains.add(b" ".join((b"", *content[:CHAIN])))
    return np.unique(np.array([xxhash.xxh32_intdigest(c) for c in chains], "<u4"))


def fingerprint(found: np.ndarray) -> str:
    """The signatures as text: base64 of their little-endian 32-bit hashes in rising order."""
    return base64.b64encode(found.tobytes()).decode()


def parsed(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 1 for two empty ones.

    0 if it can't reach ``least`` because the sizes differ too much.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(a) + len(b) - common)


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, group_id long")
#: A document (or, without a text, the group of one) in the part of the id range where it is compared.
PLACED = "part int, borrowed boolean, doc_id long, text_key long, group_id long, text string"


def _compared(doc_id: int | None, group: int | None, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    cut = len(text) // 3
    edited = text[:len(text) - cut] + following[:cut]
    changed = signatures(edited)
    return (doc_id, len(text), sha256(edited.encode("utf-8")).hexdigest(), fingerprint(own), fingerprint(changed),
            likeness(own, changed), likeness(own, next_own), group)


def _first_ids(ids: DataFrame) -> np.ndarray:
    """The highest id in each of about as many ranges of ids as a shuffle has partitions, rising."""
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ids.select(F.coalesce("doc_id", F.lit(LEAST_ID)).alias("id")).repartitionByRange(parts, "id")
    return np.array(sorted(r[0] for r in ranges.groupBy(F.spark_partition_id()).agg(F.max("id").alias("id")).select("id").collect()),
                    np.int64)


def _packed(rows: DataFrame, firsts: np.ndarray) -> DataFrame:
    """``part, rows``: the documents of each part of the id range, compressed many at a time.

    The first document of a part follows the last one of the part above, which
    therefore borrows it.
    """
    placed = to_arrow_schema(fields(PLACED))

    def chunks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids = table["doc_id"].fill_null(LEAST_ID).to_numpy()
        part = np.searchsorted(firsts, ids)
        lent = np.flatnonzero(firsts[part] == ids)
        row, target = np.append(np.arange(len(ids)), lent), np.append(part, (part[lent] + 1) % len(firsts))
        order = np.argsort(target, kind="stable")
        for found in np.split(order, np.flatnonzero(np.diff(target[order])) + 1):
            columns = [pa.array(target[found], pa.int32()), pa.array(found >= len(ids)), *table.take(row[found]).columns]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, placed) as out:
                out.write_table(pa.Table.from_arrays(columns, schema=placed))
            yield pa.RecordBatch.from_arrays([pa.array([target[found[0]]], pa.int32()),
                                              pa.array([zstandard.compress(sink.getvalue(), LEVEL)])], ["part", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in small_batches(batches):
            if waiting and sum(b.nbytes for b in waiting) + batch.nbytes > PACKED:
                yield from chunks(waiting)
                waiting = []
            if batch.num_rows:
                waiting.append(batch)
        if waiting:
            yield from chunks(waiting)

    return map_batches(rows.select("doc_id", "text_key", "group_id", "text"), run, fields("part int, rows binary"))


def keyed(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_key, text``, with the empty text for null and a hash that tells rows with the same id apart."""
    text = F.coalesce(text_col, F.lit(""))
    return df.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def compare_with_next(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: DataFrame | None = None) -> DataFrame:
    """Fingerprint each text and compare it with an edited version and with the next document.

    Documents follow each other in descending id (null ids last, rows with the
    same id by a hash of their text), and the first follows the last.  In the edited text the
    last third is replaced by as much of the start of the next document.

    ``groups`` (``doc_id, text_key, group_id``) names the groups of documents;
    ``group_id`` is the document's own id where it names none.  They travel
    with the texts, so the fingerprints need no exchange of their own.
    """
    docs = keyed(df, id_col, text_col)
    firsts = _first_ids(docs)
    packed = _packed(docs.withColumn("group_id", F.lit(None).cast("long")), firsts)
    if groups is not None:
        packed = packed.unionByName(_packed(groups.withColumn("text", F.lit(None).cast("string")), firsts))
    out = fields(COMPARED)
    out_schema = to_arrow_schema(out)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents of a part in their order, borrowed ones last.  A part is about as large as any shuffled partition."""
        pieces = [pa.ipc.open_stream(zstandard.decompress(rows.as_py())).read_all() for batch in batches for rows in batch.column(1)]
        if pieces:
            part = pa.concat_tables(pieces).combine_chunks()
            pieces.clear()
            keys = part.drop_columns("text").append_column("named", pc.is_valid(part["text"]))
            order = pc.sort_indices(keys, [("part", "ascending"), ("borrowed", "ascending"), ("doc_id", "descending"),
                                           ("text_key", "ascending"), ("named", "ascending")])
            for i in range(0, len(order), TEXTS_AT_ONCE):
                yield from part.take(order[i:i + TEXTS_AT_ONCE]).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = named = None
        for batch in unpacked(batches):
            rows = []
            for borrowed, doc_id, key, group, text in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if text is None:
                    named = doc_id, key, group
                    continue
                own = signatures(text)
                if last:
                    rows.append(_compared(*last, text, own))
                last = None if borrowed else (doc_id, named[2] if named and named[:2] == (doc_id, key) else doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out_schema)], schema=out_schema)

    return map_batches(packed.repartitionById(max(1, len(firsts)), "part"), compare, out)
