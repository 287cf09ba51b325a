"""Groups of documents whose spot signatures are alike: an exact similarity join.

Sets of signatures can be alike only if their lengths are, so sets are
partitioned by length and meet those of their own and the next partition.
There, they meet where they share one of their rarest signatures: two similar
sets share several of them.  Only such pairs have their Jaccard similarity
computed.

A passage copied many times over would still bring all its copies together, so
groups grow in two steps.  First each set is compared with one leader wherever
it meets others: the set with the fewest rarer signatures, since edits leave
signatures of their own and an original has none.  Then only sets that meet
and are not yet in one group are compared, by sketches first: a bit in which two
sketches differ stands for at least one signature that only one of the sets has,
so most pairs that merely share a passage are left at once.  Many copies can be
edited so much that their leader is not like them: where meetings are crowded,
sets are therefore compared with several more leaders before all pairs are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.pandas.types import to_arrow_schema

from sitepulse.llm.components import components
from sitepulse.llm.frames import SUMMANDS, added_up, documents, fields, map_batches, small_batches, summands, with_columns, written
from sitepulse.llm.spot_signatures import compare_with_next, keyed, signatures

#: Similar sets share at least so many of the signatures they are met by (or all, if they are shorter).
SHARED = 4
#: Counters of how common signatures are.
COUNTED = 1 << 16
#: A length partition spans so many steps in which a set may grow and stay similar.
CLASS = 6
#: 64-bit words of a sketch.
SKETCH = 4
#: 64-bit words of the bit map that marks wanted sets.
MARKED = 1 << 18
#: A meeting of so many sets is crowded.  There, more leaders are tried before all pairs.
CROWD = 64
LEADERS = 32
#: Keeps rounding from losing a pair right at the limit.
SLACK = 1e-9

def _commonness(sets: DataFrame) -> np.ndarray:
    """How often signatures occur, counted together for all with the same last bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTED)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy() & COUNTED - 1, minlength=COUNTED)
        yield summands([total])

    total, = added_up(map_batches(sets.select("signatures"), count, fields(SUMMANDS)), 1)
    return total if len(total) else np.zeros(COUNTED)


def _meetings(sets: DataFrame, least: float) -> DataFrame:
    """Where each set can meet similar ones: ``meeting, set, n, place, home``.

    A meeting is a signature in a partition.  ``place`` counts the rarer
    signatures of the set.  Sets of the partition itself are at ``home`` there,
    those of the next one, short enough to be like some of them, are not.  Equal
    sets are left out within a task, but may come from several.
    """
    out = fields("meeting long, set long, n int, place int, home boolean")
    schema = to_arrow_schema(out)
    counted = sets.sparkSession.sparkContext.broadcast(_commonness(sets))

    def length_class(n: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(n, 1)) / (-CLASS * log(least - SLACK))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = counted.value, set()
        for batch in small_batches(batches):
            new = [not (s in seen or seen.add(s)) for s in batch.column(0).to_pylist()]
            batch = batch.filter(pa.array(new, pa.bool_()))
            n = pc.list_value_length(batch.column(1)).to_numpy().astype(np.int64)
            values, row = batch.column(1).flatten().to_numpy(), np.repeat(np.arange(len(n)), n)
            order = np.lexsort((values, counts[values & COUNTED - 1], row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            rare = np.flatnonzero(place < (n - np.ceil(least * n - SLACK) + SHARED)[row])
            own, lowest = length_class(n), length_class(least * n - SLACK)
            visits = rare[(lowest < own)[row[rare]]]
            at, home = np.append(rare, visits), np.arange(len(rare) + len(visits)) < len(rare)
            of = row[at]
            meeting = (own[of] - ~home << 32) + values[order][at].view(np.uint32)
            columns = meeting, batch.column(0).to_numpy()[of], n[of], place[at], home
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return map_batches(sets.select("set", "signatures"), run, out)


def _likely(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``sets`` whose ``set`` is in ``wanted``, and a few others.

    The wanted sets are marked in a bit map of fixed size, so that the others'
    signatures need not be exchanged.
    """
    word, bit = F.shiftright("set", 6).bitwiseAND(MARKED - 1), F.expr("shiftleft(1L, cast(set & 63 as int))")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))
    return (sets.withColumns({"word": word, "bit": bit}).join(F.broadcast(marks), "word")
            .where(F.col("marks").bitwiseAND(F.col("bit")) != 0).select(*sets.columns))


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The ``pairs(a, b)`` of sets whose Jaccard similarity is at least ``least``."""
    pairs = written(pairs, "spot-pairs")
    ends = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    sets = written(_likely(sets.select("set", "signatures"), ends).groupBy("set").agg(F.any_value("signatures").alias("signatures")), "spot-sets")
    first = sets.select(F.col("set").alias("a"), F.col("signatures").alias("of_a"))
    second = sets.select(F.col("set").alias("b"), F.col("signatures").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(first, "a").join(second, "b")
            .where(common * (1 + least) >= least * (F.size("of_a") + F.size("of_b")) - SLACK).select("a", "b"))


def _enough(n, least: float):
    """How many rare signatures a set of ``n`` shares with any similar one that is no longer."""
    return F.least(F.lit(SHARED), F.ceil(least * n - SLACK))


def _sketches(sets: DataFrame) -> DataFrame:
    """``set, sketch0, sketch1, ...``: whether an odd number of the signatures falls on each bit."""
    out = fields(", ".join(["set long", *(f"sketch{i} long" for i in range(SKETCH))]))
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n = pc.list_value_length(batch.column(1)).to_numpy().astype(np.int64)
            values = batch.column(1).flatten().to_numpy().view(np.uint32).astype(np.uint64)
            bit, word = np.uint64(1) << (values & np.uint64(63)), values >> np.uint64(6) & np.uint64(SKETCH - 1)
            words = [np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), np.cumsum(n) - n).view(np.int64)
                     for i in range(SKETCH)] if len(n) else [np.zeros(0, np.int64)] * SKETCH
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, words)], schema=schema)

    return map_batches(sets.where(F.size("signatures") > 0).select("set", "signatures"), run, out)


def _unsettled_pairs(meetings: DataFrame, groups: DataFrame, sets: DataFrame, least: float, leaders: int | None = None) -> DataFrame:
    """The pairs ``a, b`` that meet often enough to be similar and are not in one of the ``groups`` yet.

    ``meetings`` names no set twice at one.
    With ``leaders``, only those with one of so many sets of the largest group at each meeting.
    """
    of_set, of_meeting = Window.partitionBy("set"), Window.partitionBy("meeting")
    placed = (meetings.select("meeting", "set", "n", "home")
              .join(groups.withColumnRenamed("node", "set"), "set", "left")
              .withColumns({"group": F.coalesce("component", "set"), "meetings": F.count("*").over(of_set)})
              .where(F.col("meetings") >= _enough(F.col("n"), least)).drop("component", "meetings"))
    mixed = (placed.withColumn("mixed", F.min("group").over(of_meeting) != F.max("group").over(of_meeting)).where("mixed")
             .withColumn("size", F.count("*").over(Window.partitionBy("meeting", "group")))
             .withColumn("largest", F.max(F.struct("size", "group")).over(of_meeting)["group"]).drop("mixed", "size"))
    if leaders:
        first = F.row_number().over(Window.partitionBy("meeting", "group").orderBy("set")) <= leaders
        mixed = mixed.withColumn("first", first).where("first or group != largest")
    mixed = written(mixed.join(_sketches(sets).dropDuplicates(["set"]), "set"), "spot-mixed")
    a = mixed.where(F.col("group") != F.col("largest")).alias("a")
    b = (mixed.where(F.col("group") == F.col("largest")) if leaders else mixed).alias("b")
    differ = sum(F.bit_count(F.col(f"a.sketch{i}").bitwiseXOR(F.col(f"b.sketch{i}"))) for i in range(SKETCH))
    longer, shorter = F.greatest("a.n", "b.n"), F.least("a.n", "b.n")
    return (a.join(b, "meeting")
            .where((F.col("a.group") != F.col("b.group")) & (F.col("a.home") | F.col("b.home"))
                   & ((F.col("b.group") == F.col("a.largest")) | (F.col("a.set") < F.col("b.set")))
                   & (shorter >= least * longer - SLACK)
                   & (differ * (1 + least) <= (1 - least) * (shorter + longer) + SLACK))
            .groupBy(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b"))
            .agg(F.count("*").alias("shared"), F.max(longer).alias("n"))
            .where(F.col("shared") >= _enough(F.col("n"), least)).select("a", "b"))


def _document_groups(df: DataFrame, least: float) -> DataFrame:
    """``doc_id, text_key, group_id`` for each row of ``df(doc_id, text_key, text)``."""
    marked = with_columns(df, "text", "signatures array<int>", lambda texts: [[signatures(t).view("<i4") for t in texts]])
    docs = written(marked.select("doc_id", "text_key", F.xxhash64("signatures").alias("set"), "signatures"), "spot-documents")
    of_meeting = Window.partitionBy("meeting")
    meetings = written(_meetings(docs, least).withColumns({
        "leader": F.min(F.struct("place", "set")).over(of_meeting)["set"],
        "crowd": F.count("*").over(of_meeting),
        "met": F.min("set").over(of_meeting) != F.max("set").over(of_meeting)}).where("met").drop("met", "place").distinct(), "spot-meetings")
    led = (meetings.where(F.col("set") != F.col("leader")).groupBy(F.col("set").alias("a"), F.col("leader").alias("b"))
           .agg(F.count("*").alias("shared"), F.max("n").alias("n"))
           .where(F.col("shared") >= _enough(F.col("n"), least)).select("a", "b"))
    groups = components(_similar(led, docs, least))
    for some, leaders in (meetings.where(F.col("crowd") >= CROWD), LEADERS), (meetings, None):
        more = _similar(_unsettled_pairs(some, groups, docs, least, leaders), docs, least)
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    rooted = (docs.groupBy("set").agg(F.min("doc_id").alias("first_id")).join(groups.withColumnRenamed("node", "set"), "set", "left")
              .select("set", "first_id", F.coalesce("component", "set").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("group_id"))
    return docs.select("doc_id", "text_key", "set").join(rooted.join(named, "root"), "set").select("doc_id", "text_key", "group_id")


def similar_documents(df: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of each document by its spot signatures: ``doc_id, group_id``.

    Documents are linked if the Jaccard similarity of their signatures is at
    least ``least`` (above 0); a group is all that links reach, and ``group_id``
    its least id.  Null, empty and other texts without signatures are alike.
    Rows with a null id join groups, but name none unless all ids of the group
    are null.  Repeated rows are returned each; other columns are left out.
    Equal sets are recognised by a 64-bit hash.
    """
    return _document_groups(keyed(df, id_col, text_col), least).drop("text_key")


def document_fingerprints(spark: SparkSession, base: str, least: float = 0.8) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited version and the next document, and their groups.

    ``group_id`` is that of ``similar_documents``.
    """
    docs = documents(spark, base)
    groups = _document_groups(keyed(docs), least).where(~F.col("group_id").eqNullSafe(F.col("doc_id"))).distinct()
    return compare_with_next(docs, groups=written(groups, "spot-named"))
