"""The site metrics stream.

Reads site messages as a stream, validates them and keeps the counter store
current after every micro-batch, restartably and without double counting.

Design:

* Validation is the narrow per-row transform of
  :func:`sitepulse.operators.events.classify_messages`.
* Replayed records are removed by record key, however late they come and in
  whatever order partitions are read.  The keys seen so far stay in RocksDB
  on the executors' disks, so this state grows with the number of records.
  Records are parsed where they are read; only parsed columns are shuffled.
* Each micro-batch writes three delta tables to folders ``batch_id=<n>`` in
  overwrite mode, so a replayed batch replaces its own output:

  - ``deltas``        additive counters (store, row_key, qualifier, count);
  - ``visitor_days``  the batch's distinct (day, user_id) pairs, from which the
    exact distinct visitors per day are counted across all batches;
  - ``quarantine``    rejected records with their reason.

* The counter store is the newest snapshot plus later deltas plus the
  distinct counts, read by :func:`read_site_counters`.
* Compaction folds the log into a snapshot ``upto=<n>``.  Later batches start a
  new log ``after=<n>``, so the folded ones are never listed or read again and
  can be deleted or archived at any time.
* After a batch's counter writes, when the last export is older than
  ``refresh_seconds`` (an hour), the top-N article and search boards are
  re-exported, after compacting the delta log into a new snapshot when
  ``compact_every_batches`` batches have passed since the last one.

Late events count toward their own day however late they are: no watermark
is applied to event time.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from sitepulse.operators import counters as c
from sitepulse.operators import events as ev
from sitepulse.operators import metrics as m
from sitepulse.operators.leaderboards import leaderboard_line, top_n
from sitepulse.sinks.files import write_lines
from sitepulse.sinks.tables import last_unit, write_unit
from sitepulse.streaming.runner import EVERY_5_SECONDS, large_state

DELTAS, VISITOR_DAYS, QUARANTINE, BOARDS, SNAPSHOT, VISITOR_SNAPSHOT = (
    "deltas", "visitor_days", "quarantine", "leaderboards", "snapshot", "visitor_snapshot")


@dataclass
class SiteStreamConfig:
    out_dir: str
    checkpoint: str
    refresh_seconds: float = 3600.0
    top_n: int = 10
    tz: str = "UTC"
    # Compact at a refresh once this many batches have passed since the last
    # snapshot (an hour of 5-second batches).
    compact_every_batches: int = 720
    # Partitions of the de-duplication state, fixed at the first start of a
    # checkpoint; None keeps spark.sql.shuffle.partitions.
    state_partitions: int | None = None


def additive_deltas(valid: DataFrame) -> DataFrame:
    """Counter increments of a set of valid events (distinct visitors excluded)."""
    t = F.col("type_id")
    day = F.date_format(F.col("day"), "yyyy-MM-dd")

    def key(store: str, row_key):
        return F.struct(F.lit(store).alias("store"), row_key.alias("row_key"))

    keys = (F.when(t == m.VISIT, F.array(key("visit", day)))
            .when(t == m.REGISTRATION, F.array(key("register", day)))
            .when(t == m.ARTICLE_VIEW, F.array(key("active", F.concat(day, F.lit("_"), F.col("article_id"))),
                                               key("total", F.col("article_id"))))
            .when(t == m.SEARCH, F.array(key("select", F.col("search_content")))))
    return (valid.select(F.explode(keys).alias("k"))
            .groupBy(F.col("k.store").alias("store"), F.col("k.row_key").alias("row_key"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("store", "row_key", F.lit(c.COUNT).alias("qualifier"), "count"))


def visitor_day_pairs(valid: DataFrame) -> DataFrame:
    """Distinct (day, user_id) pairs of the visits."""
    return (valid.where(F.col("type_id") == m.VISIT)
            .select(F.date_format(F.col("day"), "yyyy-MM-dd").alias("day"), "user_id").distinct())


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _snapshot(spark: SparkSession, out_dir: str) -> int:
    """The last batch in the newest snapshot; -1 without one."""
    upto = last_unit(spark, f"{out_dir}/{SNAPSHOT}")
    return -1 if upto is None else upto


def _folded_and_later(spark: SparkSession, out_dir: str, snapshot: str, log: str, upto: int) -> list[DataFrame]:
    """What there is of a snapshot and of the log after it."""
    parts = [spark.read.parquet(f"{out_dir}/{snapshot}/upto={upto}") if upto >= 0 else None,
             _read_or_none(spark, f"{out_dir}/{log}/after={upto}")]
    return [part for part in parts if part is not None]


def _visitor_days(spark: SparkSession, out_dir: str, upto: int) -> DataFrame:
    """Distinct (day, user_id) pairs of all batches."""
    pairs = spark.createDataFrame([], "day string, user_id string")
    for part in _folded_and_later(spark, out_dir, VISITOR_SNAPSHOT, VISITOR_DAYS, upto):
        pairs = pairs.unionByName(part.select(F.col("day").cast("string"), "user_id"))
    return pairs.distinct()


def read_site_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counter store of a site metrics run.

    Keyed counts are the newest snapshot (if any) plus the deltas of later
    batches; distinct visitors per day count distinct users over all
    visitor-day pairs; the five totals are folded from those and are always
    present.  A compaction that runs meanwhile changes nothing.
    """
    upto = _snapshot(spark, out_dir)
    keyed = spark.createDataFrame([], "store string, row_key string, qualifier string, count bigint")
    for part in _folded_and_later(spark, out_dir, SNAPSHOT, DELTAS, upto):
        keyed = c.increment_counters(keyed, part)
    distinct = (_visitor_days(spark, out_dir, upto).groupBy("day").agg(F.count("user_id").alias("count"))
                .select(F.lit("visit").alias("store"), F.col("day").alias("row_key"),
                        F.lit(c.DISTINCT).alias("qualifier"), F.col("count").cast("bigint")))
    keyed = keyed.unionByName(distinct)
    return keyed.unionByName(c.totals_from_keyed(keyed))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{QUARANTINE}")


def compact_site_counters(spark: SparkSession, out_dir: str) -> None:
    """Fold all complete batches of the log into a new snapshot, which takes their place.

    A running stream compacts its own log; call this only between runs.  Reads
    then cost the size of the store, not the length of the history.  Returning visitors stay exact, as the snapshot keeps the visitor pairs.
    """
    before = _snapshot(spark, out_dir)
    upto = last_unit(spark, f"{out_dir}/{DELTAS}/after={before}")
    if upto is None:
        return
    current = (read_site_counters(spark, out_dir).where(F.col("qualifier") == c.COUNT)
               .where(~((F.col("store") == "total") & F.col("row_key").isin(*m.TOTAL_NAMES))))
    # The counters come last: a snapshot without them does not count.
    _visitor_days(spark, out_dir, before).write.mode("overwrite").parquet(f"{out_dir}/{VISITOR_SNAPSHOT}/upto={upto}")
    current.write.mode("overwrite").parquet(f"{out_dir}/{SNAPSHOT}/upto={upto}")


def export_boards(spark: SparkSession, out_dir: str, n: int) -> DataFrame:
    """Export the top-``n`` article and search boards of the current store."""
    counters = read_site_counters(spark, out_dir).where(F.col("qualifier") == c.COUNT)
    articles = counters.where((F.col("store") == "total") & ~F.col("row_key").isin(*m.TOTAL_NAMES))
    searches = counters.where(F.col("store") == "select")
    boards = []
    for name, rows in (("articles", articles), ("searches", searches)):
        board = (top_n(rows.select(F.col("row_key").alias("key"), "count"), "key", "count", n)
                 .withColumn("line", leaderboard_line("key", "count")))
        # The run's own export folder: each refresh replaces the last export.
        write_lines(board, f"{out_dir}/{BOARDS}/{name}", replace=True)
        boards.append(board.withColumn("board", F.lit(name)))
    return boards[0].unionByName(boards[1])


def last_refresh(spark: SparkSession, out_dir: str) -> tuple[float | None, int | None]:
    """When the boards were last exported (epoch seconds), and after which batch."""
    log = _read_or_none(spark, f"{out_dir}/{BOARDS}/_refresh_log")
    return (None, None) if log is None else tuple(log.agg(F.max("refreshed_at"), F.max_by("batch_id", "refreshed_at")).first())


def make_batch_writer(spark: SparkSession, cfg: SiteStreamConfig):
    """The ``foreachBatch`` function of the stream."""
    state = {"last_refresh": last_refresh(spark, cfg.out_dir)[0],
             "last_snapshot": _snapshot(spark, cfg.out_dir)}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            write_unit(batch.where(F.col("status") == "rejected").select(*ev.RECORD_KEY, "value", "reason"),
                       f"{cfg.out_dir}/{QUARANTINE}", "batch_id", batch_id)
            valid, log = batch.where(F.col("reason") == ev.VALID), f"after={state['last_snapshot']}"
            if batch_id > state["last_snapshot"]:  # else a batch that runs again after it was folded
                write_unit(visitor_day_pairs(valid), f"{cfg.out_dir}/{VISITOR_DAYS}/{log}", "batch_id", batch_id)
                write_unit(additive_deltas(valid), f"{cfg.out_dir}/{DELTAS}/{log}", "batch_id", batch_id)
        finally:
            batch.unpersist()
        now = time.time()
        last = state["last_refresh"]
        if last is None or now - last >= cfg.refresh_seconds:
            if batch_id - state["last_snapshot"] >= cfg.compact_every_batches:
                compact_site_counters(spark, cfg.out_dir)
                state["last_snapshot"] = _snapshot(spark, cfg.out_dir)
            export_boards(spark, cfg.out_dir, cfg.top_n)
            spark.createDataFrame([(now, batch_id)], "refreshed_at double, batch_id long") \
                .write.mode("append").parquet(f"{cfg.out_dir}/{BOARDS}/_refresh_log")
            state["last_refresh"] = now

    return process


def validated_stream(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Classified records, each record key once."""
    classified = ev.classify_messages(messages, tz).select(
        *ev.RECORD_KEY, "status", "reason",
        F.when(F.col("status") == "rejected", F.col("value")).alias("value"),
        *ev.EVENT_COLUMNS)
    return classified.dropDuplicates(ev.RECORD_KEY)


def start_site_metrics(spark: SparkSession, messages: DataFrame, cfg: SiteStreamConfig,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; ``trigger`` defaults to a 5-second processing time.

    The query keeps its state in RocksDB, in ``cfg.state_partitions`` parts if
    that is set.
    """
    with large_state(spark, cfg.state_partitions):
        return (validated_stream(messages, cfg.tz).writeStream
                .foreachBatch(make_batch_writer(spark, cfg))
                .option("checkpointLocation", cfg.checkpoint)
                .trigger(**(trigger or EVERY_5_SECONDS))
                .start())
