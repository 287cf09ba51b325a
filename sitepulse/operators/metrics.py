"""Site metrics over validated events.

Most functions take the output of :func:`sitepulse.operators.events.valid_events`
(one row per record); the ``*_from_records`` distinct counts take classified
records with copies, which cannot change them.  Each returns a small
aggregate.  Aggregations combine on the map side, so a hot key
(a monitoring user, a viral article) is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.functions.dates import batch_start, utc_day

VISIT, REGISTRATION, ARTICLE_VIEW, SEARCH = 0, 1, 2, 3

# Names of the five all-time totals, as stored in the total counter table.
TOTAL_VISIT = "total_visit"
TOTAL_VISIT_DISTINCT = "total_visit_distinct"
TOTAL_REGISTER = "total_register"
TOTAL_ACTIVE = "total_active"
TOTAL_SEARCH = "total_search"
TOTAL_NAMES = [TOTAL_VISIT, TOTAL_VISIT_DISTINCT, TOTAL_REGISTER, TOTAL_ACTIVE, TOTAL_SEARCH]


def _of_type(events: DataFrame, t: int) -> DataFrame:
    return events.where(F.col("type_id") == F.lit(t))


def _count() -> Column:
    return F.count(F.lit(1))


def _single_total(agg: Column, metric: str, events: DataFrame) -> DataFrame:
    # A global aggregate yields one row even over no input; 0 when empty.
    return events.agg(F.coalesce(agg, F.lit(0)).cast("bigint").alias("total")).select(
        F.lit(metric).alias("metric"), "total")


def daily_visits(events: DataFrame) -> DataFrame:
    """Visits per day; repeated visits by one user all count."""
    return _of_type(events, VISIT).groupBy("day").agg(_count().alias("visits"))


def daily_visitors(events: DataFrame) -> DataFrame:
    """Exact distinct users per day over the whole input.

    Insensitive to replayed copies, so it may run on un-deduplicated events.
    """
    return (_of_type(events, VISIT).groupBy("day")
            .agg(F.count_distinct("user_id").alias("visitors")))


def daily_visitors_per_batch(events: DataFrame) -> DataFrame:
    """Distinct users per day counted within each 5-second arrival batch and
    summed over batches, the way a per-batch stream job counts them.

    Needs ``kafka_ts``; copies share their record's batch, so this is also
    insensitive to replays.
    """
    visits = _of_type(events, VISIT).withColumn("_batch", batch_start(F.col("kafka_ts")))
    return visits.groupBy("day").agg(F.count_distinct("_batch", "user_id").alias("visitors"))


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (bounded memory).

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well within 5% of the exact count.  Copies never raise it.
    """
    return (_of_type(events, VISIT).groupBy("day")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors")))


def daily_registrations(events: DataFrame) -> DataFrame:
    return _of_type(events, REGISTRATION).groupBy("day").agg(_count().alias("registrations"))


def daily_article_views(events: DataFrame) -> DataFrame:
    return (_of_type(events, ARTICLE_VIEW).groupBy("day", "article_id")
            .agg(_count().alias("views")))


def article_views(events: DataFrame) -> DataFrame:
    return _of_type(events, ARTICLE_VIEW).groupBy("article_id").agg(_count().alias("views"))


def search_counts(events: DataFrame) -> DataFrame:
    """All-time searches per exact term, with or without a timestamp."""
    return (_of_type(events, SEARCH).groupBy(F.col("search_content").alias("term"))
            .agg(_count().alias("searches")))


def daily_search_counts(events: DataFrame) -> DataFrame:
    """Searches per day and exact term; searches without a timestamp are left out."""
    return (_of_type(events, SEARCH).where(F.col("day").isNotNull())
            .groupBy("day", F.col("search_content").alias("term"))
            .agg(_count().alias("searches")))


def total_visits(events: DataFrame) -> DataFrame:
    return _single_total(F.count_if(F.col("type_id") == VISIT), TOTAL_VISIT, events)


def total_registrations(events: DataFrame) -> DataFrame:
    return _single_total(F.count_if(F.col("type_id") == REGISTRATION), TOTAL_REGISTER, events)


def total_article_views(events: DataFrame) -> DataFrame:
    return _single_total(F.count_if(F.col("type_id") == ARTICLE_VIEW), TOTAL_ACTIVE, events)


def total_searches(events: DataFrame) -> DataFrame:
    return _single_total(F.count_if(F.col("type_id") == SEARCH), TOTAL_SEARCH, events)


def total_visitor_days(events: DataFrame, mode: str = "exact") -> DataFrame:
    """Sum over days of the daily distinct visitor counts (not lifetime users).

    ``mode`` is ``exact`` (distinct per day) or ``per_batch`` (distinct per
    day and 5-second batch).
    """
    return _visitor_day_total(_by_mode(mode, daily_visitors, daily_visitors_per_batch)(events))


def _by_mode(mode: str, exact, per_batch):
    if mode not in ("exact", "per_batch"):
        raise ValueError(f"mode must be 'exact' or 'per_batch', not {mode!r}")
    return exact if mode == "exact" else per_batch


def _visitor_day_total(daily: DataFrame) -> DataFrame:
    return _single_total(F.sum("visitors"), TOTAL_VISIT_DISTINCT, daily)


def metric_totals(events: DataFrame) -> DataFrame:
    """The five all-time totals as (metric, total) rows, in one pass.

    Visitor-days are the distinct (day, user) pairs among visits.
    """
    visit = F.col("type_id") == VISIT
    agg = events.agg(
        F.count_if(visit).alias(TOTAL_VISIT),
        F.count_distinct(F.when(visit, F.col("day")), F.when(visit, F.col("user_id"))).alias(TOTAL_VISIT_DISTINCT),
        F.count_if(F.col("type_id") == REGISTRATION).alias(TOTAL_REGISTER),
        F.count_if(F.col("type_id") == ARTICLE_VIEW).alias(TOTAL_ACTIVE),
        F.count_if(F.col("type_id") == SEARCH).alias(TOTAL_SEARCH),
    )
    return unpivot_totals(agg)


def unpivot_totals(wide: DataFrame) -> DataFrame:
    """One-row frame with a column per total name to ``metric, total`` rows."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("total"))
        for name in TOTAL_NAMES])).alias("t")).select("t.metric", "t.total")


def daily_site_report(events: DataFrame) -> DataFrame:
    """Per day: visits, exact distinct visitors, registrations, article views."""
    visit = F.col("type_id") == VISIT
    return (events.where(F.col("type_id").isin(VISIT, REGISTRATION, ARTICLE_VIEW))
            .groupBy("day")
            .agg(F.count_if(visit).alias("visits"),
                 F.count_distinct(F.when(visit, F.col("user_id"))).alias("visitors"),
                 F.count_if(F.col("type_id") == REGISTRATION).alias("registrations"),
                 F.count_if(F.col("type_id") == ARTICLE_VIEW).alias("article_views")))


def late_event_counts(events: DataFrame) -> DataFrame:
    """Per (day, type): events, and those that arrived on a later UTC day.

    Needs ``kafka_ts``.  Late events still count toward their own day in every
    counter; this only reports them.
    """
    late = utc_day(F.col("kafka_ts")) > F.col("day")
    return (events.where(F.col("type_id").isin(VISIT, REGISTRATION, ARTICLE_VIEW))
            .groupBy("day", "type_id")
            .agg(_count().alias("events"), F.count_if(late).alias("late_events")))


def daily_top_articles(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed articles of each day, ties by article id.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so only ``n`` candidates per day and partition move.
    """
    views = daily_article_views(events)
    w = Window.partitionBy("day").orderBy(F.desc("views"), F.asc("article_id"))
    return (views.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("day", "rank", "article_id", "views"))


def daily_top_searches(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most searched terms of each day, ties by term (code-point order)."""
    w = Window.partitionBy("day").orderBy(F.desc("searches"), F.asc("term"))
    return (daily_search_counts(events).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("day", "rank", "term", "searches"))


# Distinct counts over classified records, without de-duplication.
#
# Replayed copies cannot change a distinct count, so these read the output of
# classify_messages directly and skip the record shuffle.  They never filter
# the classified rows (a filter would be pushed into the parse with every rule
# inlined); the event columns of non-valid records are null, so a conditional
# aggregate ignores them, and only the aggregate's output is filtered.


def _visit_users() -> Column:
    return F.when(F.col("type_id") == VISIT, F.col("user_id"))


def daily_visitors_from_records(records: DataFrame) -> DataFrame:
    """:func:`daily_visitors` over classified records (copies allowed)."""
    return (records.groupBy("day").agg(F.count_distinct(_visit_users()).alias("visitors"))
            .where(F.col("visitors") > 0))


def daily_visitors_per_batch_from_records(records: DataFrame) -> DataFrame:
    """:func:`daily_visitors_per_batch` over classified records (copies allowed)."""
    batch = F.when(F.col("type_id") == VISIT, batch_start(F.col("kafka_ts")))
    return (records.groupBy("day").agg(F.count_distinct(batch, _visit_users()).alias("visitors"))
            .where(F.col("visitors") > 0))


def approx_daily_visitors_from_records(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`approx_daily_visitors` over classified records (copies allowed)."""
    est = F.approx_count_distinct(_visit_users(), rsd)
    return (records.groupBy("day").agg(est.cast("double").alias("visitors"))
            .where(F.col("visitors") > 0))


def total_visitor_days_from_records(records: DataFrame, mode: str = "exact") -> DataFrame:
    """:func:`total_visitor_days` over classified records (copies allowed)."""
    daily = _by_mode(mode, daily_visitors_from_records, daily_visitors_per_batch_from_records)
    return _visitor_day_total(daily(records))
