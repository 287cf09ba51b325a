"""How people use the site over time: sessions and returning visitors.

One user, such as a monitor that calls the site all day, can send a large part
of all visits.  Nothing here therefore brings a user's visits together before
they have been aggregated to a number of rows that depends on time alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.operators.metrics import VISIT

HALF_HOUR_MS = 30 * 60 * 1000


def visit_sessions(events: DataFrame, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Sessions of each user: ``user_id, start_ms, end_ms, visits``.

    A visit belongs to the session of the user's visit before it if at most
    ``gap_ms`` lies between them by event time.  Sessions may last for days.

    Visits in the same slot of ``gap_ms`` always share a session, so they are
    aggregated by user and slot first, on the map side too.  What is then
    ordered per user is one row for each slot with visits, at most 48 a day
    with the default gap, however many visits there are.
    """
    if gap_ms < 0:
        raise ValueError(f"gap_ms must not be negative: {gap_ms}")
    ms = F.col("event_ms")
    slot = ms - F.pmod(ms, F.lit(max(gap_ms, 1)).cast("long"))
    slots = (events.where(F.col("type_id") == VISIT).groupBy("user_id", slot.alias("_slot"))
             .agg(F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms"), F.count("*").alias("visits")))
    by_time = Window.partitionBy("user_id").orderBy("_slot")
    apart = F.col("start_ms") - F.lag("end_ms").over(by_time) > gap_ms
    numbered = slots.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(by_time))
    return (numbered.groupBy("user_id", F.coalesce("_session", F.lit(0)).alias("_session"))
            .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("visits").alias("visits"))
            .drop("_session"))


def visitor_retention_from_records(records: DataFrame) -> DataFrame:
    """Per day, its distinct visitors and those who also visited the day before.

    Takes classified records, copies included: they change no set of users.
    Each visit counts for its own day and as a sign of return for the next, so
    one grouping by day and user answers both, without joining days.
    """
    visit = F.col("type_id") == VISIT
    marks = F.array(F.struct(F.col("day").alias("day"), F.lit(True).alias("visited")),
                    F.struct(F.date_add("day", 1).alias("day"), F.lit(False).alias("visited")))
    # A generator, not a filter: Spark would push a filter into the parse and repeat it for every rule.
    users = (records.select("user_id", F.inline(F.when(visit, marks))).groupBy("day", "user_id")
             .agg(F.bool_or("visited").alias("visited"), F.bool_or(~F.col("visited")).alias("day_before")))
    return (users.groupBy("day").agg(F.count_if("visited").alias("visitors"),
                                     F.count_if(F.col("visited") & F.col("day_before")).alias("returning_visitors"))
            .where(F.col("visitors") > 0))


def audience_from_records(records: DataFrame) -> DataFrame:
    """Per day with visits: its visitors, new ones, and those of the 7 and the 30 days that end with it.

    Takes classified records, copies included: they change no set of users.
    A user is among the week's visitors from a visit's day on, until seven
    days have passed or the next day with a visit takes over.  So each user adds one at
    the start of such a span and takes one off behind its end, and running
    sums over the days give all counts; no visit is repeated for each day of a window.
    """
    # A generator, not a filter: Spark would push a filter into the parse and repeat it for every rule.
    visit_day = F.when(F.col("type_id") == VISIT, F.array(F.struct("day")))
    users = records.select("user_id", F.inline(visit_day)).distinct()
    by_day = Window.partitionBy("user_id").orderBy("day")  # one row for each day with a visit
    spans = users.select("day", F.lag("day").over(by_day).isNull().cast("long").alias("new"),
                         F.lead("day").over(by_day).alias("following"))

    def change(day: Column, visitors: int, new: Column, week: int, month: int) -> Column:
        return F.struct(day.alias("day"), F.lit(visitors).alias("visitors"), new.alias("new_visitors"),
                        F.lit(week).alias("week"), F.lit(month).alias("month"))

    none = F.lit(0).cast("long")
    changes = spans.select(F.inline(F.array(
        change(F.col("day"), 1, F.col("new"), 1, 1),
        change(F.least(F.date_add("day", 7), "following"), 0, none, -1, 0),
        change(F.least(F.date_add("day", 30), "following"), 0, none, 0, -1))))
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("visitors", "new_visitors", "week", "month")])
    until = Window.orderBy("day")  # one row for each day
    return (daily.select("day", "visitors", "new_visitors", F.sum("week").over(until).alias("weekly_visitors"),
                         F.sum("month").over(until).alias("monthly_visitors"))
            .where(F.col("visitors") > 0))
