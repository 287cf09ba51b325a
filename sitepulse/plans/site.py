"""Jobs over the site message stream table (batch form).

Each job reads ``site_messages`` under ``base``, validates it and aggregates.
Every job works on one row per record identity (replayed copies removed).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import delivery
from sitepulse.operators import events as ev
from sitepulse.operators import leaderboards as lb
from sitepulse.operators import metrics as m
from sitepulse.operators import visits as v
from sitepulse.sources.tables import SITE_MESSAGES, read_table, spread_if_undersplit


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return spread_if_undersplit(read_table(spark, base, SITE_MESSAGES), ev.RECORD_KEY)


def _valid(spark: SparkSession, base: str, tz: str = "UTC", **kw) -> DataFrame:
    return ev.valid_events(_messages(spark, base), tz, **kw)


def message_values(spark: SparkSession, base: str) -> DataFrame:
    """Payload text of every site message as delivered, copies included."""
    return ev.message_values(read_table(spark, base, SITE_MESSAGES))


def parse_events(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct record: valid / dropped / rejected status and typed event columns."""
    return ev.parse_events(_messages(spark, base))


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """The valid events only, one row per record."""
    return ev.clean_events(_messages(spark, base))


def events_of_type(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Valid events of one type_id (default 2, article views)."""
    return ev.events_of_type(_messages(spark, base), n)


def rejected_messages(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Records that fail validation, once each, with their text and reason,
    written to a quarantine table (a fresh run folder unless ``target``)."""
    from sitepulse.session import new_run_dir
    from sitepulse.sinks.tables import write_new

    target = target or new_run_dir(spark, "quarantine")
    write_new(ev.rejected_messages(_messages(spark, base)), target)
    return spark.read.parquet(target)


def reject_counts_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records per validation outcome; all six outcomes present."""
    return ev.reject_counts_by_reason(_messages(spark, base))


def project_json_fields(spark: SparkSession, base: str,
                        fields: tuple[str, ...] = ("type_id", "user_id", "article_id",
                                                   "search_content", "timestamp")) -> DataFrame:
    """Named top-level JSON fields of each object record, comma-joined for flat-file export."""
    return ev.project_json_fields(_messages(spark, base), fields)


def message_publish(spark: SparkSession, base: str,
                    write: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Valid events encoded as keyless JSON messages, published by ``write`` if given (see ``sinks.bus``)."""
    messages = ev.encode_events(_valid(spark, base))
    if write:
        write(messages)
    return messages


def daily_visits(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Valid visits per day of the event timestamp (late events count toward their own day)."""
    return m.daily_visits(_valid(spark, base, tz, types=[m.VISIT], columns=["type_id", "day"]))


def _records(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    # Classified records, copies included: for copy-insensitive distinct counts.
    # A well-split input is parsed where it lies, with no record shuffle.
    return ev.classify_messages(_messages(spark, base), tz)


def daily_visitors(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Exact distinct visitors per day over the whole input."""
    return m.daily_visitors_from_records(_records(spark, base, tz))


def daily_visitors_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors per day counted within each 5-second arrival batch, summed."""
    return m.daily_visitors_per_batch_from_records(_records(spark, base))


def approx_daily_visitors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day (bounded memory)."""
    return m.approx_daily_visitors_from_records(_records(spark, base), rsd)


def daily_registrations(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Registrations per day."""
    return m.daily_registrations(_valid(spark, base, tz, types=[m.REGISTRATION], columns=["type_id", "day"]))


def daily_article_views(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Article views per day and article."""
    return m.daily_article_views(_valid(spark, base, tz, types=[m.ARTICLE_VIEW], columns=["type_id", "day", "article_id"]))


def article_views(spark: SparkSession, base: str) -> DataFrame:
    """All-time views per article."""
    return m.article_views(_valid(spark, base, types=[m.ARTICLE_VIEW], columns=["type_id", "article_id"]))


def search_counts(spark: SparkSession, base: str) -> DataFrame:
    """All-time searches per exact term."""
    return m.search_counts(_valid(spark, base, types=[m.SEARCH], columns=["type_id", "search_content"]))


def daily_search_counts(spark: SparkSession, base: str) -> DataFrame:
    """Searches per day and exact term (searches with a timestamp only)."""
    return m.daily_search_counts(_valid(spark, base, types=[m.SEARCH], columns=["type_id", "day", "search_content"]))


def total_visits(spark: SparkSession, base: str) -> DataFrame:
    """All-time valid visits under the key total_visit."""
    return m.total_visits(_valid(spark, base, types=[m.VISIT], columns=["type_id"]))


def total_visitor_days(spark: SparkSession, base: str, mode: str = "exact") -> DataFrame:
    """Sum of daily distinct visitor counts under total_visit_distinct."""
    return m.total_visitor_days_from_records(_records(spark, base), mode)


def total_registrations(spark: SparkSession, base: str) -> DataFrame:
    """All-time registrations under the key total_register."""
    return m.total_registrations(_valid(spark, base, types=[m.REGISTRATION], columns=["type_id"]))


def total_article_views(spark: SparkSession, base: str) -> DataFrame:
    """All-time article views under the key total_active."""
    return m.total_article_views(_valid(spark, base, types=[m.ARTICLE_VIEW], columns=["type_id"]))


def total_searches(spark: SparkSession, base: str) -> DataFrame:
    """All-time searches under the key total_search."""
    return m.total_searches(_valid(spark, base, types=[m.SEARCH], columns=["type_id"]))


def metric_totals(spark: SparkSession, base: str) -> DataFrame:
    """The five all-time site totals in one table."""
    return m.metric_totals(_valid(spark, base, columns=["type_id", "day", "user_id"]))


def daily_site_report(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Per day: visits, exact distinct visitors, registrations and article views."""
    return m.daily_site_report(_valid(spark, base, tz, types=[m.VISIT, m.REGISTRATION, m.ARTICLE_VIEW], columns=["type_id", "day", "user_id"]))


def late_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per day and type: events, and those that arrived on a later UTC day."""
    return m.late_event_counts(_valid(spark, base, extra=["kafka_ts"], types=[m.VISIT, m.REGISTRATION, m.ARTICLE_VIEW], columns=["type_id", "day"]))


def daily_top_articles(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The N most viewed articles of each day."""
    return m.daily_top_articles(_valid(spark, base, types=[m.ARTICLE_VIEW], columns=["type_id", "day", "article_id"]), n)


def daily_top_searches(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The N most searched terms of each day."""
    return m.daily_top_searches(_valid(spark, base, types=[m.SEARCH], columns=["type_id", "day", "search_content"]), n)


def top_articles(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The N most viewed articles of all time (the article leaderboard)."""
    return lb.top_articles(_valid(spark, base, types=[m.ARTICLE_VIEW], columns=["type_id", "article_id"]), n)


def top_searches(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The N most searched terms of all time (the search leaderboard)."""
    return lb.top_searches(_valid(spark, base, types=[m.SEARCH], columns=["type_id", "search_content"]), n)


def daily_visits_and_visitors(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Visits and exact distinct visitors per day, as ``day, visits, visitors``."""
    report = m.daily_site_report(_valid(spark, base, tz, types=[m.VISIT, m.REGISTRATION, m.ARTICLE_VIEW], columns=["type_id", "day", "user_id"]))
    return report.where(F.col("visits") > 0).select("day", "visits", "visitors")


def store_messages_by_record(spark: SparkSession, base: str, table: str, path: str,
                             buckets: int = 64) -> None:
    """Store ``site_messages`` bucketed by record key.

    Jobs reading the stored table (``spark.table(table)``) then remove
    replayed copies without a shuffle: the de-duplication aggregate finds
    its input already clustered by the record key.
    """
    from sitepulse.sinks.tables import save_bucketed

    save_bucketed(read_table(spark, base, SITE_MESSAGES), table, ev.RECORD_KEY, buckets, path)


def hourly_leaderboard_history(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The top articles and searches as they stood at the end of every hour of arrival."""
    events = _valid(spark, base, extra=["kafka_ts"], types=[m.ARTICLE_VIEW, m.SEARCH],
                    columns=["type_id", "article_id", "search_content"])
    return lb.hourly_boards(events, read_table(spark, base, SITE_MESSAGES), n)


def visit_sessions(spark: SparkSession, base: str, gap_ms: int = v.HALF_HOUR_MS) -> DataFrame:
    """Sessions of each user: first and last visit and their number."""
    return v.visit_sessions(_valid(spark, base, types=[m.VISIT], columns=["type_id", "user_id", "event_ms"]), gap_ms)


def visitor_retention(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Distinct visitors per day, and how many of them also visited the day before."""
    return v.visitor_retention_from_records(_records(spark, base, tz))


def delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing and repeated offsets per topic and partition of the message bus."""
    return delivery.delivery_audit(read_table(spark, base, SITE_MESSAGES))


def audience_report(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Distinct visitors of each day and of the week and the month that end with it, and new visitors."""
    return v.audience_from_records(_records(spark, base, tz))


def trending_topics(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The articles and searches of each day whose demand rose most against the day before."""
    return lb.trending(_valid(spark, base, types=[m.ARTICLE_VIEW, m.SEARCH],
                              columns=["type_id", "day", "article_id", "search_content"]), n)


def search_suggestions(spark: SparkSession, base: str, n: int = 10, longest: int = 20) -> DataFrame:
    """The most searched terms for each beginning that a visitor may have typed."""
    return lb.search_suggestions(_valid(spark, base, types=[m.SEARCH], columns=["type_id", "search_content"]), n, longest)


def traffic_watch(spark: SparkSession, base: str) -> DataFrame:
    """Records of each kind that arrived in every hour, next to what is usual at that hour."""
    return delivery.hourly_traffic(_records(spark, base), read_table(spark, base, SITE_MESSAGES))
