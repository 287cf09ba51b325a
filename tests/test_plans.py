"""Physical plan shape: no Python evaluation, pushed filters, bounded top-N."""

import pytest


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_visitor_counts_skip_the_record_shuffle(spark, sf001):
    from sitepulse.operators import events, metrics

    # A well-split input (no spread): the only shuffles are the aggregation's.
    records = events.classify_messages(spark.read.parquet(f"{sf001}/site_messages.parquet"))
    for df in (metrics.daily_visitors_from_records(records),
               metrics.approx_daily_visitors_from_records(records)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(topic" not in text, text
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("from_json(") == 1
