"""Rollups, data checks and reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horizonkit.operators import approx, event_types, reports, rollups
from horizonkit.plans import catalog

# First and last day number the session facts are expected to cover
# (2021-01-01 and 2023-12-31).
SESSION_SPAN = (18628, 19722)


def first_seen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and session id: first and last day and occurrences."""
    return rollups.first_seen_ids(catalog.facts(spark, folder))


def daily_customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and day: rows, sums, distinct ids and newly seen ids."""
    return rollups.daily_rollup(catalog.facts(spark, folder))


def customer_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer over all session rows: rows, sums, distinct ids, first and last day."""
    return rollups.lifetime_totals(catalog.facts(spark, folder))


def unmatched_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Customer event rows whose customer has no session row."""
    return reports.unmatched_anchors(catalog.anchors(spark, folder), catalog.facts(spark, folder))


def sessions_without_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with sessions but no event, with their rows and sums."""
    return reports.facts_without_anchor(catalog.anchors(spark, folder), catalog.facts(spark, folder))


def top_customers_by_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers with the most session rows."""
    return reports.top_keys_by_rows(catalog.facts(spark, folder), k=20)


def anchor_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events and customers per normalised event type."""
    return reports.anchor_counts_by_type(catalog.anchors(spark, folder))


def session_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows per number of days between session day and arrival day."""
    return reports.arrival_lag(catalog.facts(spark, folder))


def session_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows breaking each data rule."""
    return reports.session_quality_report(catalog.facts(spark, folder), span=SESSION_SPAN)


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Customer events with each event_id once."""
    return reports.dedupe_by_id(catalog.anchors(spark, folder), id_col="event_id")


def duplicate_session_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows delivered more than once, with their number of copies."""
    return reports.duplicate_rows(catalog.facts(spark, folder))


def customer_distinct_ids_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct session ids per customer over all history."""
    return approx.distinct_per_key_approx(catalog.facts(spark, folder))


def daily_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers with a session on each day."""
    return approx.distinct_keys_per_day_approx(catalog.facts(spark, folder))


def event_type_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type and default horizon: distinct session ids, customers and session rows."""
    return event_types.event_type_reach(catalog.anchors(spark, folder), catalog.facts(spark, folder))


def event_type_frequent_ids_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids with an unusual share of the traffic of customers with a given event type."""
    return event_types.event_type_frequent_ids(catalog.anchors(spark, folder), catalog.facts(spark, folder))
