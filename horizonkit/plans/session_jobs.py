"""Jobs that relate each session row to one customer event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horizonkit import storage
from horizonkit.operators.attribution import credited_facts, credited_totals
from horizonkit.plans import catalog
from horizonkit.plans.publish import publish_parquet


def attribute_sessions(events: DataFrame, sessions: DataFrame, output: str) -> DataFrame:
    """Credits each session row to its customer's next event and totals them per event.

    The credited rows, with their event_id, are written as Parquet to the new folder
    ``output``; the totals are computed from there.
    """
    events = events.dropDuplicates(["event_id"])
    credited = events.sparkSession.read.parquet(publish_parquet(credited_facts(events, sessions), output))
    return credited_totals(events, credited)


def session_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer event: rows, distinct ids, sums and first day of the sessions that led up to it."""
    output = storage.new_work_dir(spark, "credited-sessions")
    return attribute_sessions(catalog.anchors(spark, folder), catalog.facts(spark, folder), output)
