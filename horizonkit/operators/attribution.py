"""Crediting facts to the next anchor of their key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.operators.features import by_key, clean_facts


def credited_facts(
    anchors: DataFrame, facts: DataFrame, *, anchor_id: str = "event_id", key: str = "cid", anchor_time: str = "eventdate", fact_time: str = "sessiondate"
) -> DataFrame:
    """The facts that lead up to an anchor, with its id.

    A fact goes to its key's earliest anchor on or after the fact's day; of several on
    that day, to the one with the smallest id.  Facts without such an anchor are left out.
    Only the distinct days of a key are put in order, so a window partition is bounded by
    the calendar; facts then look their day up.
    """
    facts = clean_facts(facts, key, fact_time)
    ends = anchors.where(F.col(key).isNotNull() & F.col(anchor_time).isNotNull()).groupBy(key, F.col(anchor_time).alias(fact_time)).agg(F.min(anchor_id).alias(anchor_id))
    days = facts.select(key, fact_time).distinct().join(ends.select(key).distinct(), key, "left_semi")
    days = days.unionByName(ends, allowMissingColumns=True).groupBy(key, fact_time).agg(F.max(anchor_id).alias(anchor_id))
    following = Window.partitionBy(key).orderBy(F.desc(fact_time)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = by_key(days, key).select(key, fact_time, F.last(anchor_id, ignorenulls=True).over(following).alias(anchor_id)).where(F.col(anchor_id).isNotNull())
    return facts.join(days, [key, fact_time])


def credited_totals(anchors: DataFrame, credited: DataFrame, *, anchor_id: str = "event_id", fact_time: str = "sessiondate", ids: str = "sessionids", keep=("event_id", "cid", "eventdate")) -> DataFrame:
    """Per anchor: rows, distinct ids, page and view sums and first day of the facts credited to it."""
    sums = credited.groupBy(anchor_id).agg(
        F.count("*").alias("session_rows"), F.sum(F.col("pagecount").cast("long")).alias("page_sum"), F.sum(F.col("viewcount").cast("long")).alias("view_sum"), F.min(fact_time).alias("first_day")
    )
    seen = by_key(credited.select(anchor_id, F.explode(F.array_distinct(ids)).alias("_id")).where("_id is not null"), anchor_id, "_id").distinct()
    distinct = seen.groupBy(anchor_id).agg(F.count("*").alias("distinct_ids"))
    rows = anchors.join(sums, anchor_id, "left").join(distinct, anchor_id, "left")
    counts = [F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("session_rows", "distinct_ids", "page_sum", "view_sum")]
    return rows.select(*keep, *counts, "first_day")
