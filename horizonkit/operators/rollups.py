"""Compact rollups of the facts: per (key, element), per (key, day) and per key.

Distinct-element counts never collect a key's elements into one value: the
elements are exploded, deduplicated with a shuffle on (key, element), and then
counted with another partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _zero(c):
    return F.coalesce(c, F.lit(0).cast("long"))


def _elements(facts: DataFrame, key: str, ids: str, *cols: str, distinct_in_row: bool = True) -> DataFrame:
    arr = F.array_distinct(F.col(ids)) if distinct_in_row else F.col(ids)
    return facts.select(key, *cols, F.explode(arr).alias("id")).where(F.col("id").isNotNull())


def first_seen_ids(
    facts: DataFrame, *, key: str = "cid", fact_time: str = "sessiondate", ids: str = "sessionids"
) -> DataFrame:
    """Per (key, element): first and last day seen and number of occurrences.

    Rows need a non-null key and day; repeats within an array and repeated
    rows all count as occurrences.
    """
    f = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull())
    return (
        _elements(f, key, ids, fact_time, distinct_in_row=False)
        .groupBy(key, "id")
        .agg(
            F.min(fact_time).alias("first_day"),
            F.max(fact_time).alias("last_day"),
            F.count(F.lit(1)).alias("occurrences"),
        )
    )


def daily_rollup(
    facts: DataFrame,
    *,
    key: str = "cid",
    fact_time: str = "sessiondate",
    ids: str = "sessionids",
    page: str = "pagecount",
    view: str = "viewcount",
) -> DataFrame:
    """One row per (key, day): rows, page and view sums, distinct and newly seen elements.

    ``new_ids`` counts the day's elements that the key saw on no earlier day,
    so per key they add up to the key's distinct elements over all days.
    """
    f = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull())
    stats = f.groupBy(key, fact_time).agg(
        F.count(F.lit(1)).alias("session_rows"),
        _zero(F.sum(F.col(page).cast("long"))).alias("page_sum"),
        _zero(F.sum(F.col(view).cast("long"))).alias("view_sum"),
    )
    # in order of day, the elements of a key need one shuffle and no table of all of them in memory
    before = F.lag(fact_time).over(Window.partitionBy(key, "id").orderBy(fact_time))
    seen = _elements(f, key, ids, fact_time).select(key, fact_time, before.alias("_before"))
    seen = seen.where(F.col("_before").isNull() | (F.col("_before") < F.col(fact_time)))
    counts = seen.groupBy(key, fact_time).agg(F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("_before").isNull()).alias("new_ids"))
    return (
        stats.join(counts, [key, fact_time], "left")
        .select(
            key, fact_time, "session_rows", "page_sum", "view_sum",
            _zero(F.col("distinct_ids")).alias("distinct_ids"), _zero(F.col("new_ids")).alias("new_ids"),
        )
    )


def lifetime_totals(
    facts: DataFrame,
    *,
    key: str = "cid",
    fact_time: str = "sessiondate",
    ids: str = "sessionids",
    page: str = "pagecount",
    view: str = "viewcount",
) -> DataFrame:
    """Per non-null key over all its rows: rows, sums, distinct elements, first and last day."""
    f = facts.where(F.col(key).isNotNull())
    stats = f.groupBy(key).agg(
        F.count(F.lit(1)).alias("session_rows"),
        _zero(F.sum(F.col(page).cast("long"))).alias("page_sum"),
        _zero(F.sum(F.col(view).cast("long"))).alias("view_sum"),
        F.min(fact_time).alias("first_day"),
        F.max(fact_time).alias("last_day"),
    )
    distinct = (
        _elements(f, key, ids).select(key, "id").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    return stats.join(distinct, key, "left").select(
        key, "session_rows", "page_sum", "view_sum", _zero(F.col("distinct_ids")).alias("distinct_ids"),
        "first_day", "last_day",
    )
