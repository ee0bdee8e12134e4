"""Activity behind all events of one type together.

The type of an event is compared without surrounding white space and case
(:func:`horizonkit.operators.reports.normalized_type`); null is a type of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horizonkit.functions.measures import DEFAULT_HORIZONS
from horizonkit.operators.features import facts_of_likely_keys
from horizonkit.operators.reports import normalized_type

#: A value is frequent if it makes up more than this share of its type's values.
FREQUENT = 1 / 2000
#: Values that a summary tracks; its counts are off by at most 3.5 / TRACKED of all values.
TRACKED = 1 << 17


def event_type_reach(
    anchors: DataFrame,
    facts: DataFrame,
    *,
    key: str = "cid",
    anchor_time: str = "eventdate",
    type_col: str = "event_type",
    fact_time: str = "sessiondate",
    ids: str = "sessionids",
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Per event type and horizon: distinct ids, keys and fact rows that any event of the type reaches.

    A fact is reached for horizon ``r`` if an event of the type has its key and a day
    no more than ``r`` days before the fact's.  The key's last event of the type decides,
    so no fact meets more than one row per type.  Each id, key and row is given the
    smallest horizon that reaches it; adding these up gives exact counts that merge over
    any number of customers.
    """
    horizons = sorted(horizons)
    kind = normalized_type(F.col(type_col)).alias("event_type")
    last = anchors.where(F.col(key).isNotNull() & F.col(anchor_time).isNotNull()).groupBy(key, kind).agg(F.max(F.col(anchor_time).cast("long")).alias("_last"))
    facts = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull()).withColumn("_day", F.col(fact_time).cast("long"))

    def step(day: Column) -> Column:
        """Number of the smallest horizon that reaches the day, or null."""
        return F.coalesce(*[F.when(day - F.col("_last") <= int(r), F.lit(i)) for i, r in enumerate(horizons)])

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("_h is not null").groupBy("event_type", "_h").agg(F.count("*").alias(name))

    days = facts.groupBy(key, "_day").agg(F.count("*").alias("_n")).join(last, key).withColumn("_h", step(F.col("_day"))).where("_h is not null")
    # ids travel to the join in their arrays, a fraction of the size of one row each
    reached = facts_of_likely_keys(facts, anchors, key).select(key, "_day", ids).join(last, key).withColumn("_h", step(F.col("_day"))).where("_h is not null")
    seen = reached.select("event_type", "_h", F.explode(F.array_distinct(ids)).alias("_id")).where("_id is not null")
    found = counted(seen.groupBy("event_type", "_id").agg(F.min("_h").alias("_h")), "distinct_ids")
    found = found.unionByName(counted(days.groupBy("event_type", key).agg(F.min("_h").alias("_h")), "customers"), allowMissingColumns=True)
    found = found.unionByName(days.groupBy("event_type", "_h").agg(F.sum("_n").alias("session_rows")), allowMissingColumns=True)

    # every type with every horizon, so that types without facts have zeros
    types = anchors.select(kind).distinct().withColumn("_h", F.lit(len(horizons)))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(int(r)).alias("horizon_days")) for i, r in enumerate(horizons)]))
    rows = found.unionByName(types, allowMissingColumns=True).select("*", each.alias("_x")).select("*", "_x.*")
    inside = F.col("_h") <= F.col("_i")
    names = ("distinct_ids", "customers", "session_rows")
    return rows.groupBy("event_type", "horizon_days").agg(*[F.coalesce(F.sum(F.when(inside, F.col(n))), F.lit(0).cast("long")).alias(n) for n in names])


def event_type_frequent_ids(
    anchors: DataFrame,
    facts: DataFrame,
    *,
    key: str = "cid",
    type_col: str = "event_type",
    ids: str = "sessionids",
    frequent: float = FREQUENT,
    tracked: int = TRACKED,
) -> DataFrame:
    """Per event type, the ids that make up an unusual share of its customers' traffic.

    All facts of keys with an event of the type count once, with every non-null id in
    them; N is the number of these ids.  Ids with more than ``frequent * N`` occurrences
    are listed, none with less than half as many is, and ``occurrences`` is off by at
    most ``3.5 / tracked * N``.  Each task keeps a summary of bounded size for a type,
    and only summaries are shuffled.
    """
    if 3.5 / tracked > frequent / 4:
        raise ValueError(f"tracking {tracked} values is too coarse for a share of {frequent}")
    types = anchors.where(F.col(key).isNotNull()).select(key, normalized_type(F.col(type_col)).alias("event_type")).distinct()
    seen = facts.join(types, key).select("event_type", F.explode(ids).alias("_id")).where("_id is not null")
    most = min(int(2 / frequent), tracked)
    top = seen.groupBy("event_type").agg(F.count("*").alias("_n"), F.call_function("approx_top_k", F.col("_id"), F.lit(most), F.lit(tracked)).alias("_top"))
    listed = top.select("event_type", "_n", F.explode("_top").alias("_x"))
    return listed.where(F.col("_x.count") > F.col("_n") * (0.75 * frequent)).select("event_type", F.col("_x.item").alias("id"), F.col("_x.count").alias("occurrences"))
