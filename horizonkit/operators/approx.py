"""Approximate distinct counts with mergeable HLL sketches.

Sketches are built per (key, day) with a map-side partial aggregation, so no
shuffle ever carries individual elements; running unions of the daily
sketches over a per-key window give the horizon estimates.  ``lg_k`` = 14
gives a relative standard error of about 0.8%; small sets are kept exactly by
the sketch, so an empty set estimates to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.functions.measures import DEFAULT_HORIZONS
from horizonkit.operators.features import anchor_cutoffs, clean_facts

LG_K = 14


def horizon_distinct_approx(
    anchors: DataFrame,
    facts: DataFrame,
    *,
    key: str = "cid",
    anchor_time: str = "eventdate",
    fact_time: str = "sessiondate",
    ids: str = "sessionids",
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    template: str = "PRE_%_sessions_approx",
    lg_k: int = LG_K,
) -> DataFrame:
    """Per anchor row: estimated distinct elements up to each horizon (0 when none)."""
    f = clean_facts(facts, key, fact_time)
    daily = (
        f.select(key, F.col(fact_time).cast("long").alias("_day"), F.explode(F.col(ids)).alias("_e"))
        .where(F.col("_e").isNotNull())
        .groupBy(key, "_day")
        .agg(F.hll_sketch_agg("_e", lg_k).alias("_s"))
        .withColumn("_kind", F.lit(0))
    )
    cut = anchor_cutoffs(anchors, key, anchor_time)
    hs = F.array(*[F.lit(int(r)) for r in horizons])
    probes = cut.select(key, F.col(anchor_time).alias("_cut"), F.posexplode(hs).alias("_h", "_r")).select(
        key, (F.col("_cut").cast("long") + F.col("_r")).alias("_day"), F.lit(1).alias("_kind"), "_cut", "_h"
    )
    w = Window.partitionBy(key).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = probes.unionByName(daily, allowMissingColumns=True)
    est = rows.select(key, "_kind", "_cut", "_h", F.hll_union_agg("_s").over(w).alias("_u")).where(
        F.col("_kind") == 1
    )
    names = [template.replace("%", str(r)) for r in horizons]
    wide = est.groupBy(key, F.col("_cut").alias(anchor_time)).agg(
        *[F.max(F.when(F.col("_h") == i, F.hll_sketch_estimate("_u"))).alias(n) for i, n in enumerate(names)]
    )
    joined = anchors.select(key, anchor_time).join(wide, [key, anchor_time], "left")
    return joined.select(key, anchor_time, *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in names])


def distinct_per_key_approx(
    facts: DataFrame, *, key: str = "cid", ids: str = "sessionids", name: str = "distinct_ids_approx", lg_k: int = LG_K
) -> DataFrame:
    """Per non-null key: estimated distinct non-null elements over all its arrays."""
    return (
        facts.where(F.col(key).isNotNull())
        .select(key, F.explode_outer(F.col(ids)).alias("_e"))
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_e", lg_k)).alias(name))
    )


def distinct_keys_per_day_approx(
    facts: DataFrame,
    *,
    key: str = "cid",
    fact_time: str = "sessiondate",
    name: str = "customers_approx",
    lg_k: int = LG_K,
) -> DataFrame:
    """Per day with rows: estimated distinct non-null keys that day."""
    return (
        clean_facts(facts, key, fact_time)
        .groupBy(fact_time)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k)).alias(name))
    )
