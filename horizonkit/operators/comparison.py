"""Comparing feature tables: value by value, and as distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long(table: DataFrame, names: Sequence[str], *keep: str | Column) -> DataFrame:
    """One row per row and feature: ``keep``, ``feature``, ``value``."""
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]))
    return table.select(*keep, cells.alias("_cell")).select(*table.select(*keep).columns, "_cell.*")


def differing_values(old: DataFrame, new: DataFrame, names: Sequence[str], *, key: str = "event_id") -> DataFrame:
    """The values that differ between two tables with one row per key: key, feature, both values.

    Two nulls are equal, and so are two NaN.
    """
    both = old.select(key, *[F.col(n).alias(f"_old_{i}") for i, n in enumerate(names)]).join(new.select(key, *[F.col(n).alias(f"_new_{i}") for i, n in enumerate(names)]), key)
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"_old_{i}").cast("double").alias("old_value"), F.col(f"_new_{i}").cast("double").alias("new_value")) for i, n in enumerate(names)])
    return both.select(key, F.explode(F.filter(cells, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))).alias("_c")).select(key, "_c.*")


def comparison_summary(old: DataFrame, new: DataFrame, differing: DataFrame, names: Sequence[str], *, key: str = "event_id") -> DataFrame:
    """Per feature: keys in one table only, equal and different values, and the largest difference."""
    sides = old.select(key, F.lit(1).alias("_old")).join(new.select(key, F.lit(1).alias("_new")), key, "full")
    counts = sides.agg(F.count_if(F.isnull("_new")).alias("only_old"), F.count_if(F.isnull("_old")).alias("only_new"), F.count_if(F.col("_old") == F.col("_new")).alias("_both"))
    by_feature = differing.groupBy("feature").agg(F.count("*").alias("different"), F.max(F.abs(F.col("old_value") - F.col("new_value"))).alias("_largest"))
    rows = counts.select("*", F.explode(F.array(*[F.lit(n) for n in names])).alias("feature")).join(by_feature, "feature", "left")
    different = F.coalesce("different", F.lit(0).cast("long"))
    largest = F.when(F.col("_both") > 0, F.coalesce("_largest", F.lit(0.0)))
    return rows.select("feature", "only_old", "only_new", (F.col("_both") - different).alias("same"), different.alias("different"), largest.alias("largest_difference"))


def feature_drift(table: DataFrame, names: Sequence[str], baseline: Column, current: Column) -> DataFrame:
    """Per feature: mean over the baseline and the current rows, and how far the distribution moved.

    ``drift`` is the largest difference, over all x, between the shares of baseline and
    of current rows with a value up to x.  Equal values are counted first.  The counts
    are then summed in two steps, over ranges of values and within each range, so no task
    orders all values of a feature.  A mean over no rows is null, and so is drift if
    either side has none.
    """
    rows = _long(table.where(baseline | current), names, baseline.cast("int").alias("_b"), current.cast("int").alias("_c"))
    values = rows.groupBy("feature", "value").agg(F.sum("_b").alias("_b"), F.sum("_c").alias("_c"))
    # grows with the value; about 1,400 ranges for whole numbers of any size
    span = F.round(F.signum("value") * F.log2(F.abs("value") + 1) * 32).alias("_span")
    values = values.select("*", span)
    ranges = values.groupBy("feature", "_span").agg(*[F.sum(c).alias(f"_sum{c}") for c in ("_b", "_c")], *[F.sum(F.col("value") * F.col(c)).alias(f"_total{c}") for c in ("_b", "_c")])
    before = Window.partitionBy("feature").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = ranges.select("feature", "_span", *[F.coalesce(F.sum(f"_sum{c}").over(before), F.lit(0)).alias(f"_before{c}") for c in ("_b", "_c")],
                           *[F.sum(f"_sum{c}").over(whole).alias(f"_n{c}") for c in ("_b", "_c")], *[F.sum(f"_total{c}").over(whole).alias(f"_all{c}") for c in ("_b", "_c")])
    within = Window.partitionBy("feature", "_span").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = values.select("feature", "_span", *[F.sum(c).over(within).alias(f"_upto{c}") for c in ("_b", "_c")]).join(ranges, ["feature", "_span"])
    share_b, share_c = ((F.col(f"_before{c}") + F.col(f"_upto{c}")) / F.nullif(F.col(f"_n{c}"), F.lit(0)) for c in ("_b", "_c"))
    means = [F.first(F.col(f"_all{c}") / F.nullif(F.col(f"_n{c}"), F.lit(0))).alias(n) for c, n in (("_b", "baseline_mean"), ("_c", "current_mean"))]
    found = rows.groupBy("feature").agg(*means, F.max(F.abs(share_b - share_c)).alias("drift"))
    every = table.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(F.broadcast(found), "feature", "left")
