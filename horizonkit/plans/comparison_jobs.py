"""Comparing the feature tables of two runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from horizonkit import storage
from horizonkit.operators.comparison import comparison_summary, differing_values
from horizonkit.operators.features import feature_columns
from horizonkit.plans.publish import publish_parquet


def compare_feature_tables(old: DataFrame, new: DataFrame, output: str, names: Sequence[str] | None = None) -> DataFrame:
    """Per feature, how many values of two feature tables differ and by how much.

    Both tables have one row per event_id.  They, and the differing values with event_id,
    feature and both values, are written as Parquet under the new folder ``output``, in
    ``old``, ``new`` and ``differing``.
    """
    spark, names = old.sparkSession, list(names or feature_columns())
    if storage.exists(spark, output):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] {output} already exists")
    old, new = (spark.read.parquet(publish_parquet(t, f"{output}/{n}")) for t, n in ((old, "old"), (new, "new")))
    differing = spark.read.parquet(publish_parquet(differing_values(old, new, names), f"{output}/differing"))
    return comparison_summary(old, new, differing, names)
