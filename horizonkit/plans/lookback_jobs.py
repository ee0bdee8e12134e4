"""Jobs on look-back features: the days up to each customer event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horizonkit import storage
from horizonkit.functions.measures import streak_fold
from horizonkit.operators.lookback import lookback_features, lookback_folds
from horizonkit.plans import catalog
from horizonkit.plans.publish import publish_parquet


def write_lookback_features(events: DataFrame, sessions: DataFrame, output: str) -> str:
    """Features as they could be known when each event was recorded, as Parquet in the new folder ``output``.

    One row per event_id; see :func:`horizonkit.operators.lookback.lookback_features`.
    An existing ``output`` is an error.
    """
    return publish_parquet(lookback_features(events.dropDuplicates(["event_id"]), sessions), output)


def lookback_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the look-back features of all customer events to a new folder and reads them back."""
    output = storage.new_work_dir(spark, "lookback-features")
    return spark.read.parquet(write_lookback_features(catalog.anchors(spark, folder), catalog.facts(spark, folder), output))


def lookback_streak_features(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive days with sessions in the days up to each customer event."""
    events = catalog.anchors(spark, folder).dropDuplicates(["event_id"])
    return lookback_folds(events, catalog.facts(spark, folder), streak_fold("sessiondate", "PRE_%_LONGEST_STREAK"))
