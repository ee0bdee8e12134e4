"""A per-event feature table kept current by upserts.

The table is an :class:`~horizonkit.streaming.epochs.EpochTable`: the first
build writes every event as epoch 0, and each refresh writes, as the next
epoch, only the events whose customers received new facts.  Reading takes
each event's row from the latest epoch that wrote it, so untouched rows are
never rewritten and a refresh costs what its affected events cost.  An epoch
counts once Spark has committed it; a refresh that stops half way leaves an
uncommitted folder that readers ignore, and rerunning it writes the same
epoch again.  Every ``COMPACT_EVERY`` refreshes the latest rows are written
as a snapshot, so reads never merge more than that many epochs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonkit.operators.features import facts_of_keys, horizon_features
from horizonkit.streaming.epochs import EpochTable

KEYS = ["event_id"]
COMPACT_EVERY = 20


def _features(events: DataFrame, facts: DataFrame) -> DataFrame:
    return horizon_features(events, facts, keep=["event_id", "cid", "eventdate"])


def _schema(spark: SparkSession, table: EpochTable):
    parts = table.committed(spark)
    if not parts:
        raise FileNotFoundError(f"no committed version under {table.root}; build the table first")
    return spark.read.parquet(parts[0][1]).schema


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, folder) of the committed builds and refreshes, oldest first."""
    return EpochTable(root).committed(spark)


def read_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per event_id: its features as of the latest committed refresh."""
    table = EpochTable(root)
    return table.read_latest(spark, _schema(spark, table), KEYS)


def build_feature_table(spark: SparkSession, events: DataFrame, facts: DataFrame, root: str) -> str:
    """First version: features of every event (one row per event_id) over ``facts``."""
    table = EpochTable(root)
    if table.committed(spark):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] {root} already holds a feature table")
    return table.write(_features(events.dropDuplicates(KEYS), facts), 0)


def refresh_feature_table(
    spark: SparkSession, events: DataFrame, facts_so_far: DataFrame, new_facts: DataFrame, root: str
) -> str:
    """Next version: upsert the events of every customer in ``new_facts``.

    ``facts_so_far`` are all facts up to now, the new ones included.  Only the
    affected events are recomputed, and only from their customers' facts.
    """
    table = EpochTable(root)
    schema = _schema(spark, table)
    number = table.committed(spark)[-1][0] + 1
    touched = new_facts.select("cid").where(F.col("cid").isNotNull()).distinct()
    affected = events.dropDuplicates(KEYS).join(touched, "cid", "left_semi")
    fresh = _features(affected, facts_of_keys(facts_so_far, touched))
    path = table.write(fresh.select(*schema.fieldNames()), number)
    if number % COMPACT_EVERY == 0:
        table.compact(spark, schema, KEYS)
    return path


def correct_feature_table(
    spark: SparkSession, events: DataFrame, facts: DataFrame, withdrawn: Column, new_day: Column, root: str
) -> DataFrame:
    """Next version after delivered facts turned out wrong; returns the corrected facts.

    ``facts`` are the rows that the table was built from.  Rows for which ``withdrawn``
    holds are taken back, and the day of the others becomes ``new_day``.  Only events of
    customers with a corrected row are computed again, from all their remaining facts, so an
    id that another row still holds stays counted; all other events keep their rows.
    """
    gone = F.coalesce(withdrawn, F.lit(False))
    changed = facts.where(gone | ~new_day.eqNullSafe(F.col("sessiondate")))
    corrected = facts.where(~gone).withColumn("sessiondate", new_day.cast(facts.schema["sessiondate"].dataType))
    refresh_feature_table(spark, events, corrected, changed, root)
    return corrected
