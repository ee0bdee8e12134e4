"""Keeping stored tables right: corrected feature tables and compacted datasets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from horizonkit import storage
from horizonkit.operators.features import horizon_features
from horizonkit.plans import incremental
from horizonkit.sources import files

from conftest import rows_of


def test_corrections_equal_a_rebuild_and_touch_only_their_customers(spark, tmp_path):
    events = spark.createDataFrame([(1, 1, 10), (2, 2, 10), (3, 3, 10), (4, None, 3)], "event_id int, cid int, eventdate int")
    rows = [(1, 5, [1, 2], 3, 1, "ok"), (1, 6, [2, 3], 4, 1, "gone"), (2, 18, [1], 1, 1, "late"), (3, 5, [9], 1, 1, "ok"), (3, 5, [9], 1, 1, None), (2, None, [4], 1, 1, "late")]
    sessions = spark.createDataFrame(rows, "cid int, sessiondate int, sessionids array<int>, pagecount int, viewcount int, state string")
    root = str(tmp_path / "table")
    incremental.build_feature_table(spark, events, sessions, root)
    new_day = F.col("sessiondate") - F.when(F.col("state") == "late", 1).otherwise(0)
    corrected = incremental.correct_feature_table(spark, events, sessions, F.col("state") == "gone", new_day, root)
    want = horizon_features(events, corrected, keep=["event_id", "cid", "eventdate"])
    assert rows_of(incremental.read_feature_table(spark, root)) == rows_of(want)
    got = {r.event_id: r for r in incremental.read_feature_table(spark, root).collect()}
    assert (got[1].PRE_7_sessions, got[1].PRE_7_PAGE_COUNT, got[2].PRE_7_sessions) == (2.0, 3.0, 1.0)
    last = incremental.committed_versions(spark, root)[-1][1]
    assert {r.event_id for r in spark.read.parquet(last).collect()} == {1, 2}


def test_compaction_keeps_rows_and_bounds(spark, tmp_path):
    rows = spark.range(3000).select(
        (F.col("id") % 50).alias("k"), F.when(F.col("id") % 7 > 0, F.transform(F.sequence(F.lit(0), F.col("id") % 5), lambda i: F.when(i != 2, i * 3))).alias("ids"), F.sha2(F.col("id").cast("string"), 256).alias("x")
    )
    rows = rows.unionByName(rows.where("k = 3")).unionByName(spark.createDataFrame([(1, [], None)], rows.schema))
    source, target = str(tmp_path / "daily"), str(tmp_path / "few")
    rows.withColumn("day", F.col("k")).repartition("day").write.partitionBy("day").parquet(source)
    before = [r.length for r in files.file_inventory(spark, source).collect()]
    size = 60_000
    for _ in range(2):  # the second run finds the target and changes nothing
        files.compact_parquet(spark, source, target, file_bytes=size)
        after = [r.length for r in files.file_inventory(spark, target).collect()]
        assert 1 < len(after) <= 1 + 2 * sum(before) / size < len(before) and max(after) <= 2 * size
        assert rows_of(files.read_parquet(spark, target)) == rows_of(rows)


def test_a_stopped_compaction_leaves_no_target(spark, tmp_path, monkeypatch):
    source, target = str(tmp_path / "daily"), str(tmp_path / "few")
    spark.range(100).repartition(9).write.parquet(source)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(storage, "rename", stopped)
        try:
            files.compact_parquet(spark, source, target)
        except KeyboardInterrupt:
            pass
    assert not os.path.exists(target)
    assert spark.read.parquet(files.compact_parquet(spark, source, target)).count() == 100
    assert len(files.file_inventory(spark, target).collect()) == 1
