"""Reach and frequent ids per event type, credited sessions, drift and table comparison."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from horizonkit.operators.attribution import credited_facts
from horizonkit.operators.comparison import feature_drift
from horizonkit.operators.event_types import event_type_frequent_ids
from horizonkit.plans import catalog, feature_jobs, report_jobs, session_jobs
from horizonkit.plans.comparison_jobs import compare_feature_tables

SQL_CHECKED = {
    "event_type_reach": report_jobs.event_type_reach,
    "session_attribution_job": session_jobs.session_attribution_job,
    "feature_drift_report": feature_jobs.feature_drift_report,
}


def test_frequent_ids_keep_the_stated_error(spark, sf001):
    events = catalog.anchors(spark, sf001).select("cid", F.lower(F.regexp_replace("event_type", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")).alias("kind")).dropDuplicates()
    types = defaultdict(set)
    for row in events.where("cid is not null").collect():
        types[row.cid].add(row.kind)
    true = defaultdict(Counter)
    for row in catalog.facts(spark, sf001).where("cid is not null").select("cid", "sessionids").collect():
        for kind in types.get(row.cid, ()):
            true[kind].update(i for i in row.sessionids or () if i is not None)
    got = defaultdict(dict)
    for row in report_jobs.event_type_frequent_ids_approx(spark, sf001).collect():
        assert row.id not in got[row.event_type]
        got[row.event_type][row.id] = row.occurrences
    for kind, counts in true.items():
        n = sum(counts.values())
        assert {i for i, c in counts.items() if c > n / 2000} <= set(got[kind])
        for i, occurrences in got[kind].items():
            assert counts[i] >= n / 4000 and abs(counts[i] - occurrences) <= n / 4000


def test_frequent_ids_of_a_skewed_type_with_few_tracked_values(spark):
    events = spark.createDataFrame([(1, " A "), (1, "a"), (2, None), (None, "b")], "cid int, event_type string")
    rare = spark.range(60_000).select(F.lit(1).alias("cid"), F.array(F.col("id") + 100).alias("sessionids"))
    often = spark.range(4_000).select(F.lit(1).alias("cid"), F.array(F.lit(7), F.lit(None), F.lit(8) + (F.col("id") % 2) * 50_000_000).cast("array<bigint>").alias("sessionids"))
    got = event_type_frequent_ids(events, rare.unionByName(often), frequent=0.02, tracked=1024).collect()
    assert {(r.event_type, r.id) for r in got} == {("a", 7), ("a", 8), ("a", 50_000_008)}
    with pytest.raises(ValueError):
        event_type_frequent_ids(events, rare, frequent=0.001, tracked=1024)


def test_each_session_is_credited_once(spark):
    events = spark.createDataFrame([(5, 1, 10), (4, 1, 10), (6, 1, 20), (7, None, 5), (8, 2, None)], "event_id int, cid int, eventdate int")
    sessions = spark.createDataFrame([(1, 3, "a"), (1, 10, "b"), (1, 11, "c"), (1, 21, "d"), (2, 1, "e"), (None, 1, "f"), (1, None, "g"), (1, 3, "a")], "cid int, sessiondate int, x string")
    assert sorted((r.x, r.event_id) for r in credited_facts(events, sessions).collect()) == [("a", 4), ("a", 4), ("b", 4), ("c", 6)]


def test_drift_of_small_tables(spark):
    table = spark.createDataFrame([(1, 0.0), (1, 1.0), (2, 1.0), (2, 5.0), (2, -3.0), (3, 9.0)], "part int, f double")
    got = feature_drift(table, ["f"], F.col("part") == 1, F.col("part") == 2).first()
    assert (got.baseline_mean, got.current_mean, round(got.drift, 9)) == (0.5, 1.0, round(1 / 3, 9))
    none = feature_drift(table, ["f"], F.col("part") == 1, F.col("part") == 4).first()
    assert (none.baseline_mean, none.current_mean, none.drift) == (0.5, None, None)
    assert feature_drift(table.limit(0), ["f"], F.col("part") == 1, F.col("part") == 2).first().drift is None


def test_comparison_swaps_with_its_tables(spark, tmp_path):
    old = spark.createDataFrame([(1, 1.0, 2.0), (2, 5.0, 5.0), (3, 0.0, 0.0)], "event_id int, f double, g double")
    new = spark.createDataFrame([(2, 7.5, 5.0), (3, 0.0, 0.0), (4, 1.0, 1.0), (5, 1.0, 1.0)], "event_id int, f double, g double")
    rows = compare_feature_tables(old, new, str(tmp_path / "a"), ["f", "g"]).collect()
    assert sorted(map(tuple, rows)) == [("f", 1, 2, 1, 1, 2.5), ("g", 1, 2, 2, 0, 0.0)]
    swapped = compare_feature_tables(new, old, str(tmp_path / "b"), ["f", "g"]).collect()
    assert sorted(map(tuple, swapped)) == [("f", 2, 1, 1, 1, 2.5), ("g", 2, 1, 2, 0, 0.0)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "a" / "differing")).collect()] == [(2, "f", 5.0, 7.5)]
    apart = compare_feature_tables(old.where("event_id = 1"), new, str(tmp_path / "c"), ["f"]).first()
    assert (apart.same, apart.largest_difference) == (0, None)
    with pytest.raises(FileExistsError):
        compare_feature_tables(old, new, str(tmp_path / "a"), ["f"])
