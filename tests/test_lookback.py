"""Look-back features and folds: SQL on the tables, and brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from horizonkit.functions.measures import max_fold
from horizonkit.operators.lookback import day_blocks, lookback_features, lookback_folds
from horizonkit.plans import lookback_jobs, reference_sql
from horizonkit.plans.publish import OutputExists

from conftest import assert_same_as_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["lookback_features_job", "lookback_streak_features"])
def test_jobs_match_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(getattr(lookback_jobs, name)(spark, path), reference_sql(name), path)


def test_blocks_are_the_days_of_a_range_in_order(spark):
    ranges = [(a, a + n - 1) for a in (-70, -1, 0, 5, 31, 64) for n in range(0, 34)]
    rows = spark.createDataFrame(ranges, "a int, b int").select("a", "b", day_blocks(F.col("a"), F.col("b"), 33).alias("x")).collect()
    for row in rows:
        days = [d for x in row.x for d in range(x.block << x.level, (x.block + 1) << x.level)]
        assert days == list(range(row.a, row.b + 1))
        assert len(row.x) <= 11


def made_up(seed: int):
    """Few customers with many events and sessions, much of it late and out of order."""
    rng = random.Random(seed)
    start = dt.datetime(2020, 1, 1)

    def time(day: int) -> dt.datetime:
        return start + dt.timedelta(days=day + rng.choice([0, 0, 1, 5, 20]), minutes=rng.randint(0, 3))

    events = [(n, rng.choice([1, 1, 2, None]), d := rng.randint(0, 40), time(d)) for n in range(80)]
    sessions = []
    for _ in range(150):
        day = rng.randint(-5, 45)
        sessions.append((rng.choice([1, 1, 2, 3]), day, rng.choice([None, [], rng.choices([1, 2, 3, 4, None], k=3)]), rng.randint(0, 9), time(day)))
    return events, sessions


EVENTS = "event_id bigint, cid bigint, eventdate int, recorded_at timestamp_ntz"
SESSIONS = "cid bigint, sessiondate int, sessionids array<bigint>, pagecount int, ingested_at timestamp_ntz"


@pytest.mark.parametrize("seed,few", [(1, 16), (2, 0), (5, 100), (6, 20)])
def test_lookback_features_equal_brute_force(spark, monkeypatch, seed, few):
    from horizonkit.functions.measures import DistinctElements, RowCount, Sum
    from horizonkit.operators import lookback

    monkeypatch.setattr(lookback, "FEW_DAYS", few)
    events, sessions = made_up(seed)
    got = lookback_features(spark.createDataFrame(events, EVENTS), spark.createDataFrame(sessions, SESSIONS), horizons=(0, 3, 20), measures=[DistinctElements(), Sum(), RowCount()])
    for row in got.collect():
        _, cid, day, known = events[row.event_id]
        for r in (0, 3, 20):
            mine = [s for s in sessions if s[0] == cid and day - r <= s[1] <= day and s[4] <= known]
            ids = {i for s in mine for i in s[2] or () if i is not None}
            assert (row[f"PRE_{r}_sessions"], row[f"PRE_{r}_PAGE_COUNT"], row[f"PRE_{r}_ROW_COUNT"]) == (len(ids), sum(s[3] for s in mine), len(mine))


def test_a_maximum_over_the_last_days_equals_brute_force(spark):
    events, sessions = made_up(3)
    got = lookback_folds(spark.createDataFrame(events, EVENTS), spark.createDataFrame(sessions, SESSIONS), max_fold("pagecount", "MAX_%"), horizons=(0, 6, 25))
    for row in got.collect():
        _, cid, day, _ = events[row.event_id]
        for r in (0, 6, 25):
            assert row[f"MAX_{r}"] == max([s[3] for s in sessions if s[0] == cid and day - r <= s[1] <= day], default=0)


def test_an_existing_output_is_refused(spark, tmp_path):
    events, sessions = (spark.createDataFrame(x, s).withColumn("viewcount", F.lit(1)) for x, s in zip(made_up(4), (EVENTS, SESSIONS)))
    output = str(tmp_path / "features")
    lookback_jobs.write_lookback_features(events, sessions, output)
    with pytest.raises(OutputExists):
        lookback_jobs.write_lookback_features(events, sessions, output)
