"""Horizon features: golden tables, edge cases, strategy agreement and SQL checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from horizonkit.functions.measures import DistinctElements, Max, RowCount, Sum, element_set_fold, max_fold, mean_fold
from horizonkit.operators.features import feature_columns, horizon_features
from horizonkit.plans import feature_jobs

from conftest import rows_of

H = (7, 28, 61, 92, 182, 365)

GOLDEN_EVENTS = [(21, 100), (22, 500), (23, 40), (24, 7)]
# facts on the last day of a horizon, so that every horizon of customer 21 to 23 tells something
GOLDEN_SESSIONS = [
    (21, 60, [5, 5, 9], 3, 40),
    (21, 107, [9, 12], 20, 1),
    (21, 128, [31], 100, 2),
    (21, 161, [5, 31, 77], 7, 300),
    (21, 466, [99], 1, 1),
    (22, 682, [1, 2], 4, 4),
    (23, 132, [3], 6, 9),
    (23, 405, [4, 3], 11, 2),
    (25, 1, [8], 1, 1),
]
FACT_DDL = "cid int, sessiondate int, sessionids array<int>, pagecount int, viewcount int"


def _expected(per_horizon):
    """Expand {horizon: (sessions, pages, views, rows)} into a flat tuple."""
    out = []
    for r in H:
        out.extend(float(x) for x in per_horizon(r))
    return tuple(out)


@pytest.fixture(scope="module")
def golden(spark):
    ev = spark.createDataFrame(GOLDEN_EVENTS, "cid int, eventdate int")
    se = spark.createDataFrame(GOLDEN_SESSIONS, FACT_DDL)
    return ev, se


@pytest.mark.parametrize("strategy", ["cumulative", "nested"])
def test_golden_tables(golden, strategy):
    ev, se = golden
    out = horizon_features(ev, se, strategy=strategy)
    assert out.columns == ["cid", "eventdate", *feature_columns()]
    got = {r[0]: tuple(r[2:]) for r in out.collect()}
    assert got[21] == _expected(lambda r: {7: (3, 23, 41, 2), 28: (4, 123, 43, 3)}.get(r, (5, 130, 343, 4)))
    assert got[22] == _expected(lambda r: (2, 4, 4, 1) if r >= 182 else (0, 0, 0, 0))
    assert got[23] == _expected(lambda r: (0, 0, 0, 0) if r < 92 else (2, 17, 11, 2) if r == 365 else (1, 6, 9, 1))
    assert got[24] == _expected(lambda r: (0, 0, 0, 0))
    assert set(got) == {21, 22, 23, 24}


def test_matched_only_drops_keys_without_facts(golden):
    ev, se = golden
    out = horizon_features(ev, se, matched_only=True, integer_sums=True)
    assert sorted(r.cid for r in out.collect()) == [21, 22, 23]
    assert dict(out.dtypes)["PRE_7_PAGE_COUNT"] == "bigint"


EDGE_SESSIONS = [
    (1, 107, [1, 1], 1, 10),
    (1, 108, [1, 2], 2, 20),
    (1, 465, [3], 4, 40),
    (1, 466, [4], 8, 80),
    (1, -900, [], 16, 160),
    (2, 100, [1], 1, 1),
    (None, 100, [1], 1, 1),
    (3, 100, None, None, 5),
    (3, 100, [7, None], 2, None),
    (3, None, [8], 9, 9),
    (4, 466, [1], 1, 1),
]
EDGE_EVENTS = [(1, 100), (1, 100), (2, None), (None, 100), (3, 100), (4, 100)]


@pytest.mark.parametrize("strategy", ["cumulative", "nested"])
def test_edge_cases(spark, strategy):
    se = spark.createDataFrame(
        EDGE_SESSIONS, "cid bigint, sessiondate bigint, sessionids array<bigint>, pagecount bigint, viewcount bigint"
    )
    ev = spark.createDataFrame(EDGE_EVENTS, "cid bigint, eventdate bigint")
    got = rows_of(horizon_features(ev, se, strategy=strategy))

    def key1(r):
        if r == 7:
            return (1, 17, 170, 2)
        if r < 365:
            return (2, 19, 190, 3)
        return (3, 23, 230, 4)

    zeros = _expected(lambda r: (0, 0, 0, 0))
    expected = {
        (1, 100) + _expected(key1): 2,
        (2, None) + zeros: 1,
        (None, 100) + zeros: 1,
        (3, 100) + _expected(lambda r: (1, 2, 5, 2)): 1,
        (4, 100) + zeros: 1,
    }
    assert dict(got) == expected


def test_unknown_strategy_and_bad_measures(golden):
    ev, se = golden
    with pytest.raises(ValueError):
        horizon_features(ev, se, strategy="fastest")
    with pytest.raises(ValueError):
        horizon_features(ev, se, measures=[RowCount(template="ROWS")])
    with pytest.raises(ValueError):
        horizon_features(ev, se, measures=[max_fold("pagecount", "PRE_%_MAX")], strategy="cumulative")


def test_max_measure_and_fold_agree(golden):
    ev, se = golden
    a = horizon_features(ev, se, measures=[Max(column="pagecount", template="PRE_%_MAX")])
    b = horizon_features(ev, se, measures=[max_fold("pagecount", "PRE_%_MAX")])
    assert rows_of(a) == rows_of(b)
    got = {r.cid: r.PRE_7_MAX for r in a.collect()}
    assert got == {21: 20.0, 22: 0.0, 23: 0.0, 24: 0.0}


def test_strategies_agree_and_repartitioning_changes_nothing(spark, sf001):
    ev = spark.read.parquet(os.path.join(sf001, "customer_events.parquet"))
    se = spark.read.parquet(os.path.join(sf001, "customer_sessions.parquet"))
    a = rows_of(horizon_features(ev, se))
    b = rows_of(horizon_features(ev, se, strategy="nested", prune=False))
    c = rows_of(horizon_features(ev.repartition(3), se.repartition(5, "sessiondate")))
    assert a == b == c
    assert sum(a.values()) == ev.count()


def test_counts_never_fall_as_horizon_grows(spark, sf001):
    out = feature_jobs.horizon_features(spark, sf001)
    bad = None
    for m in ("sessions", "ROW_COUNT"):
        for lo, hi in zip(H, H[1:]):
            cond = F.col(f"PRE_{lo}_{m}") > F.col(f"PRE_{hi}_{m}")
            bad = cond if bad is None else bad | cond
    assert out.where(bad).count() == 0


def test_distinct_elements_on_other_columns(spark):
    se = spark.createDataFrame([(1, 5, [1, 2], [9]), (1, 6, [2], [9, 8])], "k int, d int, a array<int>, b array<int>")
    ev = spark.createDataFrame([(1, 5)], "k int, t int")
    out = horizon_features(
        ev,
        se,
        key="k",
        anchor_time="t",
        fact_time="d",
        horizons=[0, 1],
        measures=[DistinctElements(column="a", template="A_%"), DistinctElements(column="b", template="B_%"),
                  Sum(column="d", template="D_%")],
    )
    assert out.collect()[0].asDict() == {"k": 1, "t": 5, "A_0": 2.0, "B_0": 1.0, "D_0": 5.0,
                                         "A_1": 2.0, "B_1": 2.0, "D_1": 11.0}


def test_day_numbers_from_dates_and_timestamps(spark):
    from horizonkit.functions.days import date_of_day, day_number

    df = spark.createDataFrame([("2021-01-01 23:59:59",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    got = [tuple(r) for r in df.select(day_number("t"), day_number("t", origin="2020-12-31"),
                                       date_of_day(day_number("t")).cast("string")).collect()]
    assert got == [(18628, 1, "2021-01-01"), (None, None, None)]


def test_pruning_before_the_window_changes_nothing(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        ev = spark.read.parquet(os.path.join(folder, "customer_events.parquet"))
        se = spark.read.parquet(os.path.join(folder, "customer_sessions.parquet"))
        assert rows_of(horizon_features(ev, se)) == rows_of(horizon_features(ev, se, prune=False))


def test_templates_that_differ_in_punctuation_only(golden):
    ev, se = golden
    out = horizon_features(ev, se, horizons=[7], measures=[RowCount(template="a-%"), RowCount(template="a_%")])
    assert out.where("cid = 21").select("a-7", "a_7").first() == (2.0, 2.0)


def test_folds_with_several_fields_and_with_arrays(golden):
    ev, se = golden
    mean = horizon_features(ev, se, horizons=[7, 28], measures=[mean_fold("pagecount", "mean_%")])
    assert sorted(tuple(r) for r in mean.select("cid", "mean_7", "mean_28").collect()) == [
        (21, 11.5, 41.0), (22, 0.0, 0.0), (23, 0.0, 0.0), (24, 0.0, 0.0)]
    ids = horizon_features(ev, se, horizons=[7, 365], measures=[element_set_fold("sessionids", "ids_%", "int")])
    assert {r.cid: (r.ids_7, r.ids_365) for r in ids.collect()} == {
        21: ([5, 9, 12], [5, 9, 12, 31, 77]), 22: ([], [1, 2]), 23: ([], [3, 4]), 24: ([], [])}


def test_the_key_filter_keeps_all_anchor_keys_and_few_others(spark):
    from horizonkit.operators.features import facts_of_likely_keys

    anchors = spark.range(0, 3000, 3).select(F.col("id").cast("int").alias("cid")).unionByName(spark.createDataFrame([(None,)], "cid int"))
    facts = spark.range(-3000, 6000).select(F.col("id").alias("cid"), F.lit(1).alias("_word"))
    for bits, most in ((1 << 20, 1020), (64, 9000)):
        left = {r.cid for r in facts_of_likely_keys(facts, anchors, bits=bits).collect()}
        assert set(range(0, 3000, 3)) <= left and len(left) <= most
    assert facts_of_likely_keys(facts, anchors.limit(0)).count() == 0
    text = facts.withColumn("cid", F.col("cid").cast("string"))
    assert facts_of_likely_keys(text, anchors).count() == text.count()
