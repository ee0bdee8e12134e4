"""Histories, pairs, rollups, reports and feature-table shapes against SQL and by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from horizonkit.operators import reports
from horizonkit.plans import feature_jobs, report_jobs

from conftest import rows_of

SQL_CHECKED = {
    "horizon_coverage": feature_jobs.horizon_coverage,
    "first_seen_ids": report_jobs.first_seen_ids,
    "daily_customer_rollup": report_jobs.daily_customer_rollup,
    "customer_lifetime_totals": report_jobs.customer_lifetime_totals,
    "unmatched_anchors": report_jobs.unmatched_anchors,
    "sessions_without_anchor": report_jobs.sessions_without_anchor,
    "top_customers_by_sessions": report_jobs.top_customers_by_sessions,
    "anchor_counts_by_type": report_jobs.anchor_counts_by_type,
    "session_arrival_lag": report_jobs.session_arrival_lag,
    "session_quality_report": report_jobs.session_quality_report,
    "dedupe_events": report_jobs.dedupe_events,
    "duplicate_session_groups": report_jobs.duplicate_session_groups,
    "feature_map_to_columns": feature_jobs.feature_map_to_columns,
    "feature_long_table": feature_jobs.feature_long_table,
    "horizon_features_short_spec": feature_jobs.horizon_features_short_spec,
    "feature_profile": feature_jobs.feature_profile,
}


@pytest.fixture(scope="module")
def golden(spark):
    ev = spark.createDataFrame([(21, 100), (22, 500), (23, 40), (24, 7)], "cid int, eventdate int")
    se = spark.createDataFrame(
        [(21, 105, [5, 9], 3, 40), (21, 115, [9, 5], 20, 1), (21, 116, [7], 9, 9), (22, 480, [5, 9], 2, 6),
         (22, 481, [], 8, 8), (23, 44, [1], 1, 2), (25, 1, [8], 1, 1)],
        "cid int, sessiondate int, sessionids array<int>, pagecount int, viewcount int",
    )
    return ev, se


ODD_CHECKED = {
    **SQL_CHECKED,
    "horizon_features": feature_jobs.horizon_features,
    "horizon_features_multi_anchor": feature_jobs.horizon_features_multi_anchor,
    "horizon_features_matched": feature_jobs.horizon_features_matched,
    "horizon_custom_fold": feature_jobs.horizon_custom_fold,
}


def test_spec_order_does_not_depend_on_table_order(spark):
    from horizonkit.operators.feature_tables import read_spec

    rows = [("short", 3, "PRE_%_ROW_COUNT"), ("default", 28, "PRE_%_VIEW_COUNT"), ("short", 3, "PRE_%_sessions"),
            ("default", 7, "PRE_%_ROW_COUNT"), ("default", 7, "PRE_%_sessions"), ("default", 7, "PRE_%_sessions")]
    specs = spark.createDataFrame(rows, "spec string, horizon_days int, template string")
    got = [r.feature for r in read_spec(specs)]
    assert got == ["PRE_7_sessions", "PRE_7_ROW_COUNT", "PRE_28_VIEW_COUNT", "PRE_3_sessions", "PRE_3_ROW_COUNT"]
    assert [r.feature for r in read_spec(specs, names=["short"])] == ["PRE_3_sessions", "PRE_3_ROW_COUNT"]


def test_feature_map_has_all_24_keys(spark, sf0001):
    fm = feature_jobs.feature_map(spark, sf0001)
    assert dict(fm.dtypes)["features"] == "map<string,double>"
    wide = feature_jobs.horizon_features(spark, sf0001)
    spread = fm.select("cid", "eventdate", F.explode("features").alias("k", "v"))
    assert spread.select("k").distinct().count() == 24
    back = fm.select("cid", "eventdate", *[F.col("features")[c].alias(c) for c in wide.columns[2:]])
    assert rows_of(back) == rows_of(wide)


def test_unknown_template_is_an_error(spark):
    from horizonkit.operators.feature_tables import SpecRow, spec_features

    ev = spark.createDataFrame([(1, 1)], "cid int, eventdate int")
    se = spark.createDataFrame([(1, 1, [1], 1, 1)], "cid int, sessiondate int, sessionids array<int>, pagecount int, viewcount int")
    with pytest.raises(ValueError):
        spec_features(ev, se, [SpecRow("x", 1, "PRE_%_BOUNCES")])


def test_type_counts_ignore_case_and_any_surrounding_white_space(spark):
    # made-up event rows: the same type with spaces, a tab, a no-break space and mixed case
    rows = [(1, 10, " Purchase"), (2, 10, "purchase\u00a0"), (3, 11, "PURCHASE\t"), (3, 11, "PURCHASE\t"),
            (4, None, "cancel"), (5, 12, None)]
    ev = spark.createDataFrame(rows, "event_id long, cid long, event_type string")
    got = {r.event_type: (r.events, r.customers) for r in reports.anchor_counts_by_type(ev).collect()}
    assert got == {"purchase": (3, 2), "cancel": (1, 0), None: (1, 1)}
