"""Approximate queries: every estimate within the allowed error of the exact value."""

from __future__ import annotations

from pyspark.sql import functions as F

from horizonkit.plans import feature_jobs, report_jobs

from conftest import duckdb_rows


def _within(pairs, tight=0.05, loose=0.15, share=0.99):
    """pairs of (exact, estimate); exact 0 must estimate 0."""
    n = ok = 0
    for exact, est in pairs:
        n += 1
        if exact == 0:
            assert est == 0, (exact, est)
            ok += 1
            continue
        err = abs(est - exact) / exact
        assert err <= loose, (exact, est)
        ok += err <= tight
    assert n > 0 and ok >= share * n


def test_horizon_distinct_ids_approx(spark, sf001):
    approx = feature_jobs.horizon_distinct_ids_approx(spark, sf001)
    exact = feature_jobs.horizon_distinct_ids(spark, sf001)
    assert approx.count() == exact.count()
    a = approx.groupBy("cid", "eventdate").agg(*[F.sum(c).alias(c) for c in approx.columns[2:]])
    e = exact.groupBy("cid", "eventdate").agg(*[F.sum(c).alias(c) for c in exact.columns[2:]])
    j = a.join(e, ["cid", "eventdate"]).collect()
    pairs = []
    for r in j:
        for h in (7, 28, 61, 92, 182, 365):
            pairs.append((r[f"PRE_{h}_sessions"], r[f"PRE_{h}_sessions_approx"]))
    _within(pairs)


def test_customer_distinct_ids_approx(spark, sf001):
    approx = {r.cid: r.distinct_ids_approx for r in report_jobs.customer_distinct_ids_approx(spark, sf001).collect()}
    exact = {r.cid: r.distinct_ids for r in report_jobs.customer_lifetime_totals(spark, sf001).collect()}
    assert set(approx) == set(exact)
    _within((exact[k], approx[k]) for k in exact)


def test_daily_active_customers_approx(spark, sf001):
    approx = {r.sessiondate: r.customers_approx for r in report_jobs.daily_active_customers_approx(spark, sf001).collect()}
    _, exact = duckdb_rows(
        "SELECT sessiondate, count(DISTINCT cid) FROM customer_sessions "
        "WHERE cid IS NOT NULL AND sessiondate IS NOT NULL GROUP BY 1", sf001)
    exact = dict(exact.keys())
    assert set(approx) == set(exact)
    _within((exact[d], approx[d]) for d in exact)
