"""Random small tables: the feature operator equals a brute-force computation."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from horizonkit.operators.features import horizon_features

HORIZONS = (0, 2, 5)

keys = st.one_of(st.none(), st.integers(1, 4))
days = st.one_of(st.none(), st.integers(-3, 12))
counts = st.one_of(st.none(), st.integers(-2, 9))
id_lists = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(1, 6)), max_size=4))
anchors_st = st.lists(st.tuples(keys, days), max_size=8)
facts_st = st.lists(st.tuples(keys, days, id_lists, counts, counts), max_size=14)


def brute_force(anchors, facts):
    out = Counter()
    for cid, t in anchors:
        row = [cid, t]
        for r in HORIZONS:
            q = [f for f in facts if cid is not None and t is not None and f[0] == cid and f[1] is not None
                 and f[1] - t <= r]
            ids = {i for f in q for i in (f[2] or []) if i is not None}
            row += [float(len(ids)), float(sum(f[3] for f in q if f[3] is not None)),
                    float(sum(f[4] for f in q if f[4] is not None)), float(len(q))]
        out[tuple(row)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(anchors=anchors_st, facts=facts_st)
def test_matches_brute_force(spark, anchors, facts):
    ev = spark.createDataFrame(anchors, "cid bigint, eventdate int")
    se = spark.createDataFrame(facts, "cid bigint, sessiondate int, sessionids array<bigint>, pagecount int, viewcount int")
    want = brute_force(anchors, facts)
    for strategy in ("cumulative", "nested"):
        got = Counter(tuple(r) for r in horizon_features(ev, se, horizons=HORIZONS, strategy=strategy).collect())
        assert got == want, strategy


def brute_pairs(anchors, facts):
    """Left pairing of anchors and facts on equal non-null key."""
    for cid, t in anchors:
        matched = [f for f in facts if cid is not None and f[0] == cid]
        if not matched:
            yield (cid, t, None)
        for f in matched:
            yield (cid, t, f)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=facts_st)
def test_daily_rollup_matches_brute_force(spark, facts):
    from horizonkit.operators.rollups import daily_rollup

    se = spark.createDataFrame(facts, "cid bigint, sessiondate int, sessionids array<bigint>, pagecount int, viewcount int")
    rows = [f for f in facts if f[0] is not None and f[1] is not None]
    want = {}
    for cid, day in {(f[0], f[1]) for f in rows}:
        today = [f for f in rows if (f[0], f[1]) == (cid, day)]
        ids = {i for f in today for i in (f[2] or []) if i is not None}
        earlier = {i for f in rows if f[0] == cid and f[1] < day for i in (f[2] or []) if i is not None}
        want[(cid, day)] = (len(today), sum(f[3] for f in today if f[3] is not None),
                            sum(f[4] for f in today if f[4] is not None), len(ids), len(ids - earlier))
    got = {(r.cid, r.sessiondate): (r.session_rows, r.page_sum, r.view_sum, r.distinct_ids, r.new_ids)
           for r in daily_rollup(se).collect()}
    assert got == want
