"""Seeded generators and the entry jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from horizonkit import storage
from horizonkit.operators.features import horizon_features
from horizonkit.plans import incremental, io_jobs, jobs
from horizonkit.plans.publish import OutputExists
from horizonkit.sources import generate

from conftest import rows_of


def test_anchors_unique_in_range_and_seeded(spark, monkeypatch):
    a = generate.generate_anchors(spark, 5000, 12000, 300, seed=7)
    st = a.agg(F.count("*"), F.count_distinct("cid"), F.min("cid"), F.max("cid"), F.min("eventdate"), F.max("eventdate")).collect()[0]
    assert tuple(st) == (5000, 5000, st[2], st[3], 1, 300)
    assert 1 <= st[2] and st[3] <= 12000
    monkeypatch.setattr(generate, "ROWS_PER_PARTITION", 333)
    again = generate.generate_anchors(spark, 5000, 12000, 300, seed=7)
    assert again.rdd.getNumPartitions() > 1
    assert rows_of(again) == rows_of(a)
    other = generate.generate_anchors(spark, 5000, 12000, 300, seed=8)
    assert rows_of(other) != rows_of(a)
    with pytest.raises(ValueError):
        generate.generate_anchors(spark, 10, 9, 300, seed=1)


def test_facts_ranges_and_seeded(spark, monkeypatch):
    f = generate.generate_facts(spark, 3000, 500, 1000, seed=3)
    st = f.agg(
        F.min("cid"), F.max("cid"), F.min("sessiondate"), F.max("sessiondate"),
        F.min(F.size("sessionids")), F.max(F.size("sessionids")),
        F.min(F.array_min("sessionids")), F.max(F.array_max("sessionids")),
        F.min("pagecount"), F.max("pagecount"), F.min("viewcount"), F.max("viewcount"),
        F.count_if(F.col("pagecount") == F.col("viewcount")),
    ).collect()[0]
    assert st[0] >= 1 and st[1] <= 500 and st[2] >= 1 and st[3] <= 1000
    assert st[4] >= 1 and st[5] <= 200 and st[6] >= 1 and st[7] <= 10000
    assert st[8] >= 1 and st[9] <= 1000 and st[10] >= 1 and st[11] <= 1000
    assert st[12] < 100
    assert dict(f.dtypes) == {"cid": "bigint", "sessiondate": "bigint", "sessionids": "array<bigint>",
                              "pagecount": "bigint", "viewcount": "bigint"}
    monkeypatch.setattr(generate, "ROWS_PER_PARTITION", 250)
    assert rows_of(generate.generate_facts(spark, 3000, 500, 1000, seed=3)) == rows_of(f)


def test_registered_generators_follow_table_sizes(spark, sf0001):
    n_events = spark.read.parquet(os.path.join(sf0001, "customer_events.parquet")).count()
    n_sessions = spark.read.parquet(os.path.join(sf0001, "customer_sessions.parquet")).count()
    assert io_jobs.generate_anchors(spark, sf0001).count() == n_events
    assert io_jobs.generate_facts(spark, sf0001).count() == n_sessions


def test_synthetic_inputs_job_writes_strict_json(spark, tmp_path):
    sizes = jobs.SyntheticSizes(events=50, sessions=200, keys=80, days=100)
    out = str(tmp_path / "synthetic")
    got = {r.dataset: r.rows for r in jobs.synthetic_inputs_job(spark, out, sizes, seed=5).collect()}
    assert got == {"events": 50, "sessions": 200}
    texts = [l for p in os.listdir(out + "/sessions") if p.startswith("part-") for l in open(f"{out}/sessions/{p}")]
    assert texts and all(t.startswith('{"') and "'" not in t for t in texts)
    with pytest.raises(ValueError):
        jobs.synthetic_inputs_job(spark, str(tmp_path / "x"), jobs.SyntheticSizes(90, 10, 80, 10), seed=5)


def test_kv_dataset_inspection_job_appends(spark, sf0001, tmp_path):
    kv = spark.read.parquet(os.path.join(sf0001, "kv_rows.parquet"))
    folder = str(tmp_path / "kv")
    for run in (1, 2):
        schema, inventory = jobs.kv_dataset_inspection_job(spark, kv, folder)
        assert [tuple(r) for r in schema.collect()] == [("id", "string", True), ("data", "string", True)]
        assert spark.read.parquet(folder).count() == run * kv.count()
        names = [os.path.basename(r.path) for r in inventory.collect()]
        assert names and all(n.startswith("part-") and not n.endswith(".crc") for n in names)


def test_customer_features_job_on_delivered_files(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # made-up deliveries: good, quoted-number, Python-word and truncated lines
    (folder / "events-00000.json").write_text("{'cid': 301, 'eventdate': 500}\n{\"cid\": 302, \"eventdate\": \"510\"}\n{'cid': 303, 'eventdate': 520}\n")
    (folder / "sessions-00000-000.json").write_text(
        "{'cid': 301, 'sessiondate': 507, 'sessionids': [61, 62], 'pagecount': 12, 'viewcount': 13}\n"
        "{'cid': 301, 'sessiondate': 501, 'sessionids': None, 'pagecount': 1, 'viewcount': 1}\n"
        "{\"cid\": 303, \"sessiondate\": 400, \"sessionids\": [63], \"pagecount\": 4, \"viewcount\": 2}\n"
        "{'cid': 303, 'sessi\n"
    )
    (folder / "refunds.csv").write_text("301;5\n")  # made up: a file of an unknown kind
    out = str(tmp_path / "features")
    res = jobs.customer_features_job(spark, str(folder), out)
    assert (res.accepted_events, res.accepted_sessions, res.rejected) == (2, 2, 4)
    got = {r.cid: (r.PRE_7_sessions, r.PRE_7_PAGE_COUNT, r.PRE_7_ROW_COUNT) for r in spark.read.parquet(out).collect()}
    assert got == {301: (2.0, 12.0, 1.0), 303: (1.0, 4.0, 1.0)}
    q = {(r.file_name, r.line_no) for r in spark.read.parquet(res.quarantine).collect()}
    assert q == {("events-00000.json", 2), ("sessions-00000-000.json", 2), ("sessions-00000-000.json", 4), ("refunds.csv", 1)}
    with pytest.raises(OutputExists):
        jobs.customer_features_job(spark, str(folder), out)


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "customer_events.parquet"))
    sessions = spark.read.parquet(os.path.join(sf001, "customer_sessions.parquet"))
    before = F.col("ingested_at") < F.lit("2023-07-01 00:00:00").cast("timestamp_ntz")
    root = storage.new_work_dir(spark, "refresh-test")
    first = incremental.build_feature_table(spark, events, sessions.where(before), root)
    incremental.refresh_feature_table(spark, events, sessions, sessions.where(~before), root)
    table = incremental.read_feature_table(spark, root)
    full = horizon_features(events.dropDuplicates(["event_id"]), sessions, keep=["event_id", "cid", "eventdate"])
    assert rows_of(table) == rows_of(full)
    assert table.count() == events.select("event_id").distinct().count()
    touched = sessions.where(~before).select("cid").distinct()
    first_rows = spark.read.parquet(first)
    untouched_first = first_rows.join(touched, "cid", "left_anti").select(*first_rows.columns)
    assert not (rows_of(untouched_first) - rows_of(table))
    versions = incremental.committed_versions(spark, root)
    assert [n for n, _ in versions] == [0, 1]
    affected = events.dropDuplicates(["event_id"]).join(touched, "cid", "left_semi").count()
    assert spark.read.parquet(versions[1][1]).count() == affected < table.count()
    # an uncommitted refresh (no commit marker) is ignored by readers
    os.makedirs(root + "/epoch=2/attempt-deadbeef0000")
    assert rows_of(incremental.read_feature_table(spark, root)) == rows_of(full)


def test_feature_job_rerun_after_a_stop_publishes_once(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # made-up deliveries for one customer
    (folder / "events-00000.json").write_text("{'cid': 1, 'eventdate': 10}\n")
    (folder / "sessions-00000-000.json").write_text("{'cid': 1, 'sessiondate': 9, 'sessionids': [4], 'pagecount': 2, 'viewcount': 3}\n")
    out = str(tmp_path / "features")
    # a stopped run leaves only its hidden staging folder, with partial files and no commit marker
    stale = tmp_path / ".features.staging-000000000000"
    stale.mkdir()
    (stale / "part-00000.parquet").write_bytes(b"partial")
    jobs.customer_features_job(spark, str(folder), out)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].PRE_7_ROW_COUNT == 1.0
    assert sorted(p for p in os.listdir(tmp_path) if p.startswith("features")) == ["features"]
    assert spark.read.parquet(out + "/_rejected").count() == 0


def test_generated_values_are_roughly_uniform(spark):
    n, keys, days = 20000, 40000, 100
    a = generate.generate_anchors(spark, n, keys, days, seed=11)
    f = generate.generate_facts(spark, n, keys, days, seed=11)
    for df, col, lo, hi, bins in ((a, "cid", 1, keys, 10), (a, "eventdate", 1, days, 10), (f, "cid", 1, keys, 10),
                                  (f, "pagecount", 1, 1000, 10)):
        width = (hi - lo + 1) / bins
        counts = {r[0]: r[1] for r in df.groupBy(((F.col(col) - lo) / width).cast("int")).count().collect()}
        assert set(counts) == set(range(bins)), (col, counts)
        assert all(0.8 * n / bins <= c <= 1.2 * n / bins for c in counts.values()), (col, counts)
    sizes = f.select(F.size("sessionids").alias("s")).agg(F.avg("s"), F.min("s"), F.max("s")).collect()[0]
    assert 90 <= sizes[0] <= 111 and sizes[1] == 1 and sizes[2] == 200


@pytest.mark.parametrize("rows", [0, 1, 7, 10, 123, 201_400])
def test_sizes_follow_the_rows_exactly(spark, rows):
    sizes = jobs.SyntheticSizes.scaled_to(rows)
    assert sizes.sessions == rows and sizes.events <= sizes.keys
    assert generate.scaled(2_000_000, rows, 2_000_000) == rows
    assert generate.generate_anchors(spark, sizes.events, sizes.keys, seed=3).count() == sizes.events
