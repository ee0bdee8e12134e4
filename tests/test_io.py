"""Sources and sinks: round trips, appends, schema reconciliation, inventories and exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from horizonkit import storage
from horizonkit.plans import io_jobs
from horizonkit.plans.publish import OutputExists, publish_parquet
from horizonkit.sources import files

from conftest import rows_of


def _table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_json_roundtrip_loses_nothing(spark, odd_dir):
    back = io_jobs.json_roundtrip(spark, odd_dir)
    facts = _table(spark, odd_dir, "customer_sessions")
    assert back.schema == facts.schema
    assert rows_of(back) == rows_of(facts)


def test_json_reader_accepts_single_quotes(spark, tmp_path):
    path = tmp_path / "in.json"
    # made-up delivered lines in both quoting styles
    path.write_text("{'cid': 301, 'eventdate': 19001}\n{\"cid\": 302, \"eventdate\": 19002}\n")
    got = files.read_json_lines(spark, str(path), schema="cid bigint, eventdate bigint")
    assert sorted(tuple(r) for r in got.collect()) == [(301, 19001), (302, 19002)]


def test_parquet_roundtrip_refuses_existing_path(spark, sf0001, tmp_path):
    back = io_jobs.parquet_roundtrip(spark, sf0001)
    events = _table(spark, sf0001, "customer_events")
    assert back.schema == events.schema and rows_of(back) == rows_of(events)
    out = str(tmp_path / "events")
    files.write_parquet(events, out)
    before = sorted(os.listdir(out))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        files.write_parquet(events, out)
    assert sorted(os.listdir(out)) == before


def test_parquet_append_doubles_every_row(spark, sf001):
    kv = rows_of(_table(spark, sf001, "kv_rows"))
    back = rows_of(io_jobs.parquet_append(spark, sf001))
    assert back == {k: 2 * v for k, v in kv.items()}


def test_explicit_binary_schema_gives_utf8_bytes(spark, sf001):
    got = io_jobs.parquet_explicit_schema(spark, sf001)
    assert dict(got.dtypes) == {"id": "binary", "data": "string"}
    kv = _table(spark, sf001, "kv_rows")
    expected = rows_of(kv.select(F.col("id").cast("binary").alias("id"), "data"))
    assert rows_of(got) == expected
    assert got.where(F.col("id").isNull()).count() == kv.where(F.col("id").isNull()).count()


def test_binary_ids_read_as_strings(spark, odd_dir):
    got = io_jobs.parquet_binary_as_string(spark, odd_dir)
    raw = _table(spark, odd_dir, "kv_rows_bin")
    assert got.count() == raw.count()
    valid = raw.where(F.col("id").isNull() | F.col("id").cast("string").cast("binary").eqNullSafe(F.col("id")))
    assert rows_of(got).keys() >= rows_of(valid.select(F.col("id").cast("string").alias("id"), "data")).keys()


def test_merge_schema_unions_columns_and_refuses_binary(spark, sf001):
    merged = io_jobs.parquet_merge_schema(spark, sf001)
    assert merged.columns == ["id", "data", "note"]
    n1, n2 = _table(spark, sf001, "kv_rows").count(), _table(spark, sf001, "kv_rows_v2").count()
    assert merged.count() == n1 + n2
    assert merged.where(F.col("note").isNotNull()).count() <= n2
    paths = [os.path.join(sf001, f"{t}.parquet") for t in ("kv_rows", "kv_rows_v2", "kv_rows_bin")]
    with pytest.raises(files.SchemaMergeConflict):
        files.read_parquet(spark, paths, merge_schema=True).count()


def test_mixed_id_types_under_string_schema(spark, odd_dir):
    got = io_jobs.parquet_mixed_id_types(spark, odd_dir)
    total = sum(_table(spark, odd_dir, t).count() for t in ("kv_rows", "kv_rows_v2", "kv_rows_bin"))
    assert got.count() == total and got.columns == ["id", "data"]


def test_file_inventory_lists_only_data_files(spark, sf0001):
    inv = io_jobs.file_inventory(spark, sf0001).collect()
    assert inv and all(r.path.endswith(".parquet") and os.path.isabs(r.path) for r in inv)
    assert all(os.path.getsize(r.path) == r.length for r in inv)
    total = sum(spark.read.parquet(r.path).count() for r in inv)
    assert total == _table(spark, sf0001, "customer_sessions").count()


def test_monthly_export(spark, odd_dir):
    got = {r.month: r.rows for r in io_jobs.sessions_monthly_export(spark, odd_dir).collect()}
    facts = _table(spark, odd_dir, "customer_sessions")
    assert sum(got.values()) == facts.count()
    assert got.get(None, 0) == facts.where(F.col("sessiondate").isNull()).count()
    far_past = facts.where(F.col("sessiondate") < 1000).count()
    assert sum(n for m, n in got.items() if m is not None and m < "1973") == far_past
    assert "2021-01" in got and "2023-12" in got


def test_publish_refuses_existing_output_and_leaves_it(spark, tmp_path):
    df = spark.range(3)
    target = str(tmp_path / "out")
    publish_parquet(df, target)
    with pytest.raises(OutputExists):
        publish_parquet(df, target)
    assert spark.read.parquet(target).count() == 3
    assert storage.exists(spark, target + "/_SUCCESS")


def test_json_schema_is_inferred_without_a_declared_one(spark, tmp_path):
    path = tmp_path / "in.json"
    path.write_text("{'cid': 301, 'tags': ['x']}\n{'cid': 302}\n")  # made-up lines
    got = files.read_json_lines(spark, str(path))
    assert dict(got.dtypes) == {"cid": "bigint", "tags": "array<string>"}


def test_merge_conflict_and_file_list_are_written(spark, sf0001, tmp_path):
    io_jobs.parquet_merge_schema(spark, sf0001, str(tmp_path / "conflicts"))
    found = spark.read.parquet(str(tmp_path / "conflicts")).collect()
    assert len(found) == 1 and found[0].path.endswith("kv_rows_bin.parquet") and found[0].conflict
    io_jobs.kv_dataset_inspection_job(spark, sf0001, str(tmp_path / "files"))
    assert spark.read.parquet(str(tmp_path / "files")).where("length > 0").count() > 0


def test_parsed_and_quarantined_lines_are_all_lines(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/raw_lines.parquet").select("file_name", "line_no").distinct()
    for prefix, job in (("events-", io_jobs.parse_event_lines), ("sessions-", io_jobs.parse_session_lines)):
        accepted = job(spark, sf0001, str(tmp_path / prefix)).count()
        rejected = spark.read.parquet(str(tmp_path / prefix))
        assert rejected.columns == ["file_name", "line_no", "line"]
        assert accepted + rejected.count() == raw.where(f"file_name like '{prefix}%'").count()
