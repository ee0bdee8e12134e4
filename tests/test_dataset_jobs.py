"""Repairing drifted id/data records, and inferring the schema of delivered lines."""

from __future__ import annotations

import pytest

from conftest import assert_same_as_sql, rows_of
from horizonkit.plans import dataset_jobs, reference_sql
from horizonkit.plans.publish import OutputExists


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_repair_equals_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_as_sql(dataset_jobs.kv_dataset_repair_job(spark, folder), reference_sql("kv_dataset_repair_job"), folder)


def test_repair_keeps_unreadable_ids_apart(spark, tmp_path):
    spark.createDataFrame([("7", "a"), ("7", "a"), (None, None), (" 07", "a")], "id string, data string").write.parquet(f"{tmp_path}/kv_rows.parquet")
    spark.createDataFrame([("7", "a", None), ("7", "a", "web")], "id string, data string, note string").write.parquet(f"{tmp_path}/kv_rows_v2.parquet")
    # the second id is deliberately corrupted
    rows = [(bytearray(b"7"), "a"), (bytearray(b"7\xff"), "b"), (None, None)]
    spark.createDataFrame(rows, "id binary, data string").write.parquet(f"{tmp_path}/kv_rows_bin.parquet")
    output = f"{tmp_path}/repaired"
    got = dataset_jobs.kv_dataset_repair_job(spark, str(tmp_path), output)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([("7", "a", None), ("7", "a", "web"), (" 07", "a", None), (None, None, None)], key=str)
    assert rows_of(spark.read.parquet(f"{output}/_rejected")) == {(b"7\xff", "b"): 1}
    with pytest.raises(OutputExists):
        dataset_jobs.kv_dataset_repair_job(spark, str(tmp_path), output)


def test_delivered_fields_get_the_narrowest_type(spark, tmp_path):
    # made-up delivered lines: every type, both quoting styles, and lines that cannot be read
    delivered = [
        ("a-1", "{'n': 1, 'x': 1, 'b': true, 'ids': [1, null], 'mixed': 1, 'none': null, 'empty': []}"),
        ("a-1", ' {"n": -9223372036854775808, "x": 2.5, "b": false, "ids": [], "mixed": "1", "N": 3, "empty": [null]} '),
        ("a-2", '{"n": null, "x": 1e3, "f": [1, 2.5], "t": [true], "s": ["u", 1], "o": {"k": 1}, "big": 9223372036854775808}'),
        ("a-2", "{'n': None}"),
        ("a-2", "{'n': 1} {'n': 2}"),
        ("b", '{"n": "text"}'),
        ("c", '{"a": 1, "a": 2.5, "b": null, "b": null}'),
        ("b", ""),
    ]
    rows = [(name, i, line) for i, (name, line) in enumerate(delivered)]
    spark.createDataFrame([*rows, rows[0]], "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/raw_lines.parquet")
    output = f"{tmp_path}/out"
    got = {(r["kind"], r["field"]): (r["type"], r["filled"]) for r in dataset_jobs.delivery_schema_job(spark, str(tmp_path), output).collect()}
    assert got == {
        ("a", "n"): ("bigint", 2), ("a", "N"): ("bigint", 1), ("a", "x"): ("double", 3), ("a", "b"): ("boolean", 2),
        ("a", "ids"): ("array<bigint>", 2), ("a", "mixed"): ("string", 2), ("a", "none"): ("string", 0),
        ("a", "empty"): ("array<string>", 2), ("a", "f"): ("array<double>", 1), ("a", "t"): ("array<boolean>", 1),
        ("a", "s"): ("array<string>", 1), ("a", "o"): ("string", 1), ("a", "big"): ("double", 1), ("b", "n"): ("string", 1),
        ("c", "a"): ("double", 1), ("c", "b"): ("string", 0),
    }
    table = spark.read.parquet(f"{output}/kind=a").orderBy("line_no")
    assert [tuple(r) for r in table.select("x", "ids", "mixed").collect()] == [(1.0, [1, None], "1"), (2.5, [], "1"), (1000.0, None, None)]
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{output}/_rejected").collect()) == [3, 4, 7]
