"""Input and output jobs over a folder of tables: round trips, appends, schema
reconciliation, inventories, exports, delivered-line parsing and generators.

Jobs that write take a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from horizonkit import storage
from horizonkit.plans import catalog, jobs
from horizonkit.sources import files, generate, lines

# Seed of the registered generator jobs.
DEFAULT_SEED = 42


def json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows written as strict JSON lines to a new folder and read back typed."""
    facts = catalog.facts(spark, folder)
    out = storage.new_work_dir(spark, "json-roundtrip")
    files.write_json_lines(facts, out)
    return files.read_json_lines(spark, out, schema=facts.schema)


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows written to a new Parquet folder (refusing an existing one) and read back."""
    events = catalog.anchors(spark, folder)
    out = storage.new_work_dir(spark, "parquet-roundtrip")
    files.write_parquet(events, out)
    return files.read_parquet(spark, out)


def parquet_append(spark: SparkSession, folder: str) -> DataFrame:
    """The id/data records appended twice to one Parquet folder, read back."""
    kv = catalog.read_table(spark, folder, catalog.KV_TABLE)
    out = storage.new_work_dir(spark, "parquet-append")
    files.append_parquet(kv, out)
    files.append_parquet(kv, out)
    return files.read_parquet(spark, out).select("id", "data")


def parquet_explicit_schema(spark: SparkSession, folder: str) -> DataFrame:
    """String-id records read with a declared schema typing the id as binary."""
    return files.read_parquet(spark, catalog.table_path(folder, catalog.KV_TABLE), schema="id binary, data string")


def parquet_binary_as_string(spark: SparkSession, folder: str) -> DataFrame:
    """Binary-id records read with the id as a string."""
    return files.read_parquet(spark, catalog.table_path(folder, catalog.KV_BIN_TABLE), schema="id string, data string")


def parquet_merge_schema(spark: SparkSession, folder: str, conflicts: str | None = None) -> DataFrame:
    """String-id records of two writers read as one table with the union of their columns.

    The same read with the binary-id records must not coerce their ids; the
    conflict that it reports is written to ``conflicts`` (by default a fresh
    folder), one row with the refused path and the reason.
    """
    paths = [catalog.table_path(folder, catalog.KV_TABLE), catalog.table_path(folder, catalog.KV_V2_TABLE)]
    refused = catalog.table_path(folder, catalog.KV_BIN_TABLE)
    try:
        files.read_parquet(spark, [*paths, refused], merge_schema=True)
        found = []
    except files.SchemaMergeConflict as conflict:
        found = [(refused, str(conflict))]
    report = spark.createDataFrame(found, "path string, conflict string")
    report.write.parquet(conflicts or storage.new_work_dir(spark, "schema-conflicts"))
    return files.read_parquet(spark, paths, merge_schema=True).select("id", "data", "note")


def parquet_mixed_id_types(spark: SparkSession, folder: str) -> DataFrame:
    """String-id and binary-id records read together under one declared string schema."""
    paths = [catalog.table_path(folder, t) for t in (catalog.KV_TABLE, catalog.KV_V2_TABLE, catalog.KV_BIN_TABLE)]
    return files.read_parquet(spark, paths, schema="id string, data string")


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Data files, with sizes, of the session rows written to a new Parquet folder."""
    out = storage.new_work_dir(spark, "inventory")
    files.write_parquet(catalog.facts(spark, folder), out)
    return files.file_inventory(spark, out)


def sessions_monthly_export(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows exported with one subfolder per month; rows per month read back."""
    facts = catalog.facts(spark, folder)
    out = storage.new_work_dir(spark, "monthly-export")
    files.export_by_month(facts, out)
    back = files.read_by_month(spark, out, facts.schema)
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def generate_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded synthetic anchors, as many as the customer events table holds."""
    n = catalog.anchors(spark, folder).count()
    keys = max(1, generate.scaled(generate.KEYS_AT_SCALE_1, n, generate.ANCHORS_AT_SCALE_1))
    return generate.generate_anchors(spark, n, keys, generate.DAY_RANGE, seed=DEFAULT_SEED)


def generate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded synthetic session rows, as many as the customer sessions table holds."""
    n = catalog.facts(spark, folder).count()
    keys = max(1, generate.scaled(generate.KEYS_AT_SCALE_1, n, generate.FACTS_AT_SCALE_1))
    return generate.generate_facts(spark, n, keys, generate.DAY_RANGE, seed=DEFAULT_SEED)


def synthetic_inputs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded events and sessions as strict JSON-lines folders, scaled to the session table."""
    sizes = jobs.SyntheticSizes.scaled_to(catalog.facts(spark, folder).count())
    out = storage.new_work_dir(spark, "synthetic")
    return jobs.synthetic_inputs_job(spark, out, sizes, seed=DEFAULT_SEED)


def kv_dataset_inspection_job(spark: SparkSession, folder: str, listing: str | None = None) -> DataFrame:
    """The id/data records appended to a new Parquet folder; that folder's schema rows.

    The folder's data files and their sizes are written to ``listing`` (by
    default a fresh folder).
    """
    kv = catalog.read_table(spark, folder, catalog.KV_TABLE)
    schema, inventory = jobs.kv_dataset_inspection_job(spark, kv, storage.new_work_dir(spark, "kv-dataset"))
    files.write_parquet(inventory, listing or storage.new_work_dir(spark, "kv-files"))
    return schema


def _parsed(spark: SparkSession, folder: str, prefix: str, schema: StructType, quarantine: str | None) -> DataFrame:
    """Accepted lines of one kind of file; the lines are parsed once and rejected ones written out."""
    raw = catalog.raw_lines(spark, folder).where(F.col("file_name").startswith(prefix))
    staged = storage.new_work_dir(spark, "parsed-lines")
    files.write_parquet(lines.parse_lines(raw, schema), staged)
    parsed = spark.read.parquet(staged)
    files.write_parquet(lines.quarantined(parsed), quarantine or storage.new_work_dir(spark, "rejected-lines"))
    return lines.accepted(parsed, schema)


def parse_event_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Accepted delivered event lines as typed anchor rows; the rejected ones go to ``quarantine``."""
    return _parsed(spark, folder, lines.EVENT_PREFIX, lines.EVENT_SCHEMA, quarantine)


def parse_session_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Accepted delivered session lines as typed fact rows; the rejected ones go to ``quarantine``."""
    return _parsed(spark, folder, lines.SESSION_PREFIX, lines.SESSION_SCHEMA, quarantine)


def rejected_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected lines per delivered file."""
    return lines.lines_report(catalog.raw_lines(spark, folder))
