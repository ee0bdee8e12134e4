"""Input tables of the feature jobs, read from one folder of Parquet files.

A folder holds one ``<name>.parquet`` file or directory per table.  The jobs
in :mod:`horizonkit.plans` take that folder and read the tables they need;
column pruning and filters reach the Parquet scan from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, and the columns each job relies on.
ANCHOR_TABLE = "customer_events"  # event_id, cid, eventdate, event_type, recorded_at
FACT_TABLE = "customer_sessions"  # cid, sessiondate, sessionids, pagecount, viewcount, ingested_at
LINES_TABLE = "raw_lines"  # file_name, line_no, line
SPEC_TABLE = "horizon_specs"  # spec, horizon_days, template
KV_TABLE = "kv_rows"  # id, data
KV_V2_TABLE = "kv_rows_v2"  # id, data, note
KV_BIN_TABLE = "kv_rows_bin"  # id (binary), data


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def anchors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ANCHOR_TABLE)


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FACT_TABLE)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES_TABLE)


def specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SPEC_TABLE)
