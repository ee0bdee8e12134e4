"""JSON-lines and Parquet readers and writers, and dataset file inventories.

Writers never overwrite: the default save mode fails when the path exists,
and appends only ever add files.  Readers take an optional declared schema,
which is also how binary and string ids are reconciled: a declared ``string``
column reads both Parquet string and binary columns, and a declared
``binary`` column reads strings as their UTF-8 bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from horizonkit import storage
from horizonkit.functions.days import date_of_day

# Timestamps without zone keep all six fractional digits in JSON text.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class SchemaMergeConflict(ValueError):
    """Files of one dataset disagree on a column's type and cannot be merged."""


def write_json_lines(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """One strict JSON object per row and line (double quotes), into a new folder.

    Null fields are left out of the object and read back as null; empty
    arrays and null array elements are written as they are.
    """
    df.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).json(path)


def read_json_lines(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines files, with keys and strings in single or double quotes.

    With ``schema`` no inference pass is made; without it Spark infers
    ``bigint`` for integers and sorts the columns by name.
    """
    reader = spark.read.option("allowSingleQuotes", True).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def write_parquet(df: DataFrame, path: str, *, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Parquet into ``path``; by default an error if the path exists."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add the rows as new files to the Parquet folder, creating it if absent."""
    df.write.mode("append").parquet(path)


def read_parquet(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    schema: StructType | str | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Parquet files or folders as one table.

    Without ``schema`` the schema comes from the file footers; with
    ``merge_schema`` the footers' columns are unioned, and a column whose type
    differs between files raises :class:`SchemaMergeConflict`.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", True)
    try:
        return reader.parquet(*paths)
    except Exception as exc:
        if "CANNOT_MERGE_SCHEMAS" in str(exc) or "Failed to merge" in str(exc):
            raise SchemaMergeConflict(str(exc).splitlines()[0]) from exc
        raise


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Data files under ``path`` and its subfolders: absolute path and size in bytes.

    Listing happens in Spark's file index; file contents are never read,
    because only the ``path`` and ``length`` columns are selected.  Marker
    files (``_SUCCESS``, names starting with ``_`` or ``.``) and checksum files
    (``.crc``) are left out.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length")
    )
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    return files.where(~name.startswith("_") & ~name.startswith(".") & ~name.endswith(".crc")).select(
        F.regexp_replace(F.col("path"), r"^file:", "").alias("path"), F.col("length").cast("long").alias("length")
    )


def month_of_day(day) -> F.Column:
    """'YYYY-MM' of a day number counted from 1970-01-01; null stays null."""
    return F.date_format(date_of_day(day), "yyyy-MM")


def export_by_month(df: DataFrame, path: str, *, day: str = "sessiondate", name: str = "month") -> None:
    """Write all rows under one ``<name>=YYYY-MM`` subfolder per calendar month of ``day``.

    Rows are rebalanced by month before the write: a month with few rows becomes
    one file, and a large one is split over several tasks.  Rows with a null day go to Spark's default partition and
    read back with a null month.
    """
    df.withColumn(name, month_of_day(F.col(day))).hint("rebalance", F.col(name)).write.mode("errorifexists").partitionBy(name).parquet(path)


def read_by_month(spark: SparkSession, path: str, schema: StructType, *, name: str = "month") -> DataFrame:
    """Read a folder written by :func:`export_by_month`, the month kept as a string."""
    full = StructType([*schema.fields]).add(name, "string")
    return spark.read.schema(full).parquet(path)


def compact_parquet(spark: SparkSession, source: str, target: str, *, file_bytes: int = 128 << 20) -> str:
    """The rows of the Parquet folder ``source`` in few files of about ``file_bytes``, as the new folder ``target``.

    Spark packs the source's files, largest first, into read tasks of at most
    ``file_bytes``, and each task writes one file; rows are not shuffled.  With B bytes
    in the source that makes at most ``1 + 2 * B / file_bytes`` files.  Larger source
    files are split at their row groups.

    ``source`` is only read.  ``target`` appears in one move, once every file is written:
    a run that stops leaves no target, and one that finds a target returns it as it is.
    """
    if storage.exists(spark, target):
        return target
    packing = spark.newSession()  # the settings below are for this read alone
    for name, value in {"maxPartitionBytes": file_bytes, "openCostInBytes": 0, "minPartitionNum": 1}.items():
        packing.conf.set(f"spark.sql.files.{name}", str(value))
    staging = f"{target.rstrip('/')}.partial-{uuid.uuid4().hex[:12]}"
    packing.read.option("recursiveFileLookup", True).parquet(source).write.parquet(staging)
    try:
        storage.rename(spark, staging, target)
    except FileExistsError:
        pass  # another run finished first, with the same rows
    return target
