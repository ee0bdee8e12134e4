"""Entry jobs over datasets whose files drifted: repairing id/data records, and
finding the fields and types of delivered JSON lines.

Each job publishes its tables under ``output``, which must not exist (by default
a fresh folder under the session's checkpoint folder), together with the rows it
could not read, and returns its result from the written files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonkit import storage
from horizonkit.functions.text import strip_white_space
from horizonkit.plans import catalog
from horizonkit.plans.jobs import REJECTED
from horizonkit.plans.publish import publish_folder, publish_parquet
from horizonkit.sources import files, lines


def kv_dataset_repair_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The id/data records of all writers as one dataset: string ids, one schema, each record once.

    Ids stored as bytes become their UTF-8 text; rows whose bytes are not valid
    UTF-8 are published unchanged under ``<output>/_rejected`` instead.  Records
    equal in id, data and note, nulls included, are copies of one record.
    """
    output = output or f"{storage.new_work_dir(spark, 'kv-repair')}/records"
    raw = catalog.read_table(spark, folder, catalog.KV_BIN_TABLE).select("id", "data")
    readable = F.coalesce(F.is_valid_utf8(F.col("id").cast("string")), F.lit(True))
    records = catalog.read_table(spark, folder, catalog.KV_V2_TABLE).select("id", "data", "note")
    for more in (catalog.read_table(spark, folder, catalog.KV_TABLE), raw.where(readable)):
        records = records.unionByName(more.select(F.col("id").cast("string").alias("id"), "data"), allowMissingColumns=True)
    publish_parquet(records.distinct(), output, side_tables={REJECTED: raw.where(~readable)})
    return files.read_parquet(spark, output)


def _fields(line: Column) -> Column:
    """The top-level fields of a JSON line as a map from name to value."""
    return F.from_json(strip_white_space(line), "map<string,variant>", lines.JSON_OPTIONS)


def _common_type(found: Column) -> Column:
    """The narrowest type that holds all values; ``found`` lists the types of a line's non-null values."""
    number = r"(BIGINT|DECIMAL\(.*\)|DOUBLE|FLOAT)"
    fits = [
        ("bigint", "BIGINT"),
        ("double", number),
        ("boolean", "BOOLEAN"),
        ("array<string>", "ARRAY<VOID>"),  # only empty lists and lists of nulls
        ("array<bigint>", "ARRAY<(BIGINT|VOID)>"),
        ("array<double>", f"ARRAY<({number}|VOID)>"),
        ("array<boolean>", "ARRAY<(BOOLEAN|VOID)>"),
        ("array<string>", "ARRAY<.*>"),
    ]

    def all_fit(pattern: str) -> Column:
        return F.bool_and(F.when(F.size(found) > 0, F.forall(found, lambda t: t.rlike(f"^{pattern}$"))))

    kind = F.lit("string")
    for name, pattern in reversed(fits):
        kind = F.when(all_fit(pattern), F.lit(name)).otherwise(kind)
    return kind


def inferred_fields(delivered: DataFrame) -> DataFrame:
    """Per kind and top-level field of readable lines: its type and in how many lines it is filled.

    ``delivered`` needs ``kind`` and ``line``.  Names are compared exactly.  A
    field that is always null is a string.  A field that a line repeats is filled
    once, and its type holds all of its values.
    """
    values = delivered.select("kind", F.map_entries(_fields(F.col("line"))).alias("all"))
    values = values.select("kind", "all", F.explode(F.array_distinct(F.transform("all", lambda x: x["key"]))).alias("field"))
    mine = F.filter("all", lambda x: (x["key"] == F.col("field")) & x["value"].isNotNull() & ~F.is_variant_null(x["value"]))
    values = values.select("kind", "field", F.transform(mine, lambda x: F.schema_of_variant(x["value"])).alias("found"))
    return values.groupBy("kind", "field").agg(_common_type(F.col("found")).alias("type"), F.count_if(F.size("found") > 0).alias("filled"))


def _typed(delivered: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Lines as rows with one column per field; names that differ only in case are numbered."""
    columns, used = [], {name.lower() for name in lines.KEYS}
    for name, kind in fields:
        column, n = name, 1
        while column.lower() in used:
            n += 1
            column = f"{name}_{n}"
        used.add(column.lower())
        columns.append(F.try_variant_get(F.col("_fields")[name], "$", kind).alias(column))
    return delivered.select(*lines.KEYS, _fields(F.col("line")).alias("_fields")).select(*lines.KEYS, *columns)


def delivery_schema_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fields and types of each kind of delivered file, inferred from all its lines.

    A line's kind is its file name up to the first ``-``.  Published are one
    table of typed lines per kind (``<output>/kind=<kind>``), the unreadable
    lines (``<output>/_rejected``) and the returned report (``<output>/_fields``).
    """
    work = storage.new_work_dir(spark, "delivery-schema")
    output = output or f"{work}/tables"
    delivered = catalog.raw_lines(spark, folder).select(*lines.KEYS, "line").dropDuplicates(list(lines.KEYS))
    kind = F.substring_index("file_name", "-", 1).alias("kind")
    files.write_parquet(delivered.select("*", kind, lines.is_one_object(F.col("line")).alias("_accepted")), f"{work}/lines")
    delivered = spark.read.parquet(f"{work}/lines")
    readable = delivered.where("_accepted")
    files.write_parquet(inferred_fields(readable), f"{work}/fields")
    report = spark.read.parquet(f"{work}/fields")

    schemas: dict[str, list[tuple[str, str]]] = {}
    for row in report.orderBy("kind", "field").collect():  # one row per column of the tables to write
        schemas.setdefault(row["kind"], []).append((row["field"], row["type"]))
    tables = {f"kind={name}": _typed(readable.where(F.col("kind") == name), fields) for name, fields in schemas.items()}
    tables |= {REJECTED: lines.quarantined(delivered), "_fields": report}
    publish_folder(spark, output, {name: lambda path, table=table: files.write_parquet(table, path) for name, table in tables.items()})
    return report
