"""Entry jobs: the JSON-lines feature job, the Parquet dataset inspection job
and the synthetic input job.

Each job takes explicit input and output folders.  Intermediate tables go to
a fresh folder under the session's checkpoint folder, which also cuts the
lineage of the parse before the heavy feature work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from horizonkit import storage
from horizonkit.operators.features import horizon_features
from horizonkit.plans.publish import OutputExists, publish_folder, publish_parquet
from horizonkit.sources import files, generate, lines


# Subfolder of the feature job's output that holds the rejected lines.
REJECTED = "_rejected"


@dataclass(frozen=True)
class FeatureJobResult:
    output: str
    quarantine: str
    accepted_events: int
    accepted_sessions: int
    rejected: int


def _parse_deliveries(spark: SparkSession, delivery_folder: str, staging: str) -> DataFrame:
    """Parse every delivered line once into a staging table with a kind column."""
    numbered = lines.read_numbered_lines(spark, delivery_folder)
    is_event = F.col("file_name").startswith(lines.EVENT_PREFIX)
    is_session = F.col("file_name").startswith(lines.SESSION_PREFIX)
    ev = lines.parse_lines(numbered.where(is_event), lines.EVENT_SCHEMA).withColumn("kind", F.lit("event"))
    se = lines.parse_lines(numbered.where(is_session), lines.SESSION_SCHEMA).withColumn("kind", F.lit("session"))
    other = numbered.where(~is_event & ~is_session).dropDuplicates(list(lines.KEYS))
    other = other.select(*lines.KEYS, "line", F.lit(False).alias("_accepted"), F.lit("unknown").alias("kind"))
    ev.unionByName(se, allowMissingColumns=True).unionByName(other, allowMissingColumns=True).write.mode("errorifexists").parquet(staging)
    return spark.read.parquet(staging)


def customer_features_job(spark: SparkSession, delivery_folder: str, output: str) -> FeatureJobResult:
    """Read delivered event and session JSON-lines files, compute the 24 default
    features per accepted event line and publish them as Parquet at ``output``.

    Files whose names begin with ``events-`` give anchors (cid, eventdate) and
    ``sessions-`` give facts; every line of a file with another name is
    rejected.  Rejected lines, with file name, line
    number and text, are published in the same step under
    ``<output>/_rejected``, which readers of the feature table skip.
    ``output`` must not exist; a stopped run leaves no output, so a rerun
    publishes exactly one (see :mod:`horizonkit.plans.publish`).
    """
    if storage.exists(spark, output):
        raise OutputExists(f"[PATH_ALREADY_EXISTS] {output} already exists")
    work = storage.new_work_dir(spark, "features-job")
    parsed = _parse_deliveries(spark, delivery_folder, f"{work}/parsed")
    ok = parsed.where("_accepted")
    anchors = ok.where(F.col("kind") == "event").select("cid", "eventdate")
    facts = ok.where(F.col("kind") == "session").select("cid", "sessiondate", "sessionids", "pagecount", "viewcount")
    publish_parquet(horizon_features(anchors, facts), output, side_tables={REJECTED: lines.quarantined(parsed)})
    quarantine = f"{output.rstrip('/')}/{REJECTED}"
    by_kind = {r["kind"]: r["count"] for r in ok.groupBy("kind").count().collect()}
    return FeatureJobResult(
        output=output,
        quarantine=quarantine,
        accepted_events=by_kind.get("event", 0),
        accepted_sessions=by_kind.get("session", 0),
        rejected=spark.read.parquet(quarantine).count(),
    )


SCHEMA_ROWS = StructType(
    [StructField("name", StringType(), False), StructField("type", StringType(), False),
     StructField("nullable", BooleanType(), False)]
)


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per column: name, Spark simple type name and nullability."""
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), bool(f.nullable)) for f in schema.fields], SCHEMA_ROWS
    )


def kv_dataset_inspection_job(spark: SparkSession, records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Append ``records`` to the Parquet folder (created if absent), then report the
    whole folder's schema and list its data files with their sizes."""
    files.append_parquet(records, folder)
    whole = files.read_parquet(spark, folder)
    return schema_rows(spark, whole.schema), files.file_inventory(spark, folder)


@dataclass(frozen=True)
class SyntheticSizes:
    events: int
    sessions: int
    keys: int
    days: int

    @classmethod
    def scaled_to(cls, fact_rows: int, days: int = generate.DAY_RANGE) -> SyntheticSizes:
        """Sizes of the standard synthetic workload scaled so that sessions equal ``fact_rows``."""
        return cls(
            events=generate.scaled(generate.ANCHORS_AT_SCALE_1, fact_rows, generate.FACTS_AT_SCALE_1),
            sessions=fact_rows,
            keys=max(1, generate.scaled(generate.KEYS_AT_SCALE_1, fact_rows, generate.FACTS_AT_SCALE_1)),
            days=days,
        )


def synthetic_inputs_job(spark: SparkSession, out_folder: str, sizes: SyntheticSizes, *, seed: int) -> DataFrame:
    """Write seeded events and sessions as strict JSON-lines folders
    ``<out>/events`` and ``<out>/sessions``, published together; one row per
    dataset with its rows, counted from the written files."""
    if sizes.events > sizes.keys:
        raise ValueError(f"cannot draw {sizes.events} unique keys from a range of {sizes.keys}")
    ev = generate.generate_anchors(spark, sizes.events, sizes.keys, sizes.days, seed=seed)
    se = generate.generate_facts(spark, sizes.sessions, sizes.keys, sizes.days, seed=seed)
    publish_folder(
        spark,
        out_folder,
        {"events": lambda p: files.write_json_lines(ev, p), "sessions": lambda p: files.write_json_lines(se, p)},
    )
    counted = [
        spark.read.text(f"{out_folder}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows"
        )
        for name in ("events", "sessions")
    ]
    return counted[0].unionByName(counted[1])
