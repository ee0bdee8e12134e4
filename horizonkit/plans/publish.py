"""Publishing a job's output folder exactly once.

A job writes its result (or several named results) into a hidden staging
folder beside the target and moves it into place only after Spark has
committed every file.  A target that
already exists is never touched: the job fails with a path-already-exists
error.  A run that stops half way leaves only its own staging folder, so a
rerun still ends with exactly one complete output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from horizonkit import storage


class OutputExists(FileExistsError):
    """The output folder of a job already exists."""


def _staging_path(target: str) -> str:
    head, _, name = target.rstrip("/").rpartition("/")
    return f"{head}/.{name}.staging-{uuid.uuid4().hex[:12]}"


def publish_parquet(
    df: DataFrame,
    target: str,
    *,
    partition_by: tuple[str, ...] = (),
    side_tables: dict[str, DataFrame] | None = None,
) -> str:
    """Write ``df`` as Parquet to ``target``, which must not exist yet.

    ``side_tables`` maps subfolder names starting with ``_`` (which Parquet
    readers of ``target`` skip) to tables published together with ``df`` in
    the same single move, such as a quarantine of rejected input.
    """
    spark = df.sparkSession
    if storage.exists(spark, target):
        raise OutputExists(f"[PATH_ALREADY_EXISTS] {target} already exists")
    for name in side_tables or {}:
        if not name.startswith("_") or "/" in name:
            raise ValueError(f"side table name {name!r} must start with '_' and name one subfolder")
    staging = _staging_path(target)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staging)
    for name, side in (side_tables or {}).items():
        side.write.mode("errorifexists").parquet(f"{staging}/{name}")
    try:
        storage.rename(spark, staging, target)
    except FileExistsError as exc:
        raise OutputExists(str(exc)) from exc
    return target


def publish_folder(spark: SparkSession, target: str, writers: dict[str, Callable[[str], None]]) -> str:
    """Publish several named outputs as ``<target>/<name>`` in one move.

    Each writer gets the staging path of its subfolder and writes into it;
    ``target`` appears only once every writer has finished.
    """
    if storage.exists(spark, target):
        raise OutputExists(f"[PATH_ALREADY_EXISTS] {target} already exists")
    staging = _staging_path(target)
    for name, write in writers.items():
        if not name or "/" in name:
            raise ValueError(f"output name {name!r} must name one subfolder")
        write(f"{staging}/{name}")
    try:
        storage.rename(spark, staging, target)
    except FileExistsError as exc:
        raise OutputExists(str(exc)) from exc
    return target
