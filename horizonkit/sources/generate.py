"""Seeded synthetic anchors and facts, generated as Spark jobs.

Every value is a hash of (seed, row number, field), never a draw from a
random stream, so the same seed and sizes give the same rows under any
partitioning or cluster size, and a lost task recomputes exactly its rows.
Unique keys come from an affine permutation ``1 + (a * i + b) mod K`` with
``a`` coprime to ``K``; ``a`` is near ``K`` times the golden ratio, so the
first ``n`` keys spread evenly over ``1..K``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sizes of the standard synthetic workload at scale 1.0: 2M anchors, 50M facts, 5M keys, 20,000 days.
ANCHORS_AT_SCALE_1 = 2_000_000
FACTS_AT_SCALE_1 = 50_000_000
KEYS_AT_SCALE_1 = 5_000_000
DAY_RANGE = 20_000
MAX_IDS_PER_FACT = 200
ID_RANGE = 10_000
COUNT_RANGE = 1_000
ROWS_PER_PARTITION = 1_000_000


def _draw(seed: int, field: str, *parts: Column, modulus: int) -> Column:
    """1 + (hash(seed, field, parts) mod modulus), as a bigint."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), *parts)
    return (F.pmod(h, F.lit(int(modulus))) + F.lit(1)).cast("long")


def _coprime_step(k: int, seed: int) -> int:
    if k == 1:
        return 1
    a = max(1, int(k * 0.6180339887498949) + (seed % 7919))
    a %= k
    while a == 0 or math.gcd(a, k) != 1:
        a = (a + 1) % k
    return a


def scaled(size_at_scale_1: int, rows: int, rows_at_scale_1: int) -> int:
    """``size_at_scale_1`` scaled as ``rows`` is to ``rows_at_scale_1``, rounded up, in whole numbers."""
    return -(-size_at_scale_1 * rows // rows_at_scale_1)


def _partitions(n: int) -> int:
    return max(1, math.ceil(n / ROWS_PER_PARTITION))


def generate_anchors(spark: SparkSession, n: int, keys: int, days: int = DAY_RANGE, *, seed: int) -> DataFrame:
    """``n`` anchors with unique keys in ``1..keys`` and days in ``1..days``."""
    if n < 0 or keys < 1 or days < 1:
        raise ValueError("sizes must be positive")
    if n > keys:
        raise ValueError(f"cannot draw {n} unique keys from a range of {keys}")
    a = _coprime_step(keys, seed)
    b = (seed * 2654435761) % keys
    i = F.col("id").cast("decimal(38,0)")
    cid = (F.pmod(i * F.lit(a) + F.lit(b), F.lit(keys)) + F.lit(1)).cast("long")
    return spark.range(0, n, 1, _partitions(n)).select(
        cid.alias("cid"), _draw(seed, "eventdate", F.col("id"), modulus=days).alias("eventdate")
    )


def generate_facts(spark: SparkSession, n: int, keys: int, days: int = DAY_RANGE, *, seed: int) -> DataFrame:
    """``n`` facts: key in ``1..keys`` with repeats, day in ``1..days``, 1 to 200 ids
    in ``1..10000`` with repeats, page and view counts in ``1..1000`` drawn separately."""
    if n < 0 or keys < 1 or days < 1:
        raise ValueError("sizes must be positive")
    row = F.col("id")
    n_ids = _draw(seed, "n_ids", row, modulus=MAX_IDS_PER_FACT)
    ids = F.transform(F.sequence(F.lit(1).cast("long"), n_ids), lambda k: _draw(seed, "id", row, k, modulus=ID_RANGE))
    return spark.range(0, n, 1, _partitions(n)).select(
        _draw(seed, "cid", row, modulus=keys).alias("cid"),
        _draw(seed, "sessiondate", row, modulus=days).alias("sessiondate"),
        ids.alias("sessionids"),
        _draw(seed, "pagecount", row, modulus=COUNT_RANGE).alias("pagecount"),
        _draw(seed, "viewcount", row, modulus=COUNT_RANGE).alias("viewcount"),
    )
