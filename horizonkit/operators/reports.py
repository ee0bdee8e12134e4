"""Data checks and reports run before or beside the feature jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.functions.days import date_of_day
from horizonkit.functions.text import strip_white_space


def _zero(c):
    return F.coalesce(c, F.lit(0).cast("long"))


def unmatched_anchors(anchors: DataFrame, facts: DataFrame, *, key: str = "cid") -> DataFrame:
    """Anchor rows whose key is null or occurs in no fact row, unchanged."""
    fact_keys = facts.select(key).where(F.col(key).isNotNull()).distinct()
    return anchors.join(fact_keys, key, "left_anti").select(*anchors.columns)


def facts_without_anchor(
    anchors: DataFrame, facts: DataFrame, *, key: str = "cid", page: str = "pagecount", view: str = "viewcount"
) -> DataFrame:
    """Per fact key that no anchor has: rows and page and view sums.

    These keys can be dropped before any heavy feature work.
    """
    per_key = (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("session_rows"),
            _zero(F.sum(F.col(page).cast("long"))).alias("page_sum"),
            _zero(F.sum(F.col(view).cast("long"))).alias("view_sum"),
        )
    )
    return per_key.join(anchors.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def top_keys_by_rows(facts: DataFrame, *, key: str = "cid", k: int = 20) -> DataFrame:
    """The ``k`` keys with the most rows: rank, key and rows; ties by smaller key.

    The per-key counts are combined map-side; only the top ``k`` rows reach
    the final single-partition ranking.
    """
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("session_rows"))
    top = counts.orderBy(F.col("session_rows").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("session_rows").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, "session_rows")


def normalized_type(c) -> F.Column:
    """Lower-cased text with surrounding white space removed; null stays null."""
    return F.lower(strip_white_space(c))


def anchor_counts_by_type(
    anchors: DataFrame, *, type_col: str = "event_type", id_col: str = "event_id", key: str = "cid"
) -> DataFrame:
    """Per normalised type: distinct anchor ids and distinct non-null keys."""
    return anchors.groupBy(normalized_type(F.col(type_col)).alias(type_col)).agg(
        F.count_distinct(id_col).alias("events"), F.count_distinct(key).alias("customers")
    )


def arrival_lag(facts: DataFrame, *, fact_time: str = "sessiondate", arrived: str = "ingested_at") -> DataFrame:
    """Rows per number of days between a row's day and the calendar day it arrived."""
    lag = F.datediff(F.to_date(F.col(arrived)), date_of_day(fact_time))
    return (
        facts.where(F.col(fact_time).isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def session_quality_report(
    facts: DataFrame, *, span: tuple[int, int] = (18628, 19722), columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows of the session facts that break each data rule, 0 where none.

    ``span`` is the first and last expected day number.  ``repeated_row`` is
    the number of rows minus the number of distinct rows, nulls equal.
    """
    columns = list(columns) if columns is not None else list(facts.columns)
    lo, hi = span
    ids = F.col("sessionids")
    day = F.col("sessiondate")
    rules = {
        "null_cid": F.col("cid").isNull(),
        "null_sessiondate": day.isNull(),
        "date_outside_span": day.isNotNull() & ((day < lo) | (day > hi)),
        "null_sessionids": ids.isNull(),
        "empty_sessionids": ids.isNotNull() & (F.size(ids) == 0),
        "null_id_element": ids.isNotNull() & F.exists(ids, lambda x: x.isNull()),
        "null_pagecount": F.col("pagecount").isNull(),
        "null_viewcount": F.col("viewcount").isNull(),
        "negative_count": F.coalesce(F.col("pagecount") < 0, F.lit(False))
        | F.coalesce(F.col("viewcount") < 0, F.lit(False)),
    }
    copies = facts.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    repeated = copies.agg(_zero(F.sum(F.col("_n") - 1)).alias("repeated_row"))
    counts = facts.agg(*[F.count_if(c).alias(n) for n, c in rules.items()])
    names = [*rules, "repeated_row"]
    both = counts.unionByName(repeated, allowMissingColumns=True).agg(*[F.max(n).alias(n) for n in names])
    cells = F.array(*[F.struct(F.lit(n).alias("rule"), _zero(F.col(n)).alias("rows")) for n in names])
    return both.select(F.explode(cells).alias("c")).select("c.*")


def dedupe_by_id(rows: DataFrame, *, id_col: str = "event_id") -> DataFrame:
    """One row per distinct id; copies sharing an id are identical deliveries."""
    return rows.dropDuplicates([id_col])


def duplicate_rows(rows: DataFrame, *, name: str = "copies") -> DataFrame:
    """Each distinct row that occurs at least twice, with its number of copies (nulls equal)."""
    cols = rows.columns
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2)
