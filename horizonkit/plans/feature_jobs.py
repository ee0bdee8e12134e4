"""Feature jobs over a folder of tables: customer events are the anchors,
customer sessions the facts.

Each function takes a session and the folder holding the tables and returns
the result DataFrame lazily; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonkit.functions.measures import (
    DEFAULT_HORIZONS,
    DistinctElements,
    RowCount,
    Sum,
    element_set_fold,
    max_fold,
    mean_fold,
)
from horizonkit.operators import approx, comparison, feature_tables, history
from horizonkit.operators.features import feature_columns
from horizonkit.operators.features import horizon_features as _features
from horizonkit.plans import catalog

#: Event days of 2022 and of 2023.
BASELINE_DAYS, CURRENT_DAYS = (18993, 19357), (19358, 19722)

_SESSIONS = DistinctElements(column="sessionids", template="PRE_%_sessions")
_PAGES = Sum(column="pagecount", template="PRE_%_PAGE_COUNT")
_VIEWS = Sum(column="viewcount", template="PRE_%_VIEW_COUNT")
_ROWS = RowCount(template="PRE_%_ROW_COUNT")


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return catalog.anchors(spark, folder), catalog.facts(spark, folder)


def horizon_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 default features per customer event row."""
    anchors, facts = _inputs(spark, folder)
    return _features(anchors, facts)


def horizon_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct session ids up to each default horizon, per customer event row."""
    anchors, facts = _inputs(spark, folder)
    return _features(anchors, facts, measures=[_SESSIONS])


def horizon_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Page and view sums up to each default horizon, per customer event row."""
    anchors, facts = _inputs(spark, folder)
    return _features(anchors, facts, measures=[_PAGES, _VIEWS])


def horizon_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows up to each default horizon, per customer event row."""
    anchors, facts = _inputs(spark, folder)
    return _features(anchors, facts, measures=[_ROWS])


def horizon_features_multi_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 default features per distinct non-null (cid, eventdate)."""
    anchors, facts = _inputs(spark, folder)
    return _features(anchors, facts, distinct_anchors=True)


def horizon_features_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Features only for events whose customer has sessions: distinct ids and integer sums."""
    anchors, facts = _inputs(spark, folder)
    return _features(
        anchors, facts, measures=[_SESSIONS, _PAGES, _VIEWS], matched_only=True, integer_sums=True
    )


def horizon_features_nested(spark: SparkSession, folder: str) -> DataFrame:
    """The default features through the nested-history strategy (same table)."""
    anchors, facts = _inputs(spark, folder)
    return _features(anchors, facts, strategy="nested")


def horizon_custom_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Largest page count per horizon, expressed as a caller-defined fold."""
    anchors, facts = _inputs(spark, folder)
    fold = max_fold("pagecount", "PRE_%_MAX_PAGE_COUNT")
    return _features(anchors, facts, measures=[fold], horizons=DEFAULT_HORIZONS)


def horizon_features_fold_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean page count up to each default horizon, as a fold with a two-field running value."""
    anchors, facts = _inputs(spark, folder)
    return _features(anchors, facts, measures=[mean_fold("pagecount", "PRE_%_MEAN_PAGE_COUNT")])


def horizon_session_id_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The session ids themselves up to each default horizon, as a fold that unites arrays."""
    anchors, facts = _inputs(spark, folder)
    return _features(anchors, facts, measures=[element_set_fold("sessionids", "PRE_%_session_ids")])


def feature_map(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 default features per customer event row as one name-to-value map."""
    anchors, facts = _inputs(spark, folder)
    wide = _features(anchors, facts)
    return feature_tables.to_feature_map(wide, feature_columns(), keep=["cid", "eventdate"])


def feature_map_to_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The feature map spread into one column per feature named by the spec table.

    Names the map lacks, such as the short spec's horizons, come out null.
    """
    rows = feature_tables.read_spec(catalog.specs(spark, folder))
    names = list(dict.fromkeys(r.feature for r in rows))
    return feature_tables.from_feature_map(feature_map(spark, folder), names, keep=["cid", "eventdate"])


def feature_long_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer event row and spec row of the spec table."""
    anchors, facts = _inputs(spark, folder)
    rows = feature_tables.read_spec(catalog.specs(spark, folder))
    return feature_tables.long_features(anchors, facts, rows, keep=("event_id", "cid", "eventdate"))


def horizon_features_short_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Wide features of the spec named ``short`` in the spec table."""
    anchors, facts = _inputs(spark, folder)
    rows = feature_tables.read_spec(catalog.specs(spark, folder), names=["short"])
    if not rows:
        raise ValueError("the spec table has no rows for spec 'short'")
    return feature_tables.spec_features(anchors, facts, rows)


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum, mean and zeros of each default feature over all event rows."""
    return feature_tables.profile_features(horizon_features(spark, folder), feature_columns())


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each default feature."""
    return feature_tables.feature_quantiles(horizon_features(spark, folder), feature_columns())


def horizon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per default horizon: event rows, covered event rows and totals over them."""
    anchors, facts = _inputs(spark, folder)
    return history.horizon_coverage(anchors, facts)


def horizon_distinct_ids_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct session ids per customer event row and default horizon."""
    anchors, facts = _inputs(spark, folder)
    return approx.horizon_distinct_approx(anchors, facts)


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each default feature's distribution over the events of 2023 moved from that of 2022."""
    anchors, facts = _inputs(spark, folder)
    table = _features(anchors.dropDuplicates(["event_id"]), facts)
    return comparison.feature_drift(table, feature_columns(), *(F.col("eventdate").between(*days) for days in (BASELINE_DAYS, CURRENT_DAYS)))
