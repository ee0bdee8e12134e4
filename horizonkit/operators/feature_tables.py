"""Other shapes of the feature table: maps, long form and spec-driven columns.

A feature spec is a small table of (spec, horizon_days, template) rows.  It is
configuration, not data: its rows decide the output columns, so it is read
once when the plan is built.  The feature values are always computed by
:func:`horizonkit.operators.features.horizon_features`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horizonkit.functions.measures import DEFAULT_TEMPLATES, Measure, measure_for_template
from horizonkit.operators.features import horizon_features

# Named specs come first in this order; others follow by name.
DEFAULT_SPEC_ORDER = ("default", "short")


@dataclass(frozen=True)
class SpecRow:
    spec: str
    horizon_days: int
    template: str

    @property
    def feature(self) -> str:
        return self.template.replace("%", str(self.horizon_days))


def read_spec(specs: DataFrame, names: Sequence[str] | None = None) -> list[SpecRow]:
    """Distinct spec rows in output order.

    Specs come in the order of ``names`` (default: ``default``, ``short``, then
    any other by name), horizons ascending, and templates in measure order:
    distinct ids, pages, views, rows, then any other template by name.  The
    order of rows in the table does not matter, and a repeated row counts once.
    """
    table = specs.select("spec", "horizon_days", "template").distinct()
    if names is not None:
        table = table.where(F.col("spec").isin(list(names)))
    rows = table.collect()
    spec_order = list(names) if names is not None else list(DEFAULT_SPEC_ORDER)
    template_order = list(DEFAULT_TEMPLATES)

    def rank(order: list[str], value: str) -> tuple[int, str]:
        return (order.index(value), "") if value in order else (len(order), value)

    rows.sort(key=lambda r: (rank(spec_order, r.spec), r.horizon_days, rank(template_order, r.template)))
    return [SpecRow(r.spec, int(r.horizon_days), r.template) for r in rows]


def spec_plan(rows: Sequence[SpecRow]) -> tuple[list[int], list[Measure]]:
    """Distinct horizons and measures needed to serve every spec row."""
    horizons = sorted({r.horizon_days for r in rows})
    measures: dict[str, Measure] = {}
    for r in rows:
        measures.setdefault(r.template, measure_for_template(r.template))
    return horizons, list(measures.values())


def to_feature_map(features: DataFrame, names: Sequence[str], *, keep: Sequence[str], name: str = "features") -> DataFrame:
    """Fold the named feature columns into one map column from name to value."""
    m = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n).cast("double") for n in names]))
    return features.select(*keep, m.alias(name))


def from_feature_map(
    table: DataFrame, names: Sequence[str], *, keep: Sequence[str], name: str = "features"
) -> DataFrame:
    """One double column per requested name; a name missing from the map gives null."""
    return table.select(*keep, *[F.col(name)[n].cast("double").alias(n) for n in names])


def spec_features(
    anchors: DataFrame, facts: DataFrame, rows: Sequence[SpecRow], *, keep: Sequence[str] | None = None, **kw
) -> DataFrame:
    """Wide features for the given spec rows: per horizon ascending, templates in order."""
    horizons, measures = spec_plan(rows)
    wide = horizon_features(anchors, facts, horizons=horizons, measures=measures, keep=keep, **kw)
    keep = list(keep) if keep is not None else ["cid", "eventdate"]
    return wide.select(*keep, *[r.feature for r in rows])


def long_features(
    anchors: DataFrame,
    facts: DataFrame,
    rows: Sequence[SpecRow],
    *,
    keep: Sequence[str] = ("event_id", "cid", "eventdate"),
    **kw,
) -> DataFrame:
    """One row per anchor row and spec row: ``keep`` columns, spec, horizon, feature, value.

    The wide table is computed once for all horizons and measures, then each
    anchor row is unpivoted by exploding one struct per spec row.
    """
    horizons, measures = spec_plan(rows)
    wide = horizon_features(anchors, facts, horizons=horizons, measures=measures, keep=list(keep), **kw)
    cells: list[Column] = [
        F.struct(
            F.lit(r.spec).alias("spec"),
            F.lit(r.horizon_days).alias("horizon_days"),
            F.lit(r.feature).alias("feature"),
            F.col(r.feature).cast("double").alias("value"),
        )
        for r in rows
    ]
    return wide.select(*keep, F.explode(F.array(*cells)).alias("c")).select(*keep, "c.*")


def profile_features(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per feature column: minimum, maximum, mean and number of zeros, in one pass."""
    aggs = []
    for i, n in enumerate(names):
        c = F.col(n)
        aggs += [
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
            F.avg(c).alias(f"_avg{i}"),
            F.count_if(c == 0.0).alias(f"_z{i}"),
        ]
    one = features.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("feature"),
                F.col(f"_min{i}").cast("double").alias("min_value"),
                F.col(f"_max{i}").cast("double").alias("max_value"),
                F.col(f"_avg{i}").cast("double").alias("mean_value"),
                F.col(f"_z{i}").alias("zeros"),
            )
            for i, n in enumerate(names)
        ]
    )
    return one.select(F.explode(cells).alias("c")).select("c.*")


def feature_quantiles(
    features: DataFrame, names: Sequence[str], *, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of each feature column; each value is a value of the column.

    ``percentile_approx`` keeps a bounded summary per column, merged map-side;
    its rank error is at most ``1 / accuracy`` of the row count.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    one = features.agg(*[F.percentile_approx(F.col(n), qs, accuracy).alias(f"_q{i}") for i, n in enumerate(names)])
    labels = ["p" + f"{q * 100:g}".replace(".", "_") for q in quantiles]
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("feature"),
                *[F.col(f"_q{i}")[j].cast("double").alias(lab) for j, lab in enumerate(labels)],
            )
            for i, n in enumerate(names)
        ]
    )
    return one.select(F.explode(cells).alias("c")).select("c.*")
