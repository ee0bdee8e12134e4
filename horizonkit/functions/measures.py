"""Measures computed per anchor and horizon.

A measure names one feature family, such as "distinct session ids" or "page
sum", and carries a ``%`` name template; ``%`` is replaced by the horizon in
days when the output columns are built.  Every measure knows how to reduce a
key's facts to one compact value per (key, day), and how those daily values
combine into the value for a cutoff day.  That split is what lets the feature
operators read each feature as a running total at ``anchor day + horizon``
without ever holding a key's whole history in one value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Horizons in days and output templates of the default feature spec.
DEFAULT_HORIZONS: tuple[int, ...] = (7, 28, 61, 92, 182, 365)
DEFAULT_TEMPLATES: tuple[str, ...] = (
    "PRE_%_sessions",
    "PRE_%_PAGE_COUNT",
    "PRE_%_VIEW_COUNT",
    "PRE_%_ROW_COUNT",
)


@dataclass(frozen=True, kw_only=True)
class Measure:
    """Base class: a feature family with a ``%`` output-name template."""

    template: str

    def name(self, horizon: int) -> str:
        return self.template.replace("%", str(horizon))

    @property
    def slot(self) -> str:
        """Internal column name of this measure's daily and running value."""
        return "_m_" + "".join(ch if ch.isalnum() else f"_{ord(ch):x}_" for ch in self.template)


@dataclass(frozen=True, kw_only=True)
class DistinctElements(Measure):
    """Number of distinct non-null elements over all array values of the rows.

    A null array counts as empty.  Computed from the first day each (key,
    element) pair was seen, so the running count at a cutoff is the number of
    elements first seen on or before it.
    """

    column: str = "sessionids"
    template: str = "PRE_%_sessions"


@dataclass(frozen=True, kw_only=True)
class Sum(Measure):
    """Sum of the non-null values of a numeric column; 0 when there are none."""

    column: str = "pagecount"
    template: str = "PRE_%_PAGE_COUNT"

    def daily(self) -> Column:
        return F.sum(F.col(self.column).cast("long"))


@dataclass(frozen=True, kw_only=True)
class RowCount(Measure):
    """Number of fact rows; repeated rows count each time."""

    template: str = "PRE_%_ROW_COUNT"

    def daily(self) -> Column:
        return F.count(F.lit(1))


@dataclass(frozen=True, kw_only=True)
class Max(Measure):
    """Largest non-null value of a numeric column; 0 when there is none."""

    column: str = "pagecount"
    template: str = "PRE_%_MAX_PAGE_COUNT"

    def daily(self) -> Column:
        return F.max(F.col(self.column).cast("double"))


@dataclass(frozen=True, kw_only=True)
class Fold(Measure):
    """A caller-defined measure, in the shape of a Spark ``Aggregator``.

    ``zero`` is the start value, ``step(acc, row)`` folds one fact row (a
    struct of ``fields``) into the accumulator, ``merge(a, b)`` combines two
    accumulators and ``finish(acc)`` turns the accumulator into the feature
    value.  All are Column expressions, so the fold runs inside Catalyst.

    The result must not depend on the order of rows; ``merge`` must agree with
    folding the rows of both sides in one pass, and ``zero`` must be neutral
    for ``merge``.  With that, rows are folded in bounded groups per (key,
    day), the group accumulators merged per day, and the day accumulators
    merged per cutoff.
    """

    zero: Column | None = None
    step: Callable[[Column, Column], Column] | None = None
    merge: Callable[[Column, Column], Column] | None = None
    finish: Callable[[Column], Column] | None = None
    fields: Sequence[str] = field(default_factory=tuple)
    template: str = "PRE_%_FOLD"

    def finished(self, acc: Column) -> Column:
        return self.finish(acc) if self.finish is not None else acc


def default_measures() -> list[Measure]:
    """The four default measures, in template order."""
    return [measure_for_template(t) for t in DEFAULT_TEMPLATES]


# Template suffix -> measure of the default feature family.
_SUFFIX_MEASURES: dict[str, Callable[[str], Measure]] = {
    "_sessions": lambda t: DistinctElements(column="sessionids", template=t),
    "_PAGE_COUNT": lambda t: Sum(column="pagecount", template=t),
    "_VIEW_COUNT": lambda t: Sum(column="viewcount", template=t),
    "_ROW_COUNT": lambda t: RowCount(template=t),
}


def measure_for_template(template: str) -> Measure:
    """Map a spec template such as ``PRE_%_PAGE_COUNT`` to its measure.

    The suffix after the last ``%_`` picks the measure; an unknown suffix is
    an error rather than a column of zeros.
    """
    if "%" not in template:
        raise ValueError(f"template {template!r} has no '%' horizon placeholder")
    for suffix, make in _SUFFIX_MEASURES.items():
        if template.endswith(suffix):
            return make(template)
    raise ValueError(f"unknown feature template {template!r}")


def max_fold(column: str, template: str) -> Fold:
    """Largest non-null value of ``column`` written as a user fold (0.0 if none)."""
    return Fold(
        template=template,
        zero=F.lit(None).cast("double"),
        step=lambda acc, row: F.greatest(acc, row[column].cast("double")),
        merge=lambda a, b: F.greatest(a, b),
        finish=lambda acc: F.coalesce(acc, F.lit(0.0)),
        fields=(column,),
    )


def mean_fold(column: str, template: str) -> Fold:
    """Mean of the non-null values of ``column`` (0.0 if none); the running value is a sum and a count."""
    return Fold(
        template=template,
        zero=F.struct(F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("n")),
        step=lambda acc, row: F.struct(
            (acc["total"] + F.coalesce(row[column].cast("double"), F.lit(0.0))).alias("total"),
            (acc["n"] + row[column].isNotNull().cast("long")).alias("n"),
        ),
        merge=lambda a, b: F.struct((a["total"] + b["total"]).alias("total"), (a["n"] + b["n"]).alias("n")),
        finish=lambda acc: F.when(acc["n"] > 0, acc["total"] / acc["n"]).otherwise(F.lit(0.0)),
        fields=(column,),
    )


def element_set_fold(column: str, template: str, element: str = "bigint") -> Fold:
    """All distinct non-null elements of an array column, ascending; the running value is their array."""
    empty = F.array().cast(f"array<{element}>")
    return Fold(
        template=template,
        zero=empty,
        step=lambda acc, row: F.array_union(acc, F.coalesce(F.array_compact(row[column]), empty)),
        merge=F.array_union,
        finish=F.sort_array,
        fields=(column,),
    )


def streak_fold(day: str, template: str) -> Fold:
    """Longest run of consecutive days that have rows (0.0 if none), for look-back windows.

    The running value holds the first and last day, the lengths of the runs that begin and
    end there, and the longest run.
    """

    def run(first: Column, last: Column, head: Column, tail: Column, best: Column) -> Column:
        names = ("first", "last", "head", "tail", "best")
        return F.struct(*[c.cast("long").alias(n) for c, n in zip((first, last, head, tail, best), names)])

    def merge(a: Column, b: Column) -> Column:
        shared = a["last"] - b["first"] + 1  # 1 for the same day, 0 for the next one
        touch = shared >= 0
        across = a["tail"] + b["head"] - shared
        whole_a, whole_b = (x["last"] - x["first"] + 1 == x["head"] for x in (a, b))
        head = F.when(touch & whole_a, across).otherwise(a["head"])
        tail = F.when(touch & whole_b, across).otherwise(b["tail"])
        best = F.greatest(a["best"], b["best"], F.when(touch, across))
        return F.when(a["first"].isNull(), b).when(b["first"].isNull(), a).otherwise(run(a["first"], b["last"], head, tail, best))

    def step(acc: Column, row: Column) -> Column:
        return merge(acc, run(row[day], row[day], F.lit(1), F.lit(1), F.lit(1)))

    nothing = F.lit(None)
    return Fold(
        template=template,
        zero=run(nothing, nothing, nothing, nothing, nothing),
        step=step,
        merge=merge,
        finish=lambda acc: F.coalesce(acc["best"].cast("double"), F.lit(0.0)),
        fields=(day,),
    )
