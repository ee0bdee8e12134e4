"""Multi-horizon features: per anchor row, measures over the key's facts up to
``anchor day + horizon``.

For an anchor ``e`` and a horizon ``r`` the qualifying facts are those with
the same non-null key, a non-null fact day and ``fact_day - anchor_day <= r``.
There is deliberately no lower bound: all earlier history counts, plus up to
``r`` days after the anchor.  Horizons are cumulative, not disjoint.

Because the bound is one-sided, every feature is a running total of the key's
facts, read at the cutoff day ``anchor_day + r``.  The ``cumulative``
strategy (default) builds exactly that:

1. compact the facts to one row per (key, day) for sums, counts and maxima,
   and to one row per (key, first day seen) for distinct elements; both
   aggregations shuffle on keys that include the day or the element, so a hot
   key is spread over many tasks and combined map-side first;
2. add one probe row per distinct (key, anchor day, horizon), dated at the
   cutoff, sorted after the facts of the same day so the bound is inclusive;
3. take running sums over a window partitioned by key; after step 1 a key
   holds at most one fact row per day and kind, so a window partition is
   bounded by the calendar, not by the key's share of the data;
4. keep the probes, spread the horizons into columns, and join back to the
   anchor rows on (key, anchor day), zero-filling anchors without facts.

Facts that can never qualify are dropped twice.  Before step 1, so before any id
is exploded or shuffled, a filter of fixed size, one bit per hash of a key, drops the
facts of most keys without anchors.  It is broadcast whatever the number of keys, and
never drops a key that has anchors.  The rest, and days past a key's last cutoff, go
just before step 3, through a join that shares the window's exchange.  A join on the key
itself right after step 1 would let Spark cluster the step-1 aggregations by the key
alone and undo the spreading.

The ``nested`` strategy merges each key's compact daily records (again at most
one per day) into one record per span between two cutoffs, collects those into an
array, and folds the spans up to each cutoff, every horizon going on from the next
shorter one.  It is required for caller-defined folds, which have no running-window
form.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from horizonkit.functions.measures import (
    DEFAULT_HORIZONS,
    DistinctElements,
    Fold,
    Max,
    Measure,
    RowCount,
    Sum,
    default_measures,
)

# Bits of the filter of anchor keys; its table has one row for 64 of them, at most 262,144.
FILTER_BITS = 1 << 24

# Fan-in of the middle level of the fold tree (see fold_days).
FOLD_FAN_IN = 256

_DAY = "_day"
_KIND = "_kind"
_CUT = "_cutoff_of"
_H = "_h"


def _validate(horizons: Sequence[int], measures: Sequence[Measure]) -> None:
    if not horizons:
        raise ValueError("at least one horizon is required")
    if any(int(r) != r for r in horizons):
        raise ValueError("horizons must be whole days")
    if not measures:
        raise ValueError("at least one measure is required")
    names = [m.template for m in measures]
    if len(set(names)) != len(names):
        raise ValueError(f"measure templates repeat: {names}")
    for m in measures:
        if not isinstance(m, Measure) or "%" not in m.template:
            raise ValueError(f"not a measure with a '%' template: {m!r}")
        if isinstance(m, Fold) and (m.zero is None or m.step is None or m.merge is None):
            raise ValueError(f"fold {m.template!r} needs zero, step and merge")


def clean_facts(facts: DataFrame, key: str, fact_time: str) -> DataFrame:
    """Facts that can ever qualify: non-null key and non-null fact day."""
    return facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull())


def facts_of_likely_keys(facts: DataFrame, anchors: DataFrame, key: str = "cid", bits: int = FILTER_BITS) -> DataFrame:
    """``facts`` without most rows whose key no anchor has; rows of anchor keys all stay.

    Each key sets one of ``bits`` bits, chosen by its hash.  With n keys, a share of
    about n / ``bits`` of the other keys stays too.
    """
    kinds = [t.schema[key].dataType for t in (facts, anchors)]
    if all(isinstance(k, IntegralType) for k in kinds):
        bit = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bits))
    elif kinds[0] == kinds[1]:
        bit = F.pmod(F.xxhash64(key), F.lit(bits))
    else:
        return facts  # equal keys of different types may have different hashes
    place = bit.bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = anchors.where(F.col(key).isNotNull()).select(F.shiftright(bit, 6).alias("_word"), one.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    likely = facts.withColumn("_word", F.shiftright(bit, 6)).join(F.broadcast(words), "_word")
    return likely.where(F.bit_get("_bits", place) == 1).select(*facts.columns)


def facts_of_keys(facts: DataFrame, keys: DataFrame, key: str = "cid", fact_time: str = "sessiondate") -> DataFrame:
    """Facts whose key is in ``keys``, dealt out by key and day.

    The join leaves facts clustered by key, which would also satisfy the
    aggregations of the features and put all elements of a hot key into one task.
    """
    return facts.join(keys, key, "left_semi").repartition(key, fact_time)


def by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Compact ``rows`` dealt out by ``keys`` over all shuffle partitions, for a window or an aggregation.

    Short rows of numbers take a few bytes each in a shuffle and many times that in a sort.
    Spark merges partitions by their size in the shuffle, unless their number is given.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def anchor_cutoffs(anchors: DataFrame, key: str, anchor_time: str) -> DataFrame:
    """Distinct (key, anchor day) pairs with both non-null."""
    return (
        anchors.select(key, anchor_time)
        .where(F.col(key).isNotNull() & F.col(anchor_time).isNotNull())
        .distinct()
    )


def anchor_limits(anchors: DataFrame, key: str, anchor_time: str, max_h: int) -> DataFrame:
    """Per anchor key: the last cutoff day any of its anchors needs."""
    return (
        anchors.where(F.col(key).isNotNull() & F.col(anchor_time).isNotNull())
        .groupBy(key)
        .agg((F.max(F.col(anchor_time).cast("long")) + F.lit(max_h)).alias("_limit"))
    )


def _compact(facts: DataFrame, key: str, fact_time: str, measures: Sequence[Measure]) -> list[DataFrame]:
    """Compact facts to (key, day, slot...) rows; one table per aggregation."""
    day = F.col(fact_time).cast("long").alias(_DAY)
    tables: list[DataFrame] = []
    additive = [m for m in measures if isinstance(m, (Sum, RowCount, Max))]
    if additive:
        tables.append(
            facts.groupBy(F.col(key), day).agg(*[m.daily().alias(m.slot) for m in additive])
        )
    for m in measures:
        if isinstance(m, DistinctElements):
            tables.append(first_seen_counts(facts, key, fact_time, m.column).withColumnRenamed("_new", m.slot))
    return tables


def first_seen_counts(facts: DataFrame, key: str, fact_time: str, column: str) -> DataFrame:
    """Per (key, day): how many distinct non-null elements of ``column`` the key saw first that day.

    Elements are deduplicated within a row before exploding, then shuffled on
    (key, element) and put in order of day, where the first row of each counts; the
    counts shuffle on (key, day).  A sort can spill, while an aggregation would hold
    nearly all elements of an input file in one task.
    """
    ids = facts.select(
        F.col(key),
        F.col(fact_time).cast("long").alias(_DAY),
        F.explode(F.array_distinct(F.col(column))).alias("_e"),
    ).where(F.col("_e").isNotNull())
    before = F.lag(_DAY).over(Window.partitionBy(key, "_e").orderBy(_DAY))
    first = ids.select(key, _DAY, before.alias("_before")).where(F.col("_before").isNull())
    return first.groupBy(key, _DAY).agg(F.count(F.lit(1)).alias("_new"))


def _probes(cutoffs: DataFrame, key: str, anchor_time: str, horizons: Sequence[int]) -> DataFrame:
    hs = F.array(*[F.lit(int(r)) for r in horizons])
    return (
        cutoffs.select(key, F.col(anchor_time).alias(_CUT), F.posexplode(hs).alias(_H, "_r"))
        .select(
            key,
            (F.col(_CUT).cast("long") + F.col("_r")).alias(_DAY),
            F.lit(1).alias(_KIND),
            _CUT,
            _H,
        )
    )


def _finish(m: Measure, v: Column, integer_sums: bool) -> Column:
    if isinstance(m, Sum) and integer_sums:
        return F.coalesce(v.cast("long"), F.lit(0).cast("long"))
    if isinstance(m, Fold):
        return v  # a caller's fold has the type that its finish gives
    return F.coalesce(v.cast("double"), F.lit(0.0))


def _cumulative(
    facts: DataFrame,
    cutoffs: DataFrame,
    key: str,
    anchor_time: str,
    fact_time: str,
    horizons: Sequence[int],
    measures: Sequence[Measure],
    integer_sums: bool,
    limits: DataFrame | None = None,
) -> DataFrame:
    """(key, anchor day, features...) for every distinct non-null anchor pair."""
    compact = None
    for t in _compact(facts, key, fact_time, measures):
        t = t.withColumn(_KIND, F.lit(0))
        compact = t if compact is None else compact.unionByName(t, allowMissingColumns=True)
    probes = _probes(cutoffs, key, anchor_time, horizons)
    rows = by_key(probes.unionByName(compact, allowMissingColumns=True), key)
    if limits is not None:
        # The window needs the rows clustered by key anyway, so dropping keys
        # without anchors and days past every cutoff here shares its exchange.
        rows = rows.join(limits, key, "inner").where(F.col(_DAY) <= F.col("_limit")).drop("_limit")
    w = Window.partitionBy(key).orderBy(_DAY, _KIND).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [
        (F.max(m.slot) if isinstance(m, Max) else F.sum(m.slot)).over(w).alias(m.slot) for m in measures
    ]
    read = rows.select(key, _KIND, _CUT, _H, *running).where(F.col(_KIND) == 1)
    cols = []
    for i, r in enumerate(horizons):
        for m in measures:
            v = F.max(F.when(F.col(_H) == i, F.col(m.slot)))
            cols.append(_finish(m, v, integer_sums).alias(m.name(r)))
    return read.groupBy(key, F.col(_CUT).alias(anchor_time)).agg(*cols)


def fold_days(facts: DataFrame, key: str, fact_time: str, m: Fold) -> DataFrame:
    """Per (key, day): the fold accumulator of that day's rows.

    A tree of three folds keeps every collected list bounded whatever the
    skew: rows are folded per (key, day, input partition), so no list holds
    more than one partition's rows; those accumulators are merged per (key,
    day, partition mod FOLD_FAN_IN) and then per (key, day), so no merge sees
    more than max(partitions / FOLD_FAN_IN, FOLD_FAN_IN) accumulators.
    """
    row = F.struct(*[F.col(c) for c in m.fields])
    parts = (
        facts.select(key, F.col(fact_time).cast("long").alias(_DAY), row.alias("_row"),
                     F.spark_partition_id().alias("_part"))
        .groupBy(key, _DAY, "_part")
        .agg(F.collect_list("_row").alias("_rows"))
        .select(key, _DAY, F.pmod("_part", F.lit(FOLD_FAN_IN)).alias("_fan"),
                F.aggregate("_rows", m.zero, m.step).alias("_acc"))
    )
    fanned = (
        parts.groupBy(key, _DAY, "_fan")
        .agg(F.collect_list("_acc").alias("_accs"))
        .select(key, _DAY, F.aggregate("_accs", m.zero, m.merge).alias("_acc"))
    )
    return (
        fanned.groupBy(key, _DAY)
        .agg(F.collect_list("_acc").alias("_accs"))
        .select(key, _DAY, F.aggregate("_accs", m.zero, m.merge).alias(m.slot))
    )


def _ends_within(after: Column | None, until: Column) -> Callable[[Column], Column]:
    """Whether a span ends after one day, if there is one, and no later than another."""
    return lambda x: (x["_end"] <= until) if after is None else (x["_end"] > after) & (x["_end"] <= until)


def _nested(
    facts: DataFrame,
    cutoffs: DataFrame,
    key: str,
    anchor_time: str,
    fact_time: str,
    horizons: Sequence[int],
    measures: Sequence[Measure],
    integer_sums: bool,
) -> DataFrame:
    """Same result as ``_cumulative``, by folding each key's daily records, merged between cutoffs."""
    plain = [m for m in measures if not isinstance(m, Fold)]
    folds = [m for m in measures if isinstance(m, Fold)]
    tables = _compact(facts, key, fact_time, plain) + [fold_days(facts, key, fact_time, m) for m in folds]
    daily = tables[0]
    for t in tables[1:]:
        daily = daily.join(t, [key, _DAY], "full")
    slots = [m.slot for m in measures]

    def zero(m: Measure) -> Column:
        if isinstance(m, Fold):
            return m.zero
        if isinstance(m, Max):
            return F.lit(None).cast("double")
        return F.lit(0).cast("long")

    def merge(m: Measure, acc: Column, x: Column) -> Column:
        if isinstance(m, Fold):
            return m.merge(acc, x)
        if isinstance(m, Max):
            return F.greatest(acc, x)
        return acc + F.coalesce(x, F.lit(0).cast("long"))

    start = F.struct(*[zero(m).alias(m.slot) for m in measures])

    def add(acc: Column, x: Column) -> Column:
        return F.struct(*[merge(m, acc[m.slot], x[m.slot]).alias(m.slot) for m in measures])

    # The days between two cutoffs of a key count for the same anchors and horizons,
    # so they are merged once; days past the last cutoff count for none.
    reads = F.array(*[F.col(anchor_time).cast("long") + F.lit(int(r)) for r in horizons])
    ends = cutoffs.select(key, F.explode(reads).alias(_DAY)).distinct().withColumn("_end", F.col(_DAY))
    dated = daily.select(key, _DAY, F.struct(*slots).alias("_x")).unionByName(ends, allowMissingColumns=True)
    next_end = F.min("_end").over(Window.partitionBy(key).orderBy(F.desc(_DAY)))
    spans = (
        dated.withColumn("_end", next_end)
        .where(F.col("_x").isNotNull() & F.col("_end").isNotNull())
        .groupBy(key, "_end")
        .agg(F.collect_list("_x").alias("_xs"))
        .select(key, "_end", F.aggregate("_xs", start, add).alias("_x"))
    )
    history = spans.groupBy(key).agg(F.collect_list(F.struct("_end", "_x")).alias("_hist"))

    # Each horizon goes on from the next shorter one, so an anchor merges a span once.
    folded = cutoffs.join(history, key, "left")
    spans_type = ArrayType(spans.schema["_x"].dataType)
    order = sorted(range(len(horizons)), key=lambda i: horizons[i])
    value, after = start, None
    for i in order:
        end = F.col(anchor_time).cast("long") + F.lit(int(horizons[i]))
        more = F.filter("_hist", _ends_within(after, end))
        more = F.coalesce(F.transform(more, lambda x: x["_x"]), F.array().cast(spans_type))
        folded = folded.withColumn(f"_h{i}", F.aggregate(more, value, add))
        value, after = F.col(f"_h{i}"), end
    cols = [F.col(key), F.col(anchor_time)]
    for i, r in enumerate(horizons):
        for m in measures:
            v = F.col(f"_h{i}")[m.slot]
            v = m.finished(v) if isinstance(m, Fold) else v
            cols.append(_finish(m, v, integer_sums).alias(m.name(r)))
    return folded.select(*cols)


def horizon_features(
    anchors: DataFrame,
    facts: DataFrame,
    *,
    key: str = "cid",
    anchor_time: str = "eventdate",
    fact_time: str = "sessiondate",
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    measures: Sequence[Measure] | None = None,
    keep: Sequence[str] | None = None,
    matched_only: bool = False,
    distinct_anchors: bool = False,
    strategy: str = "auto",
    integer_sums: bool = False,
    prune: bool = True,
) -> DataFrame:
    """Features per anchor row over ``horizons`` days for each of ``measures``.

    ``anchors`` needs ``key`` and ``anchor_time`` (integral day numbers; see
    :func:`horizonkit.functions.days.day_number` for dates and timestamps);
    ``facts`` needs ``key``, ``fact_time`` and the columns the measures read.

    Output: the ``keep`` anchor columns (default key and anchor day), then for
    each horizon in order one column per measure, named by its template.  One
    row per anchor row, repeats included; an anchor whose key or day is null,
    or that has no qualifying fact, gets zeros.  With ``distinct_anchors`` the
    output has one row per distinct non-null (key, anchor day) instead.  With
    ``matched_only`` only anchors whose key occurs in ``facts`` are kept.
    ``integer_sums`` returns sums as BIGINT instead of DOUBLE.

    ``strategy`` is ``cumulative``, ``nested`` or ``auto`` (nested only when
    a measure is a :class:`Fold`).  Both give the same table.  ``prune``
    drops facts of keys without anchors before they are aggregated, and in the
    cumulative strategy days past a key's last cutoff just before the window; it
    never changes the result.  Building the plan starts no Spark job.
    """
    measures = list(measures) if measures is not None else default_measures()
    _validate(horizons, measures)
    if strategy == "auto":
        strategy = "nested" if any(isinstance(m, Fold) for m in measures) else "cumulative"
    if strategy not in ("cumulative", "nested"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "cumulative" and any(isinstance(m, Fold) for m in measures):
        raise ValueError("caller-defined folds need strategy='nested'")
    keep = list(keep) if keep is not None else [key, anchor_time]

    usable = clean_facts(facts, key, fact_time)
    if prune:
        usable = facts_of_likely_keys(usable, anchors, key)
    limits = anchor_limits(anchors, key, anchor_time, max(horizons)) if prune and strategy == "cumulative" else None
    cutoffs = anchor_cutoffs(anchors, key, anchor_time)
    if strategy == "cumulative":
        table = _cumulative(usable, cutoffs, key, anchor_time, fact_time, horizons, measures, integer_sums,
                            limits=limits)
    else:
        table = _nested(usable, cutoffs, key, anchor_time, fact_time, horizons, measures, integer_sums)
    feature_names = [m.name(r) for r in horizons for m in measures]
    if matched_only:  # the keys alone decide, so the features are joined only with what is kept
        fact_keys = facts.select(key).where(F.col(key).isNotNull()).distinct()
        anchors = anchors.join(fact_keys, key, "left_semi")
        table = table.join(fact_keys, key, "left_semi") if distinct_anchors else table
    if distinct_anchors:
        return table.select(*keep, *feature_names)
    joined = anchors.select(*dict.fromkeys([*keep, key, anchor_time])).join(table, [key, anchor_time], "left")
    zero_long = F.lit(0).cast("long")
    out = []
    for r in horizons:
        for m in measures:
            z = zero_long if (isinstance(m, Sum) and integer_sums) else F.lit(0.0)
            z = m.finished(m.zero) if isinstance(m, Fold) else z
            out.append(F.coalesce(F.col(m.name(r)), z).alias(m.name(r)))
    return joined.select(*keep, *out)


def feature_columns(horizons: Sequence[int] = DEFAULT_HORIZONS, measures: Sequence[Measure] | None = None) -> list[str]:
    """Output feature names in horizon-major, measure-minor order."""
    measures = list(measures) if measures is not None else default_measures()
    return [m.name(r) for r in horizons for m in measures]
