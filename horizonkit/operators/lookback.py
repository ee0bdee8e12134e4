"""Look-back features: measures over the days up to an anchor, with a lower bound.

Where :mod:`horizonkit.operators.features` reads running totals at one cutoff, a
look-back window has a first and a last day, and may count only facts that had
arrived by a given time.  Only keys with few anchors are paired with their facts, so
a key with many of both stays affordable.  For the others, ranges of days are cut into
blocks of 1, 2, 4, ... days (:func:`day_blocks`), and both sides meet in equi-joins or
windows on a block:

- :func:`lookback_features` pairs the few anchors of most keys with the facts that they
  can know; an id then counts from its latest such day on, for every horizon that reaches
  back to it.  For keys with many anchors it turns each fact, and each sighting of an id,
  into the range of anchor days that count it.  An id counts once per window, so its range
  leaves out the days on which a sighting that arrived earlier is in the window too.
  An anchor day lies in one block of each size; the values of a block are summed up
  to the anchor's own time.
- :func:`lookback_folds` merges each key's daily fold values into blocks, and merges
  the few blocks of each window in order of day, for measures that depend on order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.functions.measures import DEFAULT_HORIZONS, DistinctElements, Fold, Max, Measure, RowCount, default_measures
from horizonkit.operators.features import clean_facts, facts_of_likely_keys, fold_days

#: Keys with at most this many anchors of different days or times are paired with their facts.
FEW_DAYS = 16


def day_blocks(first: Column, last: Column, longest: int) -> Column:
    """The days ``first`` to ``last`` as an array of blocks (``level``, ``block``), in order of day.

    Block b of level k holds the days b * 2^k to (b + 1) * 2^k - 1.  The range has at
    most ``longest`` days and falls into at most two blocks of each size; it is empty
    if ``last`` is before ``first``.
    """
    left, right = [], []
    for level in range(longest.bit_length() + 1):
        low = F.shiftright(first.cast("long") + (2**level - 1), level)
        high = F.shiftright(last.cast("long") + 1, level) - 1
        for side, block, odd in ((left, low, 1), (right, high, 0)):
            taken = (low <= high) & (block.bitwiseAND(F.lit(1)) == odd)
            side.append(F.when(taken, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*left, *reversed(right)))


def _totals(horizons: Sequence[int], measures: Sequence[Measure], counts: Callable[[int, int], Column]) -> list[Column]:
    """Per horizon and measure the sum of the rows that count; ``counts`` gets a horizon's place and days."""
    return [F.coalesce(F.sum(F.when(counts(i, r), F.col(m.slot))).cast("double"), F.lit(0.0)).alias(m.name(r)) for i, r in enumerate(horizons) for m in measures]


def _by_pairs(facts: DataFrame, probes: DataFrame, key: str, horizons: Sequence[int], measures: Sequence[Measure]) -> DataFrame:
    """Features per (key, anchor day, time), from pairs of ``probes`` with the facts that they can know.

    Each fact is paired at most FEW_DAYS times.  An id has one row per pair, whatever the
    number of horizons.
    """
    anchor = [key, "_day", "_at"]
    known = facts.withColumnsRenamed({"_day": "_seen", "_at": "_arrived"})
    back = F.col("_day") - F.col("_seen")
    pairs = known.join(probes, key).where(back.between(0, max(horizons)) & (F.col("_arrived") <= F.col("_at"))).withColumn("_back", back)
    additive = [m for m in measures if not isinstance(m, DistinctElements)]
    tables = []
    if additive:
        tables.append(pairs.groupBy(*anchor, "_back").agg(*[m.daily().alias(m.slot) for m in additive]))
    for m in measures:
        if isinstance(m, DistinctElements):
            ids = pairs.select(*anchor, "_back", F.explode(F.array_distinct(m.column)).alias("_id")).where("_id is not null")
            # dealt out by id: clustered by key, all ids of a hot key would meet in one task
            latest = F.lag("_back").over(Window.partitionBy(*anchor, "_id").orderBy("_back"))
            ids = ids.repartition(*anchor, "_id").select(*anchor, "_back", latest.alias("_later")).where("_later is null")
            tables.append(ids.groupBy(*anchor, "_back").agg(F.count("*").alias(m.slot)))
    found = tables[0]
    for more in tables[1:]:
        found = found.unionByName(more, allowMissingColumns=True)
    return found.groupBy(*anchor).agg(*_totals(horizons, measures, lambda i, r: F.col("_back") <= int(r)))


def _counted_ranges(facts: DataFrame, key: str, horizons: Sequence[int], measures: Sequence[Measure]) -> DataFrame:
    """Per key, horizon and arrival: values, and the anchor days ``_first`` to ``_last`` that count them."""
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("_h"), F.lit(int(r)).alias("_r")) for i, r in enumerate(horizons)]))
    additive = [m for m in measures if not isinstance(m, DistinctElements)]
    tables = []
    if additive:
        daily = facts.groupBy(key, "_day", "_at").agg(*[m.daily().alias(m.slot) for m in additive])
        daily = daily.select("*", each.alias("_x")).select(key, "_x._h", "_at", F.col("_day").alias("_first"), (F.col("_day") + F.col("_x._r")).alias("_last"), *[m.slot for m in additive])
        tables.append(daily)
    for m in measures:
        if not isinstance(m, DistinctElements):
            continue
        ids = facts.select(key, "_day", "_at", F.explode(F.array_distinct(m.column)).alias("_id")).where("_id is not null")
        seen = ids.groupBy(key, "_id", "_day").agg(F.min("_at").alias("_at"))
        # at most one sighting a day, so the array is bounded by the calendar
        seen = seen.groupBy(key, "_id").agg(F.collect_list(F.struct("_day", "_at")).alias("_seen"))

        def between(s: Column) -> Column:
            before = F.filter("_seen", lambda o: (o["_day"] < s["_day"]) & (o["_at"] <= s["_at"]))
            after = F.filter("_seen", lambda o: (o["_day"] > s["_day"]) & (o["_at"] < s["_at"]))
            return F.struct(s["_day"].alias("_day"), s["_at"].alias("_at"), F.array_max(F.transform(before, lambda o: o["_day"])).alias("_before"), F.array_min(F.transform(after, lambda o: o["_day"])).alias("_after"))

        rows = seen.select(key, F.explode(F.transform("_seen", between)).alias("_s")).select(key, "_s.*").select("*", each.alias("_x"))
        first = F.greatest("_day", F.col("_before") + F.col("_x._r") + 1)
        last = F.least(F.col("_day") + F.col("_x._r"), F.col("_after") - 1)
        rows = rows.select(key, "_x._h", "_at", first.alias("_first"), last.alias("_last")).where("_first <= _last")
        tables.append(rows.groupBy(key, "_h", "_at", "_first", "_last").agg(F.count("*").alias(m.slot)))
    found = tables[0]
    for more in tables[1:]:
        found = found.unionByName(more, allowMissingColumns=True)
    return found


def _summed_before(values: DataFrame, probes: DataFrame, keys: Sequence[str], by: str, slots: Sequence[str], inclusive: bool) -> DataFrame:
    """``probes`` with the sums of the values whose ``by`` is smaller, or equal if ``inclusive``."""
    rows = values.withColumn("_kind", F.lit(0 if inclusive else 2)).unionByName(probes.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy(by, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [c for c in probes.columns if c not in slots]
    return rows.select("_kind", *names, *[F.sum(s).over(so_far).alias(s) for s in slots]).where("_kind = 1").drop("_kind")


def _by_blocks(facts: DataFrame, probes: DataFrame, key: str, horizons: Sequence[int], measures: Sequence[Measure]) -> DataFrame:
    """Features per (key, anchor day, time), from blocks of anchor days; no anchor is paired with a fact."""
    slots, reach = [m.slot for m in measures], max(horizons)
    ranges = _counted_ranges(facts, key, horizons, measures)
    blocks = ranges.select(key, "_h", "_at", *slots, F.explode(day_blocks(F.col("_first"), F.col("_last"), reach + 1)).alias("_b"))
    blocks = blocks.select(key, "_h", "_b.*", "_at", F.to_date("_at").alias("_date"), *slots)

    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("_day", k).alias("block")) for k in range((reach + 1).bit_length() + 1)]))
    asked = probes.select("*", F.to_date("_at").alias("_date"), F.explode(F.array(*[F.lit(i) for i in range(len(horizons))])).alias("_h"))
    asked = asked.select("*", levels.alias("_b")).select(key, "_day", "_at", "_date", "_h", "_b.*")
    # earlier dates of arrival from daily sums, which bounds a hot key by the calendar; the anchor's own date in full
    where = [key, "_h", "level", "block"]
    daily = blocks.groupBy(*where, "_date").agg(*[F.sum(s).alias(s) for s in slots])
    earlier = _summed_before(daily, asked, where, "_date", slots, inclusive=False)
    same = blocks.join(probes.select(key, F.to_date("_at").alias("_date")).distinct(), [key, "_date"], "left_semi")
    same = _summed_before(same, asked, [*where, "_date"], "_at", slots, inclusive=True)
    return earlier.unionByName(same).groupBy(key, "_day", "_at").agg(*_totals(horizons, measures, lambda i, r: F.col("_h") == i))


def lookback_features(
    anchors: DataFrame,
    facts: DataFrame,
    *,
    key: str = "cid",
    anchor_time: str = "eventdate",
    known_at: str = "recorded_at",
    fact_time: str = "sessiondate",
    arrived_at: str = "ingested_at",
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    measures: Sequence[Measure] | None = None,
    keep: Sequence[str] = ("event_id", "cid", "eventdate"),
) -> DataFrame:
    """Features over the ``r`` days up to each anchor, from facts that had arrived by then.

    A fact counts for horizon ``r`` if it has the anchor's key, a day from ``anchor
    day - r`` to the anchor day, both included, and an arrival no later than the
    anchor's ``known_at``.  ``measures`` may be distinct elements, sums and row counts.

    Output: the ``keep`` columns, then one column per horizon and measure; one row per
    anchor row.  Anchors without such facts, or whose key, day or time is null, get 0.0;
    facts without key, day or arrival never count.
    """
    measures = list(measures) if measures is not None else default_measures()
    if any(isinstance(m, (Fold, Max)) for m in measures):
        raise ValueError("folds and maxima over a look-back window need lookback_folds")
    named = anchors.select(key, F.col(anchor_time).cast("long").alias("_day"), F.col(known_at).alias("_at"))
    probes = named.dropna().distinct()
    busy = probes.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > FEW_DAYS).select(key)

    usable = facts_of_likely_keys(clean_facts(facts, key, fact_time).where(F.col(arrived_at).isNotNull()), anchors, key)
    read = {m.column for m in measures if not isinstance(m, RowCount)}
    usable = usable.select(key, F.col(fact_time).cast("long").alias("_day"), F.col(arrived_at).alias("_at"), *sorted(read - {key}))
    table = _by_pairs(usable, probes.join(busy, key, "left_anti"), key, horizons, measures)
    # dealt out by day again: clustered by key, all ids of a hot key would meet in one task
    theirs = usable.join(busy, key, "left_semi").repartition(key, "_day")
    table = table.unionByName(_by_blocks(theirs, probes.join(busy, key, "left_semi"), key, horizons, measures))
    rows = anchors.withColumn("_day", F.col(anchor_time).cast("long")).withColumn("_at", F.col(known_at)).join(table, [key, "_day", "_at"], "left")
    return rows.select(*keep, *[F.coalesce(m.name(r), F.lit(0.0)).alias(m.name(r)) for r in horizons for m in measures])


def lookback_folds(
    anchors: DataFrame,
    facts: DataFrame,
    measure: Fold,
    *,
    key: str = "cid",
    anchor_time: str = "eventdate",
    fact_time: str = "sessiondate",
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    keep: Sequence[str] = ("event_id", "cid", "eventdate"),
) -> DataFrame:
    """A caller's fold over the facts of the ``r`` days up to each anchor, in order of day.

    The measure may depend on the order of days, though not on that of rows within one
    day: ``merge(a, b)`` always gets the earlier days as ``a``.  It need not be
    reversible, as a maximum is not.  Its running value must be orderable.  Output as
    in :func:`lookback_features`; a window without facts gives ``finish(zero)``.
    """
    reach = max(horizons)
    daily = fold_days(clean_facts(facts, key, fact_time), key, fact_time, measure)
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("_day", k).alias("block")) for k in range((reach + 1).bit_length() + 1)]))
    windows = anchors.select(key, F.col(anchor_time).cast("long").alias("_anchor")).dropna().distinct()
    windows = windows.select("*", F.explode(F.array(*[F.lit(int(r)) for r in horizons])).alias("_r"))
    parts = windows.select("*", F.posexplode(day_blocks(F.col("_anchor") - F.col("_r"), F.col("_anchor"), reach + 1)).alias("_n", "_b")).select(key, "_anchor", "_r", "_n", "_b.*")

    def in_order(by: str) -> Column:
        values = F.transform(F.sort_array(F.collect_list(F.struct(by, measure.slot))), lambda x: x[measure.slot])
        return F.aggregate(values, measure.zero, measure.merge).alias(measure.slot)

    blocks = daily.select("*", levels.alias("_b")).select(key, "_b.*", "_day", measure.slot)
    # blocks shrink so well in a shuffle that Spark would take them for small tables and send them all to the driver
    blocks = blocks.join(parts.select(key, "level", "block").distinct().hint("merge"), [key, "level", "block"], "left_semi")
    blocks = blocks.groupBy(key, "level", "block").agg(in_order("_day"))
    values = parts.join(blocks.hint("merge"), [key, "level", "block"]).groupBy(key, "_anchor", "_r").agg(in_order("_n"))
    columns = [F.first(F.when(F.col("_r") == r, measure.finished(F.col(measure.slot))), ignorenulls=True).alias(measure.name(r)) for r in horizons]
    table = values.groupBy(key, "_anchor").agg(*columns)
    rows = anchors.withColumn("_anchor", F.col(anchor_time).cast("long")).join(table.hint("merge"), [key, "_anchor"], "left")
    return rows.select(*keep, *[F.coalesce(measure.name(r), measure.finished(measure.zero)).alias(measure.name(r)) for r in horizons])
