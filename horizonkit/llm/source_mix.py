"""Mixing sources to target weights by weighted fair queueing.

Every source's documents are shuffled by a hash and queued.  A document's
virtual finish time is the number of tokens its source has queued up to it,
divided by the source's target; after the last document the source starts over.
A document's own tokens count by half, so that a source misses its target by no
more than half a document.  Taking documents in order of finish time until the total budget is used gives
every source its target.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.llm.tables import kept

#: Rows of a source that one window sorts; a source has as many buckets as it needs.
BUCKET_ROWS = 20_000
#: Finish times are first summed in so many equal steps, to find where the budget ends.
STEPS = 65_536


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and the other ASCII line and page breaks."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeats: int, budget: float | None = None) -> DataFrame:
    """``source, source_size, n_rows, target`` of every source.

    Sources in order of code points, null last, get the weights in turn, and
    share ``budget`` (by default the size of all sources) in proportion.  No
    target passes ``repeats`` times its source's size; what is over is shared
    again by weight until no target is above.  The sources that reach this bound
    are the first ones when sorted by size per weight, so running sums find them.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    room = F.lit(float(repeats)) * F.col("source_size")
    queued = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, rest = queued.rowsBetween(Window.unboundedPreceding, -1), queued.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(Window.partitionBy()).cast("double")
    level = (total - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    shared = per_source.withColumn("weight", turn).withColumn("room", room).withColumn("level", level)
    # the first source with room for the level at its place sets the level of all later ones
    settled = F.min(F.when(F.col("room") >= F.col("level") * F.col("weight"), F.struct(F.col("room") / F.col("weight"), "level"))).over(Window.partitionBy())
    target = F.least("room", F.coalesce(settled["level"], F.lit(float("inf"))) * F.col("weight"))
    return shared.select("source", "source_size", "n_rows", target.alias("target"))


def queued_documents(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``sized`` with its source's columns and ``queued``, the tokens of the source up to and with the row.

    A source's rows are dealt to buckets by hash.  Sums per bucket give each
    bucket's start, so that no window holds more than a bucket's rows.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    mine = targets.withColumnRenamed("source", "queue")
    rows = sized.join(mine, sized["source"].eqNullSafe(mine["queue"])).drop("queue")
    rows = rows.withColumn("place", order).withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.ceil(F.col("n_rows") / BUCKET_ROWS)))
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held")).select(F.col("source").alias("queue"), F.col("bucket").alias("part"), F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")  # equal rows share their place
    rows = rows.withColumn("within", F.sum("size").over(within))
    rows = rows.join(starts, rows["source"].eqNullSafe(starts["queue"]) & (rows["bucket"] == starts["part"]))
    return rows.withColumn("queued", F.col("start") + F.col("within")).drop("queue", "part", "start", "within", "place", "bucket", "n_rows")


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, budget: float | None = None, seed: int = 7) -> DataFrame:
    """How often each document is taken for a mix of sources by weight.

    ``docs`` needs ``doc_id, source, text``.  Returns per row ``doc_id, source,
    size`` (words), ``source_size, target, copies, taken`` (copies times size).
    A document is taken whole, at most ``repeats`` times.  Null texts have size
    0 and go with what stands before them in the queue.  Null sources are one
    source, the last.  Rows repeated with the same doc_id, source and size share
    one place in the queue and are taken equally often.  Results depend on the
    rows alone, not on their order or partitions.
    """
    sized = kept(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "sizes")
    total = float(budget if budget is not None else sized.agg(F.sum("size")).first()[0] or 0)
    queue = queued_documents(sized, source_targets(sized, weights, repeats, budget), seed)
    turns = F.sequence(F.lit(0), F.lit(repeats - 1))
    queue = kept(queue.withColumn("finish", F.transform(turns, lambda i: F.try_divide(i * F.col("source_size") + F.col("queued") - F.col("size") / 2, F.col("target")))), "queue")
    last = _last_finish(queue.select("size", F.explode("finish").alias("finish")), total)
    copies = F.size(F.filter("finish", lambda at: at <= last))
    return queue.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _last_finish(queue: DataFrame, total: float) -> float:
    """The finish time up to which documents, sorted by it, fit the total budget.

    Sums over equal steps of time find the step in which the budget runs out;
    only the rows of that step are then sorted.  Documents that finish at the
    same time are taken or left together.
    """
    queue = queue.where("size > 0")
    step = F.least(F.floor(F.col("finish") * (STEPS // 4)), F.lit(STEPS))
    up_to = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = queue.groupBy(step.alias("step")).agg(F.sum("size").alias("held")).select("step", "held", F.sum("held").over(up_to).alias("sum"))
    over = steps.where(F.col("sum") > total).orderBy("step").first()
    if over is None:
        return float("inf")
    running = F.sum("size").over(Window.orderBy("finish"))  # rows of equal finish time count together
    inside = queue.where(step == over["step"]).select("finish", running.alias("sum"))
    most = inside.where(F.col("sum") <= total - (over["sum"] - over["held"])).agg(F.max("finish")).first()[0]
    return most if most is not None else over["step"] / (STEPS // 4) * (1 - 1e-15)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken."""
    taken = mixed(docs, weights, repeats).where("copies > 0").select("doc_id", "source", "size", "copies").distinct()
    same = docs["doc_id"].eqNullSafe(taken["doc_id"]) & docs["source"].eqNullSafe(taken["source"]) & (word_count(docs["text"]) == taken["size"])
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return docs.join(taken, same).select(row, F.explode(F.sequence(F.lit(1), taken["copies"])).alias("copy")).select("row.*")
