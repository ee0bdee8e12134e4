"""Nearest vectors by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector goes to a leaf.  A
query walks the tree best bin first: a priority queue holds the branches seen so
far, and the one whose centre has the largest inner product with the query is
opened next, until enough leaves are found.  How many are enough is calibrated:
for some queries the true neighbours among all vectors are computed by brute
force, and leaf visits are widened until they hold the target share of them.

Equal vectors are collapsed before the search.  Of each group only the smallest
ids can be among a query's nearest, since ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.llm.tables import ddl, kept, with_columns

SAMPLE_ROWS = 20_000
BRANCHES, DEPTH = 6, 3
CALIBRATION_QUERIES = 200
#: Vectors and queries that are compared at a time; a leaf has as many blocks as it needs.
BLOCK, QUERIES = 4096, 20_000


class KMeansTree:
    """Centres of nested clusters; ``children[i]`` are the nodes under node i, none for a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 5) -> None:
        self.centres, self.children = [sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])], [[]]
        rng, todo = np.random.default_rng(seed), [(0, sample, DEPTH)]
        while todo:
            node, points, depth = todo.pop()
            if depth == 0 or len(points) < 4 * BRANCHES:
                continue
            centres = points[rng.choice(len(points), BRANCHES, replace=False)]
            for _ in range(12):
                near = self._nearest(points, centres)
                centres = np.stack([points[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
            near = self._nearest(points, centres)
            for k in np.unique(near):
                self.centres.append(centres[k])
                self.children.append([])
                self.children[node].append(len(self.centres) - 1)
                todo.append((len(self.centres) - 1, points[near == k], depth - 1))
        self.centres = np.stack(self.centres)
        self.leaves = [i for i, c in enumerate(self.children) if not c]

    @staticmethod
    def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        node = np.zeros(len(points), dtype=np.int64)
        open_nodes = [0] if self.children[0] else []
        while open_nodes:
            at = open_nodes.pop()
            mine = np.flatnonzero(node == at)
            if len(mine):
                below = np.array(self.children[at])
                node[mine] = below[self._nearest(points[mine], self.centres[below])]
                open_nodes += [c for c in below if self.children[c]]
        return node

    def best_leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising branch opened first."""
        near, queue = self.centres @ query, [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-float(near[child]), child))
            else:
                yield node


def _matrix(column) -> np.ndarray:
    rows = column.to_pylist()
    return np.array(rows, dtype=np.float64) if rows else np.zeros((0, 0))


def _nearest_ids(vectors: np.ndarray, ids: list[list[int]], queries: np.ndarray, count: int) -> Iterator[list[dict]]:
    """For each query the nearest ids among the vectors, ties to the smaller id; each vector has several ids."""
    for i in range(0, len(queries), 512):
        for scores in queries[i : i + 512] @ vectors.T:
            least = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
            found = sorted((-scores[v], x) for v in np.flatnonzero(scores >= least) for x in ids[v])
            yield [{"score": -s, "vec_id": x} for s, x in found[:count]]


_FOUND = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))


def _indexed(tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.value.leaf_of(_matrix(batch.column("vector"))) if batch.num_rows else []
            yield with_columns(batch, leaf=pa.array(leaves, pa.int32()))

    return run


def _visits(tree, visits: int, sizes: dict[int, int], least: int):
    """Leaves for each query: the calibrated number, and more while they hold fewer than ``least`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for query in _matrix(batch.column("vector")):
                leaves, held = [], 0
                for leaf in tree.value.best_leaves(query):
                    if len(leaves) >= visits and held >= least:
                        break
                    leaves.append(leaf)
                    held += sizes.get(leaf, 0)
                out.append(leaves)
            yield with_columns(batch, leaves=pa.array(out, pa.list_(pa.int32())))

    return run


def _true_neighbours(queries, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = batch.column("leaf").to_pylist()
                near = list(_nearest_ids(_matrix(batch.column("vector")), [[i] for i in range(batch.num_rows)], queries.value, count))
                rows = [[{"score": x["score"], "vec_id": leaves[x["vec_id"]]} for x in found] for found in near]
                yield pa.RecordBatch.from_pydict({"query": pa.array(range(len(rows)), pa.int32()), "found": pa.array(rows, _FOUND)})

    return run


def _calibrated(index: DataFrame, tree, shared, count: int, recall: float) -> int:
    """Leaf visits that hold the target share of the true neighbours of some queries."""
    rows = index.where("is_query").orderBy("key").limit(CALIBRATION_QUERIES).select("vector").collect()
    if not rows:
        return 1
    queries = np.array([r["vector"] for r in rows], dtype=np.float64)
    near = index.mapInArrow(_true_neighbours(index.sparkSession.sparkContext.broadcast(queries), count), "query int, found array<struct<score:double,vec_id:bigint>>")
    near = near.groupBy("query").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found")), asc=False), 1, count).alias("found"))
    needed = []
    for row in near.collect():
        place = {leaf: i for i, leaf in enumerate(tree.best_leaves(queries[row["query"]]), 1)}
        needed += [place[x["vec_id"]] for x in row["found"]]
    return int(np.quantile(needed, recall, method="higher"))


def _searched(count: int):
    """Reads buckets in order, each with its vectors first, then its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts, held = None, [], None
        for batch in batches:
            buckets, is_query = np.array(batch.column("bucket").to_pylist()), np.array(batch.column("asks").to_pylist(), dtype=bool)
            cuts = np.flatnonzero((np.diff(buckets) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(buckets)]):
                if a == b:
                    continue
                some = batch.slice(a, b - a)
                if buckets[a] != bucket:
                    bucket, parts, held = buckets[a], [], None
                if not is_query[a]:
                    parts.append(some)
                    continue
                if not parts:
                    continue
                if held is None:
                    table = pa.Table.from_batches(parts)
                    held = _matrix(table.column("vector")), table.column("ids").to_pylist()
                found = list(_nearest_ids(*held, _matrix(some.column("vector")), count))
                yield pa.RecordBatch.from_pydict({"key": some.column("key"), "found": pa.array(found, _FOUND)})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column | str, count: int = 20, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest other rows, nearest first.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``.  The score is the inner product in double precision; ties go
    to the smaller vec_id.  Rows with a null vec_id, and vectors that are null,
    empty, all zero or hold a null or non-finite component, take no part.
    Vectors of different lengths have no inner product, so each length is
    searched by itself, one after another.  Repeated rows count once.  With
    fewer rows than ``count`` a query gets all others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "embedding").where(F.col("vec_id").isNotNull() & finite & some)
    rows = rows.select("vec_id", "vector", F.concat_ws("-", F.xxhash64("vector"), F.hash("vector")).alias("key"))
    lengths = sorted(r["n"] for r in rows.select(F.size("vector").alias("n")).distinct().collect())
    found = [_nearest_of_one_length(rows.where(F.size("vector") == n), is_query, count, recall) for n in lengths or [0]]
    return reduce(DataFrame.unionByName, found)


def _nearest_of_one_length(rows: DataFrame, is_query: Column | str, count: int, recall: float) -> DataFrame:
    """The search among ``rows`` (vec_id, vector, key), whose vectors all have as many components."""
    session, more = rows.sparkSession, count + 1  # a query may find itself
    rows = kept(rows.dropDuplicates(["key", "vec_id"]), "vectors")
    smallest = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    groups = rows.withColumn("place", smallest).where(F.col("place") <= more).groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where(is_query).select("vec_id", "key")
    groups = groups.join(asked.select("key").distinct().withColumn("is_query", F.lit(True)), "key", "left").fillna(False, ["is_query"])
    groups = kept(groups, "distinct-vectors")

    sample = groups.orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).select("vector").collect()
    tree = KMeansTree(np.array([r["vector"] for r in sample] or np.zeros((0, 1)), dtype=np.float64))
    shared = session.sparkContext.broadcast(tree)
    index = kept(groups.mapInArrow(_indexed(shared), f"{ddl(groups)}, leaf int"), "leaves")
    visits = _calibrated(index, tree, shared, count, recall)
    sizes = {r["leaf"]: r for r in index.groupBy("leaf").agg(F.count("*").alias("n"), F.sum(F.size("ids")).alias("ids")).collect()}

    queries = index.where("is_query").select("key", "vector")
    queries = kept(queries.mapInArrow(_visits(shared, visits, {k: r["ids"] for k, r in sizes.items()}, more), f"{ddl(queries)}, leaves array<int>"), "visits")
    queries = queries.select("key", "vector", F.explode("leaves").alias("leaf"))
    asking = dict(queries.groupBy("leaf").count().collect())
    # blocks of a leaf's vectors, and shares of its queries: every block meets every share
    parts = session.createDataFrame([(k, -(-r["n"] // BLOCK), -(-asking.get(k, 1) // QUERIES)) for k, r in sizes.items()], "leaf int, blocks int, shares int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    own, none = F.xxhash64("key"), F.lit(None).cast("array<bigint>")
    held = index.join(parts, "leaf").select("key", "vector", "ids", F.lit(False).alias("asks"), "leaf", F.pmod(own, "blocks").cast("int").alias("block"), every("shares").alias("share"))
    asks = queries.join(parts, "leaf").select("key", "vector", none.alias("ids"), F.lit(True).alias("asks"), "leaf", every("blocks").alias("block"), F.pmod(own, "shares").cast("int").alias("share"))
    both = held.unionByName(asks.select(held.columns)).withColumn("bucket", F.xxhash64("leaf", "block", "share")).drop("leaf", "block", "share")
    found = both.repartition("bucket").sortWithinPartitions("bucket", "asks").mapInArrow(_searched(more), "key string, found array<struct<score:double,vec_id:bigint>>")

    nearer = F.transform(F.flatten(F.collect_list("found")), lambda x: F.struct((-x["score"]).alias("far"), x["vec_id"].alias("vec_id")))
    best = found.groupBy("key").agg(F.slice(F.sort_array(nearer), 1, more).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    out = asked.withColumnRenamed("vec_id", "query_id").join(best, "key").select("query_id", F.posexplode(others).alias("place", "near"))
    return out.select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.far")).alias("score"))
