"""Near-duplicate documents: a chosen-path join on sets of word n-grams.

Every text becomes its set of n-grams of consecutive words (a text with fewer
words is one shorter n-gram).  Rows with equal sets are collapsed first, so
exact copies never meet each other.  The join then works in three steps:

1.  *Chosen paths.*  A set is embedded as 128 minimum hashes; two sets agree on
    each with probability equal to their Jaccard similarity.  In every run a
    bucket is split by a few sampled positions: sets that share the value there
    go on together.  Buckets of one set are dropped, small buckets are compared
    by brute force, and large ones are split again by newly sampled positions.
    What is still large at the last level is compared in pairs of blocks.
    Runs are repeated until a pair at the threshold is found with the target
    probability, even if it has to survive all levels.
2.  *Candidate groups.*  Pairs whose embeddings agree nearly enough connect
    sets into groups.  Only spanning edges leave a bucket, never all pairs.
3.  *Exact check.*  The full n-gram sets of each group are compared, again in
    pairs of blocks if the group is large, which gives exact links, their
    number per document and the final classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonkit.llm.components import components
from horizonkit.llm.hashed_words import encoded, mix, words
from horizonkit.llm.tables import ddl, kept, slices, with_columns

SKETCH = 128
#: Sets in a bucket that is compared by brute force.
BUCKET = 256
LEVELS = 4
#: N-grams held at a time when full sets are compared.
BLOCK_NGRAMS = 400_000
#: Standard deviations by which a sketch may fall short of the threshold.
SLACK = 3.5

_RNG = np.random.default_rng(20_011)
_FACTORS = _RNG.integers(0, 2**32, SKETCH, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, SKETCH, dtype=np.uint32)


def ngram_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    places = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for group in words(texts):
        n = len(group.hashes)
        padded = np.concatenate((group.hashes, np.zeros(width, dtype=np.uint64)))
        grams = np.zeros(n, dtype=np.uint64)
        for j in range(width):
            grams += padded[j : j + n] * places[j]
        grams = mix(grams)
        for a, b in zip(group.bounds[:-1], group.bounds[1:]):
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            elif b > a:
                yield mix((group.hashes[a:b] * places[: b - a]).sum(keepdims=True))
            else:
                yield grams[:0]


def sketch(grams: np.ndarray) -> np.ndarray:
    """Minimum hashes of a set: one uint32 per position."""
    low = np.full(SKETCH, 2**32 - 1, dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(low, (short[i : i + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    return low


def _set_key(grams: np.ndarray) -> bytes:
    return np.array([mix(grams + np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)], dtype=np.uint64).tobytes()


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, sizes, sketches = [], [], []
            for grams in ngram_sets(encoded(batch.column("text").to_pylist()), width):
                keys.append(_set_key(grams))
                sizes.append(len(grams))
                sketches.append(sketch(grams).tobytes())
            new = {"set_key": pa.array(keys, pa.binary()), "n_ngrams": pa.array(sizes, pa.int32()), "sketch": pa.array(sketches, pa.binary())}
            yield with_columns(batch, drop=("text",), **new)

    return run


def _split(similarity: float, run_seeds: np.ndarray | None):
    """Paths one level down: from the root of each run, or from the given paths.

    A position is sampled with probability 1 / (similarity * SKETCH), decided by
    a hash of the path, so that all sets in a bucket sample the same positions.
    """
    chance = np.uint64(int(2**64 / (similarity * SKETCH)))
    positions = mix(np.arange(1, SKETCH + 1, dtype=np.uint64))

    def children(values: np.ndarray, paths: np.ndarray) -> np.ndarray:
        draws = mix(paths[:, None] ^ positions)
        path, position = np.nonzero(draws < chance)
        return mix(draws[path, position] + values[position])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for i, row in enumerate(batch["sketch"]):
                values = np.frombuffer(row, dtype=np.uint32).astype(np.uint64)
                above = run_seeds if run_seeds is not None else np.asarray(batch["paths"].iloc[i], dtype=np.int64).view(np.uint64)
                paths.append(children(values, above).view(np.int64))
            yield pd.DataFrame({"set_key": batch["set_key"], "paths": paths})

    return run


def whole_keys(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of a partition sorted by ``key``, cut so that no key spans two of them."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pd.concat([*rest, batch.iloc[:cut]], ignore_index=True)
            rest = []
        elif rest and rest[-1][key].iloc[-1] != keys[-1]:
            yield pd.concat(rest, ignore_index=True)
            rest = []
        rest.append(batch.iloc[cut:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _lowest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n rows the smallest row that the given pairs connect it to."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _similar_in_buckets(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_keys(batches, "bucket"):
            bucket, n = batch["bucket"].to_numpy(), len(batch)
            brief = np.frombuffer(b"".join(batch["brief"]), dtype=np.uint8).reshape(n, SKETCH)
            left, right = [], []
            for apart in range(1, n):
                rows = np.flatnonzero(bucket[:-apart] == bucket[apart:])
                if not len(rows):
                    break
                for i in range(0, len(rows), 8192):
                    some = rows[i : i + 8192]
                    some = some[(brief[some] == brief[some + apart]).sum(axis=1) >= least]
                    left.append(some)
                    right.append(some + apart)
            if not left:
                continue
            label = _lowest_linked(n, np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(label != np.arange(n))
            keys = batch["set_key"].to_numpy()
            yield pd.DataFrame({"a": keys[label[linked]], "b": keys[linked]})

    return run


def _candidate_edges(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    survives = 0.0
    for _ in range(LEVELS):  # chance that a pair at the threshold shares a path of one more level
        survives = 1 - math.exp(-1) if not survives else 1 - math.exp(-survives)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - survives))
    seeds = mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    least = math.floor(SKETCH * similarity - SLACK * math.sqrt(SKETCH * similarity * (1 - similarity)))

    schema, found = "set_key binary, paths array<bigint>", []
    above = sets.where("n_ngrams > 0").select("set_key", "sketch")
    step = _split(similarity, seeds)
    for level in range(1, LEVELS + 1):
        paths = kept(above.mapInPandas(step, schema).select("set_key", F.explode("paths").alias("bucket")), "paths")
        busy = kept(paths.join(paths.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "buckets")
        found.append(busy.where(F.col("n") <= BUCKET).select("set_key", "bucket"))
        large = busy.where(F.col("n") > BUCKET)
        if level == LEVELS:
            # every pair of blocks of a bucket that will not split, its rows dealt to the blocks by hash
            blocks = F.ceil(F.col("n") / BUCKET).cast("int")
            mine = F.pmod(F.xxhash64("set_key"), blocks)
            others = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
            found.append(large.select("set_key", "bucket", mine.alias("mine"), others).select(
                "set_key", F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket")))
        elif large.isEmpty():
            break
        else:
            above = large.groupBy("set_key").agg(F.collect_list("bucket").alias("paths")).join(sets.select("set_key", "sketch"), "set_key")
            step = _split(similarity, None)
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    rows = rows.join(sets.select("set_key", "brief"), "set_key").repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInPandas(_similar_in_buckets(least), "a binary, b binary")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    n, sizes = len(sets), [len(s) for s in sets]
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, many = np.repeat(np.arange(n), sizes), count > 1
    shared = many[column]
    owner, column = owner[shared], (np.cumsum(many) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((n, n), dtype=np.float64)
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, int(many.sum()) + width, width))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        held = np.zeros((n, min(width, int(many.sum()) - i * width)), dtype=np.float32)
        held[owner[a:b], column[a:b] - i * width] = 1
        counts += held @ held.T
    return counts


def _exact_links(similarity: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_keys(batches, "bucket"):
            out = []
            for _, rows in batch.groupby("bucket", sort=False):
                rows = rows.drop_duplicates("set_key")
                sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["ngrams"]]
                n, sizes = len(sets), np.array([len(s) for s in sets])
                mine, within = rows["mine"].to_numpy(), rows["within"].iloc[0]
                if n < 2 or not (within or (mine != mine[0]).any()):
                    continue
                shared = _shared_counts(sets)
                similar = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
                np.fill_diagonal(similar, False)
                if not within:  # two blocks: each block on its own is another bucket
                    similar &= mine[:, None] != mine
                left, right = np.nonzero(similar)
                label = _lowest_linked(n, left, right)
                keys, linked = rows["set_key"].to_numpy(), np.unique(left)
                links = similar @ rows["n_rows"].to_numpy()
                out.append(pd.DataFrame({"set_key": keys[linked], "root": keys[label[linked]], "links": links[linked]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def _with_ngrams(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [g.tobytes() for g in ngram_sets(encoded(batch["text"]), width)]
            yield batch.drop(columns="text").assign(ngrams=grams)

    return run


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.99) -> DataFrame:
    """Classes and link counts of documents whose word n-gram sets are similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row:

    - ``doc_id``, ``text_key`` (a hash of the text, to find the row again);
    - ``class_id``: the smallest doc_id of the class, the documents connected by
      links of at least ``similarity``;
    - ``n_links``: how many other rows the row is linked to, copies included;
    - ``is_first``: whether the row is the one that stands for its class (rows
      repeated with the same doc_id and text all are).

    Null texts count as empty.  Texts without words have equal, empty sets and
    form one class.  A null doc_id is kept and sorts last.  An empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    rows = kept(docs.mapInArrow(_sketched(width), "doc_id bigint, text_key bigint, set_key binary, n_ngrams int, sketch binary"), "sketches")
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    sets = rows.groupBy("set_key").agg(F.min(first).alias("first"), F.count("*").alias("n_rows"), F.first("n_ngrams").alias("n_ngrams"), F.first("sketch").alias("sketch"))
    sets = kept(sets.mapInArrow(_briefed, f"{ddl(sets)}, brief binary"), "sets")

    groups = components(_candidate_edges(sets, similarity, recall))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    members = kept(sets.select("set_key", "first", "n_rows", "n_ngrams").join(groups.withColumnRenamed("node", "set_key"), "set_key"), "members")
    sizes = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BUCKET), F.ceil(F.sum("n_ngrams") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    members = members.join(sizes, "root").select("set_key", "n_rows", "root", "blocks", F.col("first.doc_id").alias("member_id"), F.col("first.text_key").alias("member_key"))
    # members grow with the corpus, so the join is planned for two large sides at every size
    found = docs.join(members.hint("merge"), docs["doc_id"].eqNullSafe(members["member_id"]) & (docs["text_key"] == members["member_key"]))
    found = found.select("set_key", "n_rows", "root", "blocks", "text")
    found = found.mapInPandas(_with_ngrams(width), "set_key binary, n_rows bigint, root binary, blocks int, ngrams binary")
    mine = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    found = found.select("set_key", "n_rows", "root", "ngrams", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    found = found.withColumn("within", F.col("mine") == F.col("other"))
    found = found.withColumn("bucket", F.xxhash64("root", F.least("mine", "other"), F.greatest("mine", "other"))).drop("root", "other")
    exact = found.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_exact_links(similarity), "set_key binary, root binary, links bigint")
    exact = kept(exact, "links")

    classes = components(exact.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("set_key").agg(F.sum("links").alias("links"))
    linked = links.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    linked = linked.join(sets.select("set_key", "first"), "set_key")
    linked = linked.join(linked.groupBy("root").agg(F.min("first").alias("class_first")), "root").select("set_key", "links", "class_first")
    sets = sets.select("set_key", "first", "n_rows").join(linked, "set_key", "left")
    sets = sets.select("set_key", F.coalesce("class_first", "first").alias("head"), (F.coalesce("links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"))
    out = rows.select("doc_id", "text_key", "set_key").join(sets, "set_key")
    is_first = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key"))
    return out.select("doc_id", "text_key", F.col("head.doc_id").alias("class_id"), "n_links", is_first.alias("is_first"))


def _briefed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds one byte per position of the sketch, enough to compare sets in a bucket."""
    for batch in batches:
        sketches = (np.frombuffer(s, dtype=np.uint32).astype(np.uint64) for s in batch.column("sketch").to_pylist())
        yield with_columns(batch, brief=pa.array([mix(s).astype(np.uint8).tobytes() for s in sketches], pa.binary()))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.99) -> DataFrame:
    """``docs`` with one document of each class kept; columns and texts are unchanged."""
    first = near_duplicates(docs, similarity, width, recall).where("is_first")
    first = first.select(F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_key")).distinct()
    text_key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    matched = docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]) & (text_key == first["first_key"]), "left_semi")
    return matched.dropDuplicates(["doc_id", "text"])
