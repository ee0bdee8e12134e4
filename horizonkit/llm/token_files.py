"""Token ids of documents in word-aligned binary blocks.

Ids are packed by Simple-8b coding: of every 64-bit word, the upper 4 bits are a
selector that says how many ids, of how many bits each, share the lower 60.  An
id that does not fit its place is escaped: the place holds only ones, and the id
follows in the block's list of escapes.  Each word's selector is chosen for the
least space per id.

A token folder is a Parquet table with one row per block of whole documents, in
ascending doc_id order by ``shard`` and ``block``:

=============  ===============================================================
shard, block   place of the block; shards follow each other
start          ids in the shard before the block
doc_ids        the documents of the block
offsets        for each document the ids in the block up to its end
words          packed ids: little-endian 64-bit words
escapes        escaped ids in order: little-endian 32-bit integers
=============  ===============================================================

So any block can be decoded alone, and all its words at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids per word and bits per id, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
BLOCK_IDS = 1 << 16
#: Memory for the ids of pieces of text that a worker remembers, at about this much a piece and its characters and ids.
REMEMBERED_BYTES, PIECE_BYTES = 250_000_000, 170


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``words, escapes`` of an array of ids below 2**32."""
    n = len(ids)
    if not n:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint32)
    padded = np.concatenate((ids.astype(np.uint32), np.zeros(60, dtype=np.uint32)))
    largest, best = int(padded.max()), np.full(n, 2**31 - 1, dtype=np.int32)
    for selector, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        over = padded >= min((1 << bits) - 1, 2**32 - 1) if largest >= (1 << bits) - 1 else np.zeros(len(padded), dtype=bool)
        if bits < 20 and np.count_nonzero(over) > 0.9 * n:
            continue  # hardly an id fits
        escaped = np.zeros(len(padded) + 1, dtype=np.int32)
        np.cumsum(over, out=escaped[1:])
        # bits per id, scaled, with the selector in the last 4 bits
        cost = escaped[count : count + n] - escaped[:n]
        cost *= (32 << 14) // count * 16
        cost += (64 << 14) // count * 16 + selector
        np.minimum(best, cost, out=best)
        if largest < (1 << bits) - 1:
            break  # all ids fit, so wider places only take more space
    choice = best & 15
    padded = padded.astype(np.uint64)
    steps, starts, at = COUNTS[choice].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    selectors = choice[starts]
    words, escapes_at = np.zeros(len(starts), dtype=np.uint64), []
    for selector in np.unique(selectors):
        count, bits = int(COUNTS[selector]), int(BITS[selector])
        mine = np.flatnonzero(selectors == selector)
        places = starts[mine][:, None] + np.arange(count)
        held, ones = padded[places], np.uint64((1 << bits) - 1)
        over = held >= ones
        escapes_at.append(places[over])
        packed = np.where(over, ones, held) << (np.arange(count, dtype=np.uint64) * np.uint64(bits))
        words[mine] = np.bitwise_or.reduce(packed, axis=1) | (np.uint64(selector) << np.uint64(60))
    escapes_at = np.sort(np.concatenate(escapes_at))
    return words, padded[escapes_at].astype(np.uint32)


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of packed words, as uint32."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    ids, escaped = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint32), []
    for selector in np.unique(selectors):
        count, bits = int(COUNTS[selector]), int(BITS[selector])
        mine, ones = selectors == selector, np.uint64((1 << bits) - 1)
        held = (words[mine][:, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(bits))) & ones
        places = (ends[mine] - count)[:, None] + np.arange(count)
        ids[places] = held.astype(np.uint32)
        escaped.append(places[held == ones])
    if escaped:
        ids[np.sort(np.concatenate(escaped))] = escapes
    return ids[:n]


class _Pieces(dict):
    """Ids, as bytes, of pieces of text that follow a space.

    A byte-level tokenizer never joins a space to what stands before it, so a
    text cut before single spaces gives the same ids piece by piece.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.held_bytes = 0
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids whose first byte is a space
        self.begins[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def learn(self, new: set[str]) -> None:
        """Encodes new pieces, many in one text, which is cut again at ids that begin with a space."""
        spaced = [piece for piece in new if " " in piece]
        found = self.encode([f" {piece}" for piece in spaced])
        self.update(zip(spaced, found))
        self.held_bytes += PIECE_BYTES * len(new) + 4 * sum(map(len, spaced)) + sum(map(len, found))
        plain = list(new.difference(spaced))
        for i in range(0, len(plain), 1000):
            some = plain[i : i + 1000]
            joined = " " + " ".join(some)
            ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, dtype="<u4")
            self.held_bytes += 4 * (len(joined) - len(some)) * (not joined.isascii()) + 4 * len(ids)
            cuts = [*(np.flatnonzero(self.begins[ids]) * 4).tolist(), len(ids) * 4]
            held = ids.tobytes()
            self.update(zip(some, [held[a:b] for a, b in zip(cuts[:-1], cuts[1:])], strict=True))


@cache
def _pieces(path: str) -> _Pieces:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Pieces(path)


def _cut(text: str) -> list[str]:
    """Pieces that, joined by single spaces, give the text; cut only where both sides are not white space."""
    pieces = text.split(" ")
    if all(pieces) and not any(p[0].isspace() or p[-1].isspace() for p in pieces):
        return pieces
    out = [pieces[0]]
    for piece in pieces[1:]:
        if not piece or piece[0].isspace() or not out[-1] or out[-1][-1].isspace():
            out[-1] = f"{out[-1]} {piece}"
        else:
            out.append(piece)
    return out


def encoded_texts(texts: list[str], path: str) -> list[bytes]:
    """Little-endian 32-bit ids of each text."""
    known = _pieces(path)
    if known.held_bytes > REMEMBERED_BYTES:
        known.clear()
        known.held_bytes = 0
    cut = [_cut(text) for text in texts]
    first = known.encode([pieces.pop(0) for pieces in cut])
    found = [list(map(known.get, pieces)) for pieces in cut]
    partly = [i for i, ids in enumerate(found) if None in ids]
    known.learn({piece for i in partly for piece, ids in zip(cut[i], found[i]) if ids is None})
    for i in partly:
        found[i] = [ids or known[piece] for piece, ids in zip(cut[i], found[i])]
    return [start + b"".join(ids) for start, ids in zip(first, found)]


_FORMAT = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("words", pa.binary()), ("escapes", pa.binary()),
])


def _blocks(path: str, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def packed() -> pa.RecordBatch:
            words, escapes = pack(np.frombuffer(b"".join(held), dtype="<u4"))
            row = [shard, block, start, doc_ids, np.cumsum([len(x) // 4 for x in held]).tolist(), words.astype("<u8").tobytes(), escapes.astype("<u4").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _FORMAT)], schema=_FORMAT)

        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded_texts(texts, path)):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield packed()
                        block, start = block + 1, start + size
                        doc_ids, held, size = [], [], 0
        if held:
            yield packed()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes every text and writes the token folder ``path``, which must not exist.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the file of a
    byte-level tokenizer, which every executor can open.  Each document ends with
    ``end_id``.  Null texts are empty.  Documents are in ascending doc_id order,
    null first; repeated doc_ids are kept, in order of a hash of their texts.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    docs = docs.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
    schema = "shard int, block int, start bigint, doc_ids array<bigint>, offsets array<bigint>, words binary, escapes binary"
    docs.mapInArrow(_blocks(tokenizer, end_id), schema).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            offsets = row["offsets"]
            ids = unpack(np.frombuffer(row["words"], dtype="<u8"), np.frombuffer(row["escapes"], dtype="<u4"), offsets[-1]).astype("<u4")
            starts = [0, *offsets[:-1]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": pa.array([row["start"] + s for s in starts], pa.int64()),
                "n_tokens": pa.array([b - a for a, b in zip(starts, offsets)], pa.int64()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, offsets)], pa.binary()),
            })


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a token folder.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit integers.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.element_at("offsets", -1)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead"))
    blocks = blocks.join(shards, "shard").withColumn("start", F.col("start") + F.col("ahead"))
    return blocks.select("start", "doc_ids", "offsets", "words", "escapes").mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
