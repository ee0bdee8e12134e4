"""Language identification in two steps: the family, then the language in it.

Texts become frequencies of letter trigrams.  Linear support vector machines
first tell the language families apart.  Within the family, one machine for
every two languages votes for one of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.llm.tables import slices, with_columns

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt ug uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Rows that the machines are fitted on, shared equally by the languages and chosen by hash.
SAMPLE_ROWS = 3_000
FEATURES = 4096
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.full(256, 32, dtype=np.uint32)  # all but letters become spaces
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigrams(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed trigrams of bytes; all 0 if there is none."""
    raw = _FOLD[np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    counts = np.zeros(FEATURES)
    for i in range(0, len(raw) - 2, 1 << 20):
        part = raw[i : i + (1 << 20) + 2]
        keys = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        counts += np.bincount((keys * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, that separate rows with y = 1 from those with y = -1."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = np.zeros(x.shape[1], dtype=np.float32)
    ahead, momentum = w.copy(), 1.0
    for _ in range(150):  # accelerated descent on the squared hinge loss; rows have length 1, or 2 with the bias
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (-2 * x.T @ (share * y * short) + penalty * ahead)
        after = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / after * (new - w), new, after
    return w


class LanguageModel:
    """The fitted machines of all families and of all pairs of languages within one."""

    def __init__(self, x: np.ndarray, languages: list[str]) -> None:
        named = np.array(languages, dtype=object)
        self.families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.families.setdefault(_FAMILY_OF.get(language.lower()[:2], language), []).append(language)
        family = np.array([_FAMILY_OF.get(x.lower()[:2], x) for x in languages], dtype=object)
        self.names = sorted(self.families)
        self.first = [support_vector_machine(x, np.where(family == f, 1, -1).astype(np.float32)) for f in self.names[1:]]
        if len(self.names) == 2:
            self.first.insert(0, -self.first[0])
        elif self.first:
            self.first.insert(0, support_vector_machine(x, np.where(family == self.names[0], 1, -1).astype(np.float32)))
        self.pairs = {}
        for members in self.families.values():
            for a, b in combinations(members, 2):
                some = (named == a) | (named == b)
                self.pairs[a, b] = support_vector_machine(x[some], np.where(named[some] == a, 1, -1).astype(np.float32))
        machines = [*self.first, *self.pairs.values()]
        self.weights = np.stack(machines, axis=1) if machines else np.zeros((FEATURES + 1, 0), dtype=np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence from 0 to 1."""
        # fractions and raised digits match the pattern, but are no letters
        if not self.names or not text or not any(m[0].isalpha() for m in _LETTER.finditer(text)):
            return UNDETERMINED, 0.0
        margins = trigrams(text) @ self.weights[:-1] + self.weights[-1]
        best = int(np.argmax(margins[: len(self.first)])) if self.first else 0
        sure = 1 / (1 + np.exp(-4 * float(margins[best]))) if self.first else 1.0
        members = self.families[self.names[best]]
        votes, total = dict.fromkeys(members, 0), dict.fromkeys(members, 0.0)
        for (a, b), margin in zip(self.pairs, margins[len(self.first) :]):
            if a in votes:
                votes[a if margin >= 0 else b] += 1
                total[a] += float(margin)
                total[b] -= float(margin)
        language = max(members, key=lambda m: (votes[m], total[m]))
        if len(members) > 1:
            sure *= 1 / (1 + np.exp(-4 * total[language] / (len(members) - 1)))
        return language, float(sure)


def _trigram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [trigrams(t).astype(np.float16).tobytes() for t in batch.column("text").to_pylist()]
        yield with_columns(batch, drop=("text",), trigrams=pa.array(rows, pa.binary()))


def trained(docs: DataFrame, may_learn: Column) -> LanguageModel:
    """The model learned from ``text`` and ``lang`` of the rows where ``may_learn``, a condition on ``doc_id``, holds.

    Rows with a null language or text are not learned from.
    """
    known = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    each = max(1, SAMPLE_ROWS // max(1, sizes.count()))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # the rows ranked in one task: some times as many as are taken, however large the language
    most = -(2.0**63) + 2.0**64 * (4 * each + 40) / F.col("n")
    # the model has a machine for every two languages of a family, so there are few
    likely = known.join(F.broadcast(sizes), "lang").where(F.xxhash64("doc_id") <= most)
    chosen = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= each).select("doc_id", "lang").distinct()
    sample = docs.select("doc_id", "lang", "text").where("text is not null").join(F.broadcast(chosen), ["doc_id", "lang"])
    rows = sample.select("doc_id", "lang", "text").mapInArrow(_trigram_rows, "doc_id bigint, lang string, trigrams binary").orderBy("doc_id", "trigrams").collect()
    x = np.stack([np.frombuffer(r["trigrams"], dtype=np.float16) for r in rows]).astype(np.float32) if rows else np.zeros((0, FEATURES), dtype=np.float32)
    return LanguageModel(x, [r["lang"] for r in rows])


def _predicted(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.value.predict(t) for t in batch.column("text").to_pylist()]
            yield with_columns(batch, drop=("text",), lang_pred=pa.array([x for x, _ in found], pa.string()), score=pa.array([s for _, s in found], pa.float64()))

    return run


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts if nothing could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_predicted(shared), "doc_id bigint, lang_pred string, score double")
