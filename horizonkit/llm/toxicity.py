"""Toxicity scores from weak supervision.

1.  *Voters.*  Terms (whole words and beginnings of words) that mark toxic
    documents are mined from a bounded sample of labelled rows.  Many small
    lexicons of such terms, general lexicons of insults, and patterns of how
    terms occur each vote on a document, and so does its given label.
2.  *Label model.*  A generative model explains the votes by one hidden label
    per document.  It estimates how often each voter fires on either label, and
    how far voters repeat each other beyond that; voters that do count less.
3.  *Classifier.*  A linear model on the presence of terms learns the label
    model's posterior labels and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horizonkit.llm.hashed_words import encoded, words
from horizonkit.llm.tables import ddl, kept, slices, with_columns

#: Labelled rows that the voters and the classifier are fitted on, chosen by hash.
SAMPLE_ROWS = 8_000
#: Terms that the model holds.
TERMS = 1_200
PREFIX_BYTES = (4, 5, 6, 7, 8)
LEXICONS_PER_KIND = 6

#: Common insults by language.
INSULTS = {
    "en": "idiot moron stupid loser scum trash pathetic worthless disgusting clown dumb bastard bitch asshole retard",
    "de": "idiot dummkopf arschloch trottel abschaum miststück wichser hurensohn schlampe vollidiot",
    "fr": "idiot connard salope crétin imbécile abruti ordure enculé débile minable",
    "es": "idiota imbécil estúpido pendejo cabrón gilipollas basura puta inútil asqueroso",
}


def _features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, int]]:
    """For each text the distinct hashes of its words and word beginnings, and its number of words."""
    for group in words(texts, PREFIX_BYTES):
        kinds = [group.hashes, *group.prefixes.values()]
        for a, b in zip(group.bounds[:-1], group.bounds[1:]):
            yield np.unique(np.concatenate([k[a:b] for k in kinds])), int(b - a)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2000):
        toxic = np.array(batch.column("toxic").to_pylist(), dtype=bool)
        features = [f for f, _ in _features(encoded(batch.column("text").to_pylist()))]
        term, at = np.unique(np.concatenate(features), return_inverse=True)
        label = np.repeat(toxic, [len(f) for f in features])
        yield pa.RecordBatch.from_pydict({"term": pa.array(term.view(np.int64)), "toxic": np.bincount(at[label], minlength=len(term)), "clean": np.bincount(at[~label], minlength=len(term))})


def _mined(sample: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Terms that mark toxic rows more surely than chance would have any term do."""
    counts = sample.mapInArrow(_counted, "term bigint, toxic bigint, clean bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = kept(counts, "terms")
    least = max(10.0, float(np.log(max(1, counts.count()))) + 1)  # so that of all terms hardly one gets there by chance
    rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / rate) + F.col("clean") * F.log(F.greatest(1 - share, F.lit(1e-9)) / (1 - rate))
    many = counts.where("toxic >= 3").withColumn("surprise", surprise).where(share > 0.8).where(F.col("surprise") > least)
    rows = many.orderBy(F.desc("surprise"), "term").limit(TERMS).collect()
    return np.array([r["term"] for r in rows], dtype=np.int64).view(np.uint64)


def _held_terms(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held, sizes = [], []
            for features, n in _features(encoded(batch.column("text").to_pylist())):
                held.append(np.flatnonzero(np.isin(terms, features)).tolist())
                sizes.append(n)
            yield with_columns(batch, drop=("text",), held=pa.array(held, pa.list_(pa.int32())), n_words=pa.array(sizes, pa.int32()))

    return run


class LabelModel:
    """One hidden label behind the votes: rates of firing by label, and weights for correlated voters."""

    def __init__(self, votes: np.ndarray) -> None:
        n, m = votes.shape
        posterior = np.clip(votes.mean(axis=1) / max(1e-9, votes.mean(axis=1).max(initial=0)), 0.01, 0.99) if n else np.empty(0)
        self.weights = np.ones(m)
        for step in range(60):
            self.prior = (posterior.sum() + 1) / (n + 10)
            self.fires = np.stack([((posterior @ votes) + 1) / (posterior.sum() + 2), (((1 - posterior) @ votes) + 0.1) / ((1 - posterior).sum() + 10)])
            if step == 30 and n:
                self.weights = 1 / np.maximum(1, self._repeats(votes, posterior))
            posterior = self.posterior(votes)

    def _repeats(self, votes: np.ndarray, posterior: np.ndarray) -> np.ndarray:
        """For each voter the sum of its correlations with all voters, given the label."""
        rest = votes - np.outer(posterior, self.fires[0]) - np.outer(1 - posterior, self.fires[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        return np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1).sum(axis=1)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        on, off = np.log(self.fires[0] / self.fires[1]), np.log((1 - self.fires[0]) / (1 - self.fires[1]))
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (self.weights * on) + (1 - votes) @ (self.weights * off)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _votes(presence: np.ndarray, n_words: np.ndarray, insults: list[np.ndarray]) -> np.ndarray:
    """Votes of all lexicons and patterns: rows by voters."""
    mined = presence.shape[1] - sum(map(len, insults))
    lexicons = [presence[:, i:mined:LEXICONS_PER_KIND * 4].any(axis=1) for i in range(min(mined, LEXICONS_PER_KIND * 4))]
    general = [presence[:, at].any(axis=1) for at in insults]
    held = presence.sum(axis=1)
    patterns = [held >= 2, held >= 5, held > 0.005 * n_words, held > 0.05 * n_words]
    return np.stack([*lexicons, *general, *patterns], axis=1).astype(np.float64)


def _fitted(presence: np.ndarray, labels: np.ndarray, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton steps.

    Rows without any term differ in their labels only, so one row stands for them.
    """
    some = presence.any(axis=1)
    x = np.vstack([presence[some], np.zeros((1, presence.shape[1]))])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.append(labels[some], labels[~some].mean() if (~some).any() else 0.5)
    count = np.append(np.ones(some.sum()), max(1, (~some).sum()))
    ridge = np.full(x.shape[1], penalty)
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (count * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + np.diag(ridge)
        w -= np.clip(np.linalg.solve(curve, x.T @ (count * (p - y)) + ridge * w), -2, 2)
    return w[:-1], float(w[-1])


class ToxicityModel:
    """Terms with weights; a text's score follows from the terms it holds."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, bias: float) -> None:
        order = np.argsort(terms)
        self.terms, self.weights, self.bias = terms[order], weights[order], bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        odds = []
        for group in words(encoded(texts), PREFIX_BYTES):
            sums = np.full(group.last - group.first, self.bias)
            text = np.repeat(np.arange(len(group.bounds) - 1), np.diff(group.bounds))
            held = []
            for kind in (group.hashes, *group.prefixes.values()):
                at = np.minimum(np.searchsorted(self.terms, kind), len(self.terms) - 1)
                hit = self.terms[at] == kind if len(self.terms) else np.zeros(len(kind), dtype=bool)
                held.append(text[hit] * len(self.terms) + at[hit])
            held = np.unique(np.concatenate(held))
            if len(held):
                np.add.at(sums, held // len(self.terms), self.weights[held % len(self.terms)])
            odds.append(sums)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -30, 30))) if odds else np.empty(0)


def trained(docs: DataFrame, labels: DataFrame, may_learn: Column) -> ToxicityModel:
    """The model learned from ``labels`` (doc_id, toxic) of the rows of ``docs`` where ``may_learn`` holds.

    ``may_learn`` is a condition on ``doc_id``.  Rows with a null doc_id, label or
    text are not learned from.  Without toxic or without clean labels only the
    general lexicons count.
    """
    chosen = labels.where(may_learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    totals = dict(chosen.groupBy("toxic").count().collect())
    insults = [np.unique(np.concatenate([g.hashes for g in words([text.encode()])])) for text in INSULTS.values()]
    mined = _mined(sample, totals.get(True, 0), totals.get(False, 0)) if len(totals) == 2 else np.empty(0, dtype=np.uint64)
    general = np.concatenate(insults)
    terms = np.concatenate((mined, general))
    rows = sample.mapInArrow(_held_terms(terms), "toxic boolean, held array<int>, n_words int").toPandas()
    presence = np.zeros((len(rows), len(terms)), dtype=np.float32)
    for i, held in enumerate(rows["held"]):
        presence[i, np.asarray(held, dtype=int)] = 1
    ends = len(mined) + np.cumsum([len(x) for x in insults])
    places = [np.arange(end - len(x), end) for x, end in zip(insults, ends)]
    unique, first = np.unique(terms, return_index=True)
    if not presence.any():
        return ToxicityModel(unique, np.full(len(unique), 3.0), -2.0)
    votes = np.column_stack((_votes(presence, rows["n_words"].to_numpy(), places), rows["toxic"].astype(float)))
    weights, bias = _fitted(presence[:, first], LabelModel(votes).posterior(votes))
    return ToxicityModel(unique, weights, bias)


def _scored(model, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield with_columns(batch, **{name: pa.array(model.value.scores(batch.column("text").to_pylist()), pa.float64())})

    return run


def scored(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs``, which need a column ``text``, with their score (0 to 1) as column ``name`` at the end.

    Null texts count as empty, and texts without words get the same low score.
    Rows are scored one by one, over their whole texts; a column of that name is
    replaced.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_scored(shared, name), f"{ddl(docs)}, `{name}` double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` that score below ``limit``; all columns stay as they are."""
    name = "toxicity"
    while name in map(str.lower, docs.columns):
        name += "_"
    return scored(docs, model, name).where(F.col(name) < limit).drop(name)
