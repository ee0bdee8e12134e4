"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each near-duplicate class stays, passages of
benchmark items are cut out, the sources are mixed to their weights, and the
mix is encoded to token files.  Each stage is written as Parquet, and the next
one starts from those files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonkit.llm import decontamination, near_duplicates, queries, source_mix, token_files, toxicity
from horizonkit.llm.tables import kept, read_table
from horizonkit.storage import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from a bounded sample of the labels, does not reject."""
    model = toxicity.trained(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.without_toxic(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of exact and near copies."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items share."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return source_mix.mixed_documents(docs)


def token_table(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of packed token ids of all documents, in ascending doc_id order."""
    path = new_work_dir(spark, "corpus-tokens")
    token_files.write_tokens(docs, path, queries.tokenizer_file(), queries.END_ID)
    return spark.read.parquet(path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("token files", token_table),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), "stage")
    return docs
