"""The operators of this subpackage, applied to the corpus tables of one folder.

Each function takes the session and the folder and returns one row per input
row (or per found neighbour), with compact columns that describe the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonkit.llm import collocations, decontamination, language_id, main_text, near_duplicates, nearest_vectors, repeated_passages, source_mix, token_files, toxicity, url_rules
from horizonkit.llm.tables import read_table
from horizonkit.storage import new_work_dir

#: Rules for the hosts of the page crawl: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


#: Id that ends every document in token files.
END_ID = 2


def _remainder(n: int):
    """Remainder that deals documents to learning and held-out parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_vectors.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(5) == 0
    model = toxicity.trained(docs, read_table(spark, folder, "labels"), ~held_out)
    found = toxicity.scored(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents to token files and returns place, length and checksum of each as read back."""
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return token_files.checksums(token_files.read_tokens(spark, path))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(4) == 2
    found = language_id.predicted(docs, language_id.trained(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which."""
    found = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    found = source_mix.mixed(read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged_urls(read_table(spark, folder, "pages"), rules)


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document repeat earlier passages of 100 bytes, and a digest of the rest."""
    found = repeated_passages.without_repeated_passages(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best-scored phrases of two and three words in each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
