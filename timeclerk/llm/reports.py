"""The corpus operators applied to the whole tables of a data set folder.

Each report takes (spark, folder).  The folder holds the Parquet tables
`documents`, `labels`, `benchmark` and `pages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeclerk.llm import katz, line_runs, mixing, packing, phrase_index, repetition, sharding, similarity_join, toxicity
from timeclerk.llm.storage import table

SHARDS = [f"shard-{number:05d}" for number in range(256)]


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The output shard of every document: doc_id, shard_no, shard."""
    documents = table(spark, folder, "documents")
    return sharding.place(documents, sharding.document_key(documents), SHARDS).select("doc_id", "shard_no", "shard")


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier: the columns of documents, n_lines, n_deleted_lines."""
    return line_runs.delete_repeated_runs(table(spark, folder, "documents"))


def mixture_shares(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of sources to target weights takes of every document: doc_id, size, source_size, target, taken."""
    return mixing.mix_shares(table(spark, folder, "documents"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures of every document, and whether to keep it."""
    return repetition.repetition_verdicts(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document contains passages of, and how many of its words they cover."""
    return phrase_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar word n-grams: doc_id, class_id, n_links."""
    return similarity_join.similar_documents(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents = table(spark, folder, "documents")
    return toxicity.toxicity_scores(documents, toxicity.learn(documents, table(spark, folder, "labels")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a backoff language model of the corpus."""
    return katz.text_scores(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document in token sequences of at most 4096, with little padding."""
    return packing.packed_pieces(table(spark, folder, "documents"))
