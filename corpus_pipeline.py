"""The corpus pipeline: from raw documents to the shards of a training mix.

Every stage takes (spark, documents, data set folder) and returns the documents it keeps.
Its result is written as Parquet and read back as the next stage's input, so a lost executor
or a restart never costs more than the stage that was running.  The tables that a stage
keeps in between are deleted when the next one starts, since its result is written by then.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from timeclerk.llm import mixing, phrase_index, sharding, similarity_join, toxicity
from timeclerk.llm.reports import SHARDS
from timeclerk.llm.storage import table
from timeclerk.plans.workspace import clear_runs, run_dir, run_folders

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Folders that the last stage made for its tables in between.
_between: list[str] = []


def after_written(stage: Stage) -> Stage:
    """`stage`, deleting what the stage before it kept in between, unless `documents` still reads from there."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
        read = documents.inputFiles() if _between else []
        for made in [made for made in _between if made in run_folders() and not any(made in file for file in read)]:
            place = run_folders().index(made)
            clear_runs(spark, place, place + 1)
        known = set(run_folders())
        kept = stage(spark, documents, folder)
        _between[:] = [made for made in run_folders() if made not in known]
        return kept

    return run_stage


@after_written
def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifiers, trained on these documents and the labels, don't find toxic."""
    return toxicity.without_toxic(documents, toxicity.learn(documents, table(spark, folder, "labels")))


@after_written
def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group with similar word n-grams."""
    return similarity_join.one_of_each_class(documents)


@after_written
def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in which no passage of the benchmark occurs."""
    return phrase_index.without_contaminated(documents, table(spark, folder, "benchmark"))


@after_written
def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """A mix of all sources to their target weights; a document comes back once for each pass that draws from it."""
    return mixing.mixed_documents(documents)


@after_written
def place_on_shards(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents with their output shard: shard_no and shard."""
    return sharding.place(documents, sharding.document_key(documents), SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("similarity_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of a data set folder."""
    path = run_dir(spark, "corpus_pipeline")
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(os.path.join(path, name))
        documents = spark.read.parquet(os.path.join(path, name))
    return documents
