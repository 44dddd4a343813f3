"""The whole corpus pipeline over small made-up tables, with one planted case for each stage."""

from __future__ import annotations

import os
import time

import corpus_pipeline
from tests.llm.odd_rows import documents, prose
from timeclerk.llm import mixing, reports
from timeclerk.plans.workspace import run_folders


def _folder(spark, path: str, rows: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def test_each_stage_takes_effect(spark, scratch_dir):
    """grumbleface is a made-up insult."""
    rows = [(i, prose(i, 80).replace(" ", " grumbleface ", 3) if i % 6 == 0 else prose(i, 80), "abc"[i % 3]) for i in range(1, 300)]
    rows += [(1_000, prose(1, 80), "a"), (1_001, prose(2, 80) + " more", "b"), (1_002, prose(901, 40) + " " + prose(900, 30), "c"), (1_003, None, None), (1_004, "", "a")]
    labels = [(i, 1, int(i % 6 == 0)) for i in range(1, 300) if i // 6 % 2 == 0]
    folder = _folder(spark, scratch_dir, rows, labels)
    current = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone = current.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(scratch_dir, "stages", name)
        stage(spark, current, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns[:5] == columns and (len(kept.columns) == 5 or number == 4)
        gone[name] = {r.doc_id for r in current.collect()} - {r.doc_id for r in kept.collect()}
        current = kept
    assert gone["toxicity"] == {i for i in range(1, 300) if i % 6 == 0}
    assert gone["similarity_join"] == {1_000, 1_001} and gone["decontamination"] == {1_002} and not gone["sharding"]
    assert set(r.shard for r in current.collect()) <= set(reports.SHARDS)


def test_run_over_an_empty_corpus(spark, scratch_dir):
    assert corpus_pipeline.run(spark, _folder(spark, scratch_dir, [], [])).count() == 0


def test_tables_in_between_go_once_a_stage_is_written(spark, scratch_dir):
    folder = _folder(spark, scratch_dir, [(i, prose(i, 60), "a") for i in range(20)], [(i, 1, 0) for i in range(20)])
    before = set(run_folders())
    result = corpus_pipeline.run(spark, folder)
    left = [path for path in run_folders() if path not in before and os.path.exists(path)]
    assert result.count() and sum("corpus_pipeline" in path for path in left) == 1  # the stages' results
    unwritten = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert corpus_pipeline.drop_contaminated(spark, unwritten, folder).count() == 20  # still reads tables of the stage before


def test_mixing_splits_a_text_once(spark):
    """Time grows with the length of a text, not with its square."""
    seconds = []
    for n_words in (20_000, 80_000):
        mixed = mixing.mixed_documents(documents(spark, [(1, prose(1, n_words), "a"), (2, prose(2, 30), "b")]), block_words=64)
        start = time.monotonic()
        assert mixed.where("doc_id = 1").count()
        seconds.append(time.monotonic() - start)
    assert seconds[1] < 8 * seconds[0]
