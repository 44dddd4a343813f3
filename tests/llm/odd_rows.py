"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Node string, Shard string, words string"


def prose(seed: int, n_words: int, per_line: int = 20) -> str:
    """Invented words, different for each seed."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n_words, per_line))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, source), with columns whose names could clash with an operator's own."""
    full = [(i, t, None, (s or [None])[0], None if t is None else len(t), "n", "s", "w") for i, t, *s in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd(spark: SparkSession) -> DataFrame:
    """Null ids and texts, empty and blank texts, a repeated row, equal ids with different texts, a very long text."""
    long_text = prose(1, 60_000)
    return documents(
        spark,
        [
            (1, prose(2, 200), "a"), (1, prose(2, 200), "a"), (1, prose(3, 80), "b"), (None, prose(4, 70), "b"), (None, None), (2, None, "a"),
            (3, "", "a"), (4, " \n\t ", "b"), (5, "one"), (6, "one", "c"), (7, long_text, "c"), (8, prose(2, 200), "a"), (9, "ünïcode ❤ wörds", "a"),
        ],
    )


def none(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
