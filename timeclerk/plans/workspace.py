"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`,
in a fresh sub-folder per run, so a lost executor never loses written output
and runs never overwrite each other.  Only a local session without that
setting gets a private folder of its own (as in tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set for local sessions that lack one."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="timeclerk-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


# Folders this process has made and not deleted yet.
_runs: list[str] = []


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared folder."""
    _runs.append(os.path.join(shared_dir(spark), "timeclerk", job, uuid.uuid4().hex))
    return _runs[-1]


def clear_runs(spark: SparkSession, first: int = 0, last: int | None = None) -> int:
    """Delete the run folders that this process has made so far; return how many there were.

    Reports are lazy and read their staged tables when they are used, so call this after
    their results have been collected or written elsewhere.  `first` and `last` choose some of
    `run_folders()` by their place in it.
    """
    found = 0
    chosen = _runs[first:last]
    _runs[first:last] = []
    for folder in chosen:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        found += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return found


def run_folders() -> list[str]:
    """The folders that this process has made and not deleted yet, in the order they were made."""
    return list(_runs)
