"""Stored tables that change all at once.

A table lies in a folder beside others: `<folder>/<table>/part=<id>/...`, as Parquet.  The
newest complete file in `<folder>/versions` says which parts make up each table.  A job
writes new parts first and that file last, so whenever it is stopped, every table of the
folder reads as before.  Nothing is copied or moved, and parts of older versions stay for
those who still read them; removing them is left to the storage's own rules.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Write modes as the attendance jobs name them.
WRITE_MODES = ("replace", "append", "fail")
MONTHS = ["year", "month"]


class Tables:
    """The tables of a folder as they are now, with changes that count once they are published.

    As a context manager it publishes at the end of the block if anything has changed, or
    removes what it wrote if the block fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._made: list[str] = []
        self._number, self._tables = self._newest()

    def __enter__(self) -> Tables:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None and self._made:
            self.publish()
        elif kind is not None:
            for path in self._made:
                self._files(path)[0].delete(self._files(path)[1], True)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, batch: str | None = None) -> DataFrame:
        """The table `name`, with changes made here; only the rows of one batch if it is given."""
        table = self._tables[name]
        parts = [part for part in table["parts"] if batch is None or part["batch"] == batch]
        schema = T.StructType.fromJson(table["schema"])
        if not parts:
            return self.spark.createDataFrame([], schema)
        base = posixpath.join(self.folder, name)
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("part", T.StringType())])).option("basePath", base)
        rows = rows.parquet(*[posixpath.join(base, f"part={part['id']}") for part in parts])
        for part in parts:
            if part["hidden"]:
                rows = rows.where((F.col("part") != part["id"]) | ~is_month(part["hidden"]))
        return rows.select(schema.names)

    def replace(self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), batch: str | None = None) -> int:
        """Make `rows` the whole content of a table; return their number."""
        part, count = self._write(name, rows, partition_by, batch)
        self._tables[name] = {"schema": rows.schema.jsonValue(), "parts": [part]}
        return count

    def add(self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), batch: str | None = None) -> int:
        """Add `rows` to a table, in place of any that it has of the same batch; return their number."""
        if name not in self._tables:
            self._tables[name] = {"schema": rows.schema.jsonValue(), "parts": []}
        table = self._tables[name]
        part, count = self._write(name, rows, partition_by, batch)
        known = {field["name"] for field in table["schema"]["fields"]}
        table["schema"]["fields"] += [field for field in rows.schema.jsonValue()["fields"] if field["name"] not in known]
        table["parts"] = [old for old in table["parts"] if batch is None or old["batch"] != batch] + [part]
        return count

    def replace_months(self, name: str, rows: DataFrame, months: Sequence[tuple[int, int]]) -> int:
        """Make `rows` the content of some months (year, month) of a table; the files of all others stay as they are."""
        gone = [list(month) for month in months]
        for part in self._tables.get(name, {"parts": []})["parts"]:
            part["hidden"] += [month for month in gone if month not in part["hidden"]]
        count = self.add(name, rows, MONTHS)
        parts = self._tables[name]["parts"]
        parts[-1]["months"] = gone
        self._tables[name]["parts"] = [part for part in parts if part["months"] is None or any(m not in part["hidden"] for m in part["months"])]
        return count

    def publish(self) -> None:
        """Make all changes current, unless another job has published since this object was made."""
        fs, path = self._files(f"{self.folder}/versions/{self._number + 1:08d}.json")
        try:
            out = fs.create(path, False)
        except Exception as error:
            raise RuntimeError(f"another job has changed the tables of {self.folder}; nothing was published") from error
        out.write(bytearray(json.dumps(self._tables).encode()))
        out.close()
        self._number += 1
        self._made.clear()

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str], batch: str | None = None) -> tuple[dict, int]:
        part = {"id": uuid.uuid4().hex, "batch": batch, "hidden": [], "months": None}
        path = posixpath.join(self.folder, name, f"part={part['id']}")
        self._made.append(path)
        (dealt(rows) if partition_by else rows).write.partitionBy(*partition_by).parquet(path)
        # Counted from the files' footers; with a schema given, a folder without files has no rows.
        return part, self.spark.read.schema(rows.schema).parquet(path).count()

    def _files(self, path: str) -> tuple:
        """The file system of a path, and the path in its terms."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _newest(self) -> tuple[int, dict]:
        """The number of the last version begun, and the tables of the last one that is complete."""
        fs, path = self._files(f"{self.folder}/versions")
        found = sorted((file.getPath() for file in fs.listStatus(path)), key=lambda p: p.getName()) if fs.exists(path) else []
        found = [file for file in found if file.getName().endswith(".json")]
        number = int(found[-1].getName().split(".")[0]) if found else 0
        for file in reversed(found):
            stream = fs.open(file)
            try:
                return number, json.loads(bytes(stream.readAllBytes()))
            except ValueError:  # its writer was stopped
                continue
            finally:
                stream.close()
        return number, {}


def dealt(rows: DataFrame) -> DataFrame:
    """`rows` in tasks of about equal bytes, however large the files they come from.

    Spark sorts the rows of a task by folder before it writes them to several, and a task
    that reads one large compressed file would need gigabytes for that.
    """
    return rows.hint("rebalance", *["`" + name.replace("`", "``") + "`" for name in rows.columns])


def is_month(months: Iterable[Sequence[int]]) -> Column:
    """Whether a row lies in one of `months` (year, month): a literal condition, which keeps Spark from reading others."""
    found = F.lit(False)
    for year, month in months:
        found = found | (F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
    return found


def in_months(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of `stored` in the months of `batch`, which come to the driver, one row each."""
    return stored.where(is_month(batch.select(*MONTHS).distinct().collect()))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table at `path`, which is `<folder>/<table>`."""
    folder, name = posixpath.split(path.rstrip("/"))
    tables = Tables(spark, folder)
    if name not in tables:
        raise FileNotFoundError(f"no stored table {path}")
    return tables.read(name)


def sink_table(df: DataFrame, path: str, mode: str = "replace", partition_by: Sequence[str] = ()) -> int:
    """Write `df` to the stored table `path` in replace, append or fail mode; return the rows written.

    `df` is computed and written once.  An empty input changes nothing and returns 0,
    whatever the mode; `replace_table` empties the table instead.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    folder, name = posixpath.split(path.rstrip("/"))
    tables = Tables(df.sparkSession, folder)
    if mode == "fail" and name in tables:
        if df.isEmpty():
            return 0
        raise AnalysisException(f"the table {path} exists already")
    count = (tables.add if mode == "append" else tables.replace)(name, df, partition_by)
    if count:
        tables.publish()
    return count


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Make `df` the whole content of the stored table `path`; return its rows. Without rows the table is empty but readable."""
    folder, name = posixpath.split(path.rstrip("/"))
    with Tables(df.sparkSession, folder) as tables:
        return tables.replace(name, df, partition_by)


def with_month_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add year and month partition columns taken from a date column."""
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})
