"""Delete runs of lines that repeat earlier text of the corpus.

The lines of all documents form one long sequence of line ids.  Prefix doubling
ranks its suffixes: suffixes share a rank at level k exactly when their first 2^k
lines are equal, so the rows of one rank are an interval of the suffix array in
which the common prefix is at least 2^k lines long.  Level k+1 pairs each rank
with the one 2^k lines further on.  Lines that occur once can't be part of a
repeat and drop out before the first level, and every level drops the suffixes
that are no longer repeated.

Two ranks that overlap name a run of any length between 2^k and 2^(k+1), so a run
is a repeat when its pair of ranks occurs earlier in the corpus.  Every maximal
repeated run is the union of its shortest parts that are long enough to count,
taken forwards from each of its lines and backwards from each of its lines; those
are the runs that are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.llm.storage import replace_columns, staged, word_count

MIN_WORDS = 50


def _worded_lines(rows: DataFrame) -> DataFrame:
    """Lines that hold a word: line_id (rising in corpus order, by 1 within a document), row_id, line_no, words, h1, h2."""
    lines = rows.select("row_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("words", word_count(F.col("line"))).where("words > 0")
    two_hashes = [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "row_id", "line_no", "words", *two_hashes)


def _repeated(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """Suffixes whose `key` occurs more than once, with the smallest line_id among equals as their rank.

    Keys are counted before they are joined back, so a line that fills much of the
    corpus is one row on the counted side, and the join can split its other side.
    """
    ranks = suffixes.groupBy(key).agg(F.min("line_id").alias("rank"), F.count("*").alias("copies")).where("copies > 1")
    return suffixes.join(ranks.drop("copies"), key).drop(*key)


def _counting_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least `min_words` words that start or end at each line of `lines`: start, length (in lines).

    `lines` holds the repeated lines; a run never crosses a line that isn't repeated.
    """
    in_row = Window.partitionBy("row_id").orderBy("line_id")
    stretch = Window.partitionBy("row_id", "stretch")
    lines = lines.withColumn("stretch", F.col("line_id") - F.row_number().over(in_row))
    end = F.sum("words").over(stretch.orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lines = lines.withColumn("end", end).withColumn("begin", F.col("end") - F.col("words"))
    lines = lines.withColumns(
        {
            "total": F.sum("words").over(stretch),
            "ahead": F.count("*").over(stretch.orderBy("begin").rangeBetween(Window.currentRow, min_words - 1)),
            "behind": F.count("*").over(stretch.orderBy("end").rangeBetween(1 - min_words, Window.currentRow)),
        }
    )
    forwards = F.when(F.col("total") - F.col("begin") >= min_words, F.struct(F.col("line_id").alias("start"), F.col("ahead").alias("length")))
    backwards = F.when(
        F.col("end") >= min_words,
        F.struct((F.col("line_id") - F.col("behind") + 1).alias("start"), F.col("behind").alias("length")),
    )
    runs = lines.select(F.explode(F.array(forwards, backwards)).alias("run")).where("run IS NOT NULL")
    return runs.select("run.start", "run.length").distinct()


def _later_copies(repeated: DataFrame, runs: DataFrame, order: DataFrame, min_words: int) -> DataFrame:
    """The runs that repeat an earlier one: start, length."""
    ranks = repeated.select("line_id", "rank")
    found = None
    level = 0
    while 2**level <= min_words:  # a line holds at least one word, so no shortest run has more lines than min_words
        step = 2**level
        here = runs.where((F.col("length") >= step) & (F.col("length") < 2 * step))
        first = ranks.select(F.col("line_id").alias("start"), F.col("rank").alias("first_rank"))
        last = ranks.select(F.col("line_id").alias("last_start"), F.col("rank").alias("last_rank"))
        named = here.withColumn("last_start", F.col("start") + F.col("length") - step).join(first, "start").join(last, "last_start")
        named = named.select("start", "length", "first_rank", "last_rank")
        found = named if found is None else found.unionByName(named)
        following = ranks.select((F.col("line_id") - step).alias("line_id"), F.col("rank").alias("next_rank"))
        level += 1
        if 2**level <= min_words:
            ranks = staged(_repeated(ranks.withColumnRenamed("rank", "own_rank").join(following, "line_id"), ["own_rank", "next_rank"]), "line_ranks")
    placed = found.join(order, F.col("start") == F.col("line_id")).drop("line_id")
    key = ["length", "first_rank", "last_rank"]
    earliest = placed.groupBy(key).agg(F.min(F.struct("doc_order", "start")).alias("earliest"), F.count("*").alias("copies"))
    copies = placed.join(earliest.where("copies > 1"), key)
    return copies.where(F.struct("doc_order", "start") > F.col("earliest")).select("start", "length")


def _deleted_spans(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """Per row_id the disjoint spans of line numbers to delete, in order, as an array of (first, last)."""
    first = lines.select(F.col("line_id").alias("start"), "row_id", F.col("line_no").alias("first"))
    last = lines.select(F.col("line_id").alias("last_id"), F.col("line_no").alias("last"))
    spans = copies.withColumn("last_id", F.col("start") + F.col("length") - 1).join(first, "start").join(last, "last_id")
    by_first = Window.partitionBy("row_id").orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("row_id", "first", "last", F.when(F.col("first") <= reached + 1, 0).otherwise(1).alias("opens"))
    spans = spans.withColumn("span", F.sum("opens").over(by_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = spans.groupBy("row_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))


def _without_spans(text: Column, spans: Column) -> Column:
    """`text` without the lines in `spans`; the text between two spans is copied as a whole."""
    lines = F.split(text, "\n")
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["last"] + 1))
    ends = F.concat(F.transform(spans, lambda s: s["first"]), F.array(F.size(lines)))
    kept = F.filter(F.arrays_zip(begins.alias("begin"), ends.alias("end")), lambda k: k["begin"] < k["end"])
    return F.array_join(F.transform(kept, lambda k: F.array_join(F.slice(lines, k["begin"] + 1, k["end"] - k["begin"]), "\n")), "\n")


def delete_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`documents` (doc_id, text, ...) without runs of lines that occur earlier in the corpus.

    A run counts when it has `min_words` words or more.  Earlier means in a document with
    a smaller doc_id (null first; rows with equal ids go in their stored order) or
    further up in the same document.  The first copy always stays.  Lines without a
    word neither make nor break a run, and go with it when they lie inside.

    All rows and columns come back, with the shortened text, and n_lines and
    n_deleted_lines (long) in place of any columns of that name.  A null text stays
    null with 0 lines, and a text that loses all its lines becomes empty.
    """
    columns = documents.columns
    rows = documents.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "text", F.struct(*[documents[f"`{c}`"] for c in columns if c not in ("text",)]).alias("rest")
    )
    rows = staged(rows, "line_run_documents")
    lines = _worded_lines(rows)
    lines = staged(lines, "lines")
    repeated = staged(_repeated(lines.select("line_id", "row_id", "line_no", "words", "h1", "h2"), ["h1", "h2"]), "repeated_lines")
    runs = staged(_counting_runs(repeated, min_words), "line_runs")
    doc_order = F.struct(F.col("doc_id"), F.col("row_id"))
    order = repeated.join(rows.select("row_id", "doc_id"), "row_id").select("line_id", doc_order.alias("doc_order"))
    copies = staged(_later_copies(repeated, runs, order, min_words), "later_copies")
    spans = _deleted_spans(repeated, copies)
    joined = rows.join(spans, "row_id", "left")
    n_deleted = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(_without_spans(F.col("text"), F.col("spans")))
    out = joined.select(
        *[text.alias(c) if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long").alias("_n_lines"),
        F.coalesce(n_deleted, F.lit(0)).cast("long").alias("_n_deleted"),
    )
    return replace_columns(out, {"n_lines": F.col("_n_lines"), "n_deleted_lines": F.col("_n_deleted")}).drop("_n_lines", "_n_deleted")
