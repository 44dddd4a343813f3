"""Integrate valid swipes into one row per account, day and shift class.

Scale notes.  A shared contractor account can hold a tenth of all swipes, but
its swipes of one day are a small part of them.  So the swipes are shuffled by
account and day, then counted per second, which caps an account-day at 86,400
(time, count) pairs.  Counting before the shuffle would merge hardly any swipes,
and its memory would grow with the files that a task reads.  Scalar day statistics
(first, last, count) never build a list at all.  Roster lines join after the
aggregation, as a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast

IDENTITY = ["emp_id", "account_id", "name", "shift_class"]
INTEGRATED = ["account_id", "emp_id", "name", "shift_class", "punch_date", "punch_times"]
DAY_KEY = ["account_id", "punch_date"]


# ---------------------------------------------------------------- roster lines


def roster_lines(valid_roster: DataFrame) -> DataFrame:
    """One identity per (account_id, shift_class) of valid roster lines.

    emp_id and name come from the smallest (emp_id, name) pair, null lowest,
    and shift_id from the smallest line holding that pair; line_count counts
    the lines.  Repeated lines therefore never multiply swipes, while an
    account in two classes keeps one row per class.
    """
    best = F.min(F.struct("emp_id", "name", "shift_id")).alias("best")
    return (
        valid_roster.groupBy("account_id", "shift_class")
        .agg(best, F.count(F.lit(1)).alias("line_count"))
        .select("account_id", "shift_class", "best.emp_id", "best.name", "best.shift_id", "line_count")
    )


def roster_conflicts(valid_roster: DataFrame) -> DataFrame:
    """Accounts with more than one valid roster line, with their distinct classes."""
    return (
        valid_roster.groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("shift_class").alias("class_count"),
            F.array_join(F.array_sort(F.collect_set("shift_class")), ", ").alias("classes"),
            F.count_distinct("emp_id").alias("emp_id_count"),
        )
        .filter(F.col("line_count") > 1)
    )


# ---------------------------------------------------------------- day aggregation


def time_key(t: Column) -> Column:
    """HH:MM:SS as the integer HHMMSS, which orders like the time."""
    return F.translate(t, ":", "").cast("int")


def time_text(k: Column) -> Column:
    """The integer HHMMSS back as HH:MM:SS text."""
    s = F.lpad(k.cast("string"), 6, "0")
    return F.concat_ws(":", F.substring(s, 1, 2), F.substring(s, 3, 2), F.substring(s, 5, 2))


def day_stats(valid: DataFrame) -> DataFrame:
    """First time, last time and swipe count per (account_id, punch_date).

    Times are aggregated as integers so Spark uses a hash aggregate with
    map-side partial aggregation (a hot account is combined before the
    shuffle); text min/max would force a sort-based aggregate.
    """
    k = time_key(F.col("punch_time"))
    agg = valid.groupBy(*DAY_KEY).agg(
        F.min(k).alias("_first"), F.max(k).alias("_last"), F.count(F.lit(1)).cast("int").alias("punch_count")
    )
    return agg.select(*DAY_KEY, time_text(F.col("_first")).alias("first_time"),
                      time_text(F.col("_last")).alias("last_time"), "punch_count")


def day_time_counts(valid: DataFrame, merge_exports: bool = False) -> DataFrame:
    """Per (account_id, punch_date): sorted (punch_time, swipes) pairs and the day statistics.

    With `merge_exports`, a second counts as often as the export file that holds it most
    often.  A swipe found in two overlapping exports is then one swipe, while a real double
    swipe stays two.  The swipes of an account's day are brought together first, so that all
    counting and the day row itself need one shuffle.
    """
    # With a number of its own, the shuffle's partitions aren't merged into a few whose counts take gigabytes.
    partitions = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [*DAY_KEY, "punch_time", *(["file"] if merge_exports else [])]
    together = valid.select(columns).repartition(partitions, *DAY_KEY)
    if merge_exports:
        per_file = together.groupBy(*DAY_KEY, "punch_time", "file").agg(F.count(F.lit(1)).alias("swipes"))
        per_second = per_file.groupBy(*DAY_KEY, "punch_time").agg(F.max("swipes").alias("swipes"))
    else:
        per_second = together.groupBy(*DAY_KEY, "punch_time").agg(F.count(F.lit(1)).alias("swipes"))
    days = per_second.groupBy(*DAY_KEY).agg(
        F.sort_array(F.collect_list(F.struct("punch_time", "swipes"))).alias("time_counts"),
        F.sum("swipes").cast("int").alias("punch_count"),
    )
    tc = F.col("time_counts")
    return days.select(
        *DAY_KEY, "time_counts",
        F.get(tc, 0).getField("punch_time").alias("first_time"),
        F.element_at(tc, -1).getField("punch_time").alias("last_time"),
        "punch_count",
    )


def expand_times(time_counts: Column) -> Column:
    """Sorted list of every swipe time, repeats included, from (time, swipes) pairs."""
    return F.flatten(
        F.transform(time_counts, lambda x: F.array_repeat(x.getField("punch_time"), x.getField("swipes").cast("int")))
    )


def attach_roster(days: DataFrame, lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join day rows to roster lines on account_id: one row per class, or one with nulls."""
    ident = lines.select("account_id", "shift_class", "emp_id", "name")
    return days.join(checked_broadcast(ident, broadcast_rows), "account_id", "left")


def integrate_compact(
    valid: DataFrame, lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Integrated rows holding (time, swipes) pairs instead of the expanded list."""
    return attach_roster(day_time_counts(valid), lines, broadcast_rows)


def integrate_punches(
    valid: DataFrame, lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """One row per (account_id, punch_date, shift_class) with every swipe time, sorted.

    Identity comes from the roster line, never from the swipe; an unrostered
    account has one row per day with null emp_id, name and shift_class.  A
    double swipe appears twice.  Also carries first_time, last_time and
    punch_count for the reports built on top.
    """
    return listed_times(integrate_compact(valid, lines, broadcast_rows))


def listed_times(compact: DataFrame) -> DataFrame:
    """Integrated rows with their (time, swipes) pairs written out as a list of times."""
    return compact.select(
        *INTEGRATED[:5],
        expand_times(F.col("time_counts")).alias("punch_times"),
        "first_time",
        "last_time",
        "punch_count",
    )


# ---------------------------------------------------------------- drivers


def flag_drivers(
    df: DataFrame, driver_keys: DataFrame, key: str = "account_id", broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Add is_driver (never null) by exact key match; the row count does not change.

    `driver_keys` must hold distinct keys in a column named `key` (see
    `timeclerk.sources.drivers.load_drivers`).
    """
    keys = driver_keys.select(F.col(key), F.lit(True).alias("_drv"))
    out = df.join(checked_broadcast(keys, broadcast_rows), key, "left")
    return out.withColumn("is_driver", F.coalesce(F.col("_drv"), F.lit(False))).drop("_drv")


# ---------------------------------------------------------------- per-row reports


def daily_punch_stats(day_rows: DataFrame) -> DataFrame:
    """First swipe, last swipe and swipe count of each integrated row."""
    return day_rows.select("account_id", "shift_class", "punch_date", "first_time", "last_time", "punch_count")


def max_width(integrated: DataFrame) -> int:
    """Length of the longest time list (a single number computed on the cluster)."""
    row = integrated.agg(F.max("punch_count")).first()
    return int(row[0] or 0)


def punch_times_wide(integrated: DataFrame, width: int | None = None) -> DataFrame:
    """Spread sorted times over punch_time_1..N, padded with nulls; extras are counted."""
    if width is None:
        width = max_width(integrated)
    times = F.col("punch_times")
    return integrated.select(
        *INTEGRATED[:5],
        *[F.get(times, i).alias(f"punch_time_{i + 1}") for i in range(width)],
        F.greatest(F.size(times) - F.lit(width), F.lit(0)).cast("int").alias("extra_count"),
    )


def punch_sequence(compact: DataFrame) -> DataFrame:
    """1-based position of each swipe in its (account, day, class), odd or even.

    Works from (time, swipes) pairs: a running sum over the day's distinct
    seconds (at most 86,400 per window partition) gives each pair its
    positions, which are then generated.  Equal times take consecutive
    positions.
    """
    pairs = compact.select(
        "account_id", "shift_class", "punch_date", F.posexplode("time_counts").alias("idx", "tc")
    )
    w = Window.partitionBy("account_id", "punch_date", "shift_class").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ends = pairs.withColumn("_end", F.sum(F.col("tc.swipes")).over(w))
    start = F.col("_end") - F.col("tc.swipes") + 1
    out = ends.select(
        "account_id",
        "shift_class",
        "punch_date",
        F.explode(F.sequence(start, F.col("_end"))).alias("position"),
        F.col("tc.punch_time").alias("punch_time"),
    )
    return out.select(
        "account_id",
        "shift_class",
        "punch_date",
        F.col("position").cast("int").alias("position"),
        "punch_time",
        (F.col("position") % 2 == 1).alias("is_odd"),
    )


# ---------------------------------------------------------------- swipe-level checks


def duplicate_swipes(valid: DataFrame) -> DataFrame:
    """Swipes (account, date, time) held by more than one valid row, with their files."""
    return (
        valid.groupBy("account_id", "punch_date", "punch_time")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file").alias("file_count"),
            F.array_join(F.array_sort(F.collect_set("file")), ", ").alias("files"),
        )
        .filter(F.col("copies") > 1)
    )


def approx_daily_headcount(valid: DataFrame, lg_config_k: int = 14, exact_below: int = 120) -> DataFrame:
    """Approximate distinct accounts per day from mergeable HLL sketches, plus exact swipes.

    With lgConfigK 14 the relative standard error is about 0.8%.  Days with an
    estimate of up to `exact_below` are counted exactly in a second step: their
    accounts are few, and the other days don't take part.  Both steps aggregate
    partially on the map side, so a hot account costs nothing extra.
    """
    days = valid.groupBy("punch_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_config_k)).alias("estimate"),
        F.count(F.lit(1)).alias("swipe_count"),
    )
    small = days.where(F.col("estimate") <= exact_below).select("punch_date")
    exact = valid.select("punch_date", "account_id").join(small, "punch_date", "left_semi")
    exact = exact.groupBy("punch_date").agg(F.count_distinct("account_id").alias("exact"))
    return days.join(exact, "punch_date", "left").select(
        "punch_date", F.coalesce("exact", "estimate").alias("approx_accounts"), "swipe_count"
    )


def unrostered_accounts(
    valid: DataFrame, lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Swiping accounts with no roster line: swipes, distinct days and date range.

    Aggregates per account first, so the anti-join sees one row per account.
    """
    per_account = valid.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("swipe_count"),
        F.count_distinct("punch_date").alias("day_count"),
        F.min("punch_date").alias("first_date"),
        F.max("punch_date").alias("last_date"),
    )
    keys = lines.select("account_id").distinct()
    return per_account.join(checked_broadcast(keys, broadcast_rows), "account_id", "left_anti").select(
        "account_id", "swipe_count", "day_count", "first_date", "last_date"
    )
