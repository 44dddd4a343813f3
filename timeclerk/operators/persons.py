"""Employees as persons: which accounts are theirs, and which workdays they missed."""

from __future__ import annotations

import datetime as dt
import functools
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclerk.plans.workspace import run_dir

WORKED_WEEKDAYS = (0, 1, 2, 3, 4)  # Monday to Friday


def person_accounts(listings: Sequence[DataFrame], roster: DataFrame) -> DataFrame:
    """The person behind every account_id of `listings` and `roster` (account_id, emp_id).

    Accounts that occur with the same card number (emp_id) are one person's, as are those
    that a chain of such accounts links.  Returns account_id, person_id (the person's lowest
    account_id), account_count, card_count, is_rostered (this account is in `roster`) and
    person_rostered (any of the person's is).  An account without a card number is a person
    of its own.  Repeated rows change nothing, and rows without an account_id are left out.

    Every round an account takes the lowest label found on its cards, and then that label's
    own label, so labels travel twice as far each time.  A round is written before the next
    one starts, which keeps its plan short.
    """
    rows = [frame.select("account_id", "emp_id", F.lit(frame is roster).alias("rostered")) for frame in (*listings, roster)]
    rows = functools.reduce(DataFrame.unionByName, rows).where("account_id IS NOT NULL")
    pairs = _written(rows.groupBy("account_id", "emp_id").agg(F.max("rostered").alias("rostered")))
    cards = pairs.where("emp_id IS NOT NULL").select("account_id", "emp_id")
    labels = _written(cards.select("account_id", F.col("account_id").alias("person_id")).distinct())
    while True:
        lowest = cards.join(labels, "account_id").groupBy("emp_id").agg(F.min("person_id").alias("near"))
        nearest = cards.join(lowest, "emp_id").groupBy("account_id").agg(F.min("near").alias("near"))
        beyond = labels.select(F.col("account_id").alias("near"), F.col("person_id").alias("beyond"))
        moved = nearest.join(beyond, "near").join(labels, "account_id")
        moved = _written(moved.select("account_id", F.least("near", "beyond").alias("person_id"), F.col("person_id").alias("old")))
        labels = moved.select("account_id", "person_id")
        if moved.where("person_id < old").isEmpty():
            break
    named = pairs.join(labels, "account_id", "left").withColumn("person_id", F.coalesce("person_id", "account_id"))
    people = named.groupBy("person_id").agg(
        F.count_distinct("account_id").alias("account_count"), F.count_distinct("emp_id").alias("card_count"), F.max("rostered").alias("person_rostered")
    )
    accounts = named.groupBy("account_id", "person_id").agg(F.max("rostered").alias("is_rostered"))
    return accounts.join(people, "person_id").select("account_id", "person_id", "account_count", "card_count", "is_rostered", "person_rostered")


def _written(frame: DataFrame) -> DataFrame:
    path = os.path.join(run_dir(frame.sparkSession, "persons"), "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unexplained_absences(
    lines: DataFrame,
    day_rows: DataFrame,
    leave_days: DataFrame,
    bounds: tuple[Column, Column],
    weekdays: Sequence[int] = WORKED_WEEKDAYS,
    holidays: Sequence[dt.date] = (),
) -> DataFrame:
    """One row per rostered employee (card number) and month with a workday.

    Workdays are the worked weekdays between `bounds`, without `holidays`, from the first
    day on which the employee swiped; all of them if they never did.  A workday is attended
    if any of their accounts swiped, else on leave if a leave record of any kind names it,
    else absent.  Returns emp_id, month, workdays, attended_days, leave_days, absent_days and
    absent_text, the days of the month that are absent.  Repeated lines, accounts, swipes and
    leave records add no day.
    """
    swiped = day_rows.where("emp_id IS NOT NULL").select("emp_id", F.col("punch_date").alias("date"))
    first = swiped.groupBy("emp_id").agg(F.min("date").alias("first"))
    employees = lines.where("emp_id IS NOT NULL").select("emp_id").distinct().join(first, "emp_id", "left")
    span = employees.withColumns({"low": F.coalesce("first", bounds[0]), "high": bounds[1]}).where("low <= high")
    days = span.select("emp_id", F.explode(F.sequence("low", "high")).alias("date")).where(F.weekday("date").isin(*weekdays))
    if holidays:
        days = days.where(~F.col("date").isin(*holidays))
    kinds = {"workday": days, "attended": swiped, "on_leave": leave_days.where("emp_id IS NOT NULL").select("emp_id", "date")}
    marked = [rows.select("emp_id", "date", *[F.lit(kind == name).alias(name) for name in kinds]) for kind, rows in kinds.items()]
    each = functools.reduce(DataFrame.unionByName, marked).groupBy("emp_id", "date").agg(*[F.max(name).alias(name) for name in kinds]).where("workday")
    absent = ~F.col("attended") & ~F.col("on_leave")
    missed = F.array_sort(F.collect_list(F.when(absent, F.date_format("date", "dd"))))  # at most a month's days
    return each.groupBy("emp_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("workdays"), F.count_if("attended").alias("attended_days"), F.count_if(~F.col("attended") & F.col("on_leave")).alias("leave_days"),
        F.count_if(absent).alias("absent_days"), F.array_join(missed, ", ").alias("absent_text"),
    )
