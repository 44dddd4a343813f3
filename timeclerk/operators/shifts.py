"""Work segments: pair a day's swipes, match them to the class's rules, and check them.

A day's sorted swipes pair into segments (1st-2nd, 3rd-4th, ...); an odd last
swipe leaves an open segment.  Every rule of the class takes at most one
segment of the day and every segment at most one rule, nearest pairs first.

All of this happens within the day row of an account, which holds the day's
times as an array, so the segments need no shuffle of their own: the reports
below only unpack what `matched_days` has put together.  A shared account can have
tens of thousands of segments a day, so whatever is looked up for each segment is
computed once for the day, and the work grows with the number of segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclerk.functions.barriers import computed_once
from timeclerk.functions.joins import checked_broadcast
from timeclerk.operators.punches import expand_times

DAY = ["account_id", "emp_id", "name", "shift_class", "punch_date"]
# How the rule table writes a required segment.
REQUIRED = "必填"
# Minimum rest between two segments of a day, in minutes.
MIN_REST_MINUTES = 30
# A check-in this far from a rule's start belongs to no work the rule describes.
MAX_SHIFT_MINUTES = 240
# A segment this many hours short of its minimum is critical.
CRITICAL_SHORT_HOURS = 2


def seconds(t: Column) -> Column:
    """HH:MM or HH:MM:SS text as seconds after midnight."""
    part = lambda at: F.coalesce(F.substring(t, at, 2).try_cast("int"), F.lit(0))
    return part(1) * 3600 + part(4) * 60 + part(7)


def class_rules(rules: DataFrame) -> DataFrame:
    """One row per shift class with its rules as an array, by start time."""
    rule = F.struct(
        seconds(F.col("window_start")).alias("start"), "segment", (F.col("kind") == REQUIRED).alias("required"), "window_start",
        "min_hours", "late_minutes", "severe_minutes", "is_overtime", "rate",
    )
    return rules.groupBy("shift_class").agg(F.array_sort(F.collect_list(rule)).alias("rules"))


def _segments(times: Column) -> Column:
    """Sorted times paired into (segment_no, in_time, out_time, previous_out, start), with the check-in's seconds as `start`."""
    pairs = F.sequence(F.lit(1), F.ceil(F.size(times) / 2).cast("int"))
    return F.transform(
        pairs,
        lambda n: F.struct(
            n.alias("segment_no"), F.get(times, 2 * n - 2).alias("in_time"), F.get(times, 2 * n - 1).alias("out_time"),
            F.when(n > 1, F.get(times, 2 * n - 3)).alias("previous_out"), seconds(F.get(times, 2 * n - 2)).alias("start"),
        ),
    )


def _matches(segments: Column, rules: Column) -> Column:
    """(distance, rule, segment) for each matched pair: positions in `rules`, and segment numbers."""
    pairs = F.flatten(
        F.transform(
            rules,
            lambda r, i: F.transform(
                segments,
                lambda s: F.struct(F.abs(s["start"] - r["start"]).alias("distance"), i.alias("rule"), s["segment_no"].alias("segment")),
            ),
        )
    )
    near = F.sort_array(F.filter(pairs, lambda p: p["distance"] <= MAX_SHIFT_MINUTES * 60))
    none = F.array().cast("array<struct<distance:int,rule:int,segment:int>>")

    def take(taken: Column, pair: Column) -> Column:
        used = F.exists(taken, lambda t: (t["rule"] == pair["rule"]) | (t["segment"] == pair["segment"]))
        return F.when(used, taken).otherwise(F.array_append(taken, pair))

    return F.aggregate(near, none, take)


def matched_days(compact: DataFrame, rules: DataFrame) -> DataFrame:
    """Day rows of rostered accounts with their segments, rules and matches, each an array."""
    days = compact.where("shift_class IS NOT NULL").select(*DAY, expand_times(F.col("time_counts")).alias("times"))
    days = computed_once(days, ["times"]).select(*DAY, _segments(F.col("times")).alias("segments"))
    days = computed_once(days, ["segments"]).join(checked_broadcast(class_rules(rules)), "shift_class", "left")
    no_rules = F.expr("filter(rules, r -> false)")
    days = days.withColumn("rules", F.coalesce("rules", no_rules)).withColumn(
        "matches", F.when(F.col("rules").isNotNull(), _matches(F.col("segments"), F.col("rules")))
    )
    return computed_once(days, ["matches"])


def shift_segments(days: DataFrame) -> DataFrame:
    """One row per segment of `matched_days`, with its rule's columns null where none matches.

    minutes_late is the check-in's distance from the start of the rule's window,
    negative when early.
    """
    rule = lambda s: F.get(F.col("rules"), F.get(F.filter("matches", lambda m: m["segment"] == s["segment_no"]), 0)["rule"])
    rows = days.select(*DAY, F.explode(F.transform("segments", lambda s: F.struct(s.alias("s"), rule(s).alias("r")))).alias("x"))
    hours = (seconds(F.col("x.s.out_time")) - seconds(F.col("x.s.in_time"))) / 3600.0
    return rows.select(
        *DAY, "x.s.segment_no", "x.s.in_time", "x.s.out_time", "x.s.previous_out", F.when(F.col("x.s.out_time").isNotNull(), hours).alias("hours"),
        "x.r.segment", "x.r.required", "x.r.window_start", "x.r.min_hours", "x.r.late_minutes", "x.r.severe_minutes", "x.r.is_overtime", "x.r.rate",
        ((F.col("x.s.start") - F.col("x.r.start")) / 60).cast("int").alias("minutes_late"),
    )


def rest_gap_check(segments: DataFrame, min_rest_minutes: int = MIN_REST_MINUTES) -> DataFrame:
    """Consecutive segments of a day with the rest between them; short rests are flagged."""
    rest = ((seconds(F.col("in_time")) - seconds(F.col("previous_out"))) / 60).cast("int")
    return segments.where("previous_out IS NOT NULL").select(
        *DAY, "segment_no", "previous_out", "in_time", rest.alias("rest_minutes"), (rest >= min_rest_minutes).alias("rest_ok")
    )


def segment_anomalies(days: DataFrame, min_rest_minutes: int = MIN_REST_MINUTES) -> DataFrame:
    """Anomalies of `matched_days` with type and severity.

    Types: INCOMPLETE (no check-out), WRONG_TIME (check-in later than the rule
    tolerates; CRITICAL beyond its severe limit), INSUFFICIENT_HOURS (below the
    rule's minimum; CRITICAL when two hours or more short), EARLY_CHECK_IN (INFO,
    earlier than the start by more than the tolerance), INSUFFICIENT_REST (ERROR;
    CRITICAL with no rest at all) and MISSING_REQUIRED (CRITICAL, a required rule
    that no segment of the day matches).
    """
    segments = shift_segments(days)
    late, short = F.col("minutes_late"), F.col("min_hours") - F.col("hours")
    rest = (seconds(F.col("in_time")) - seconds(F.col("previous_out"))) / 60

    def found(condition: Column, kind: str, severity: Column) -> Column:
        return F.when(condition, F.struct(F.lit(kind).alias("type"), severity.alias("severity")))

    graded = lambda critical: F.when(critical, "CRITICAL").otherwise("ERROR")
    anomalies = F.array_compact(
        F.array(
            found(F.col("out_time").isNull(), "INCOMPLETE", F.lit("ERROR")),
            found(late > F.col("late_minutes"), "WRONG_TIME", graded(late > F.col("severe_minutes"))),
            found(short > 0, "INSUFFICIENT_HOURS", graded(short >= CRITICAL_SHORT_HOURS)),
            found(late < -F.col("late_minutes"), "EARLY_CHECK_IN", F.lit("INFO")),
            found(rest < min_rest_minutes, "INSUFFICIENT_REST", graded(rest <= 0)),
        )
    )
    of_segments = segments.select(*DAY, "segment_no", "segment", F.explode(anomalies).alias("a")).select(*DAY, "segment_no", "segment", "a.*")
    unmatched = F.filter("rules", lambda r, i: r["required"] & ~F.exists("matches", lambda m: m["rule"] == i))
    missing = days.select(*DAY, F.lit(None).cast("int").alias("segment_no"), F.explode(F.transform(unmatched, lambda r: r["segment"])).alias("segment"))
    return of_segments.unionByName(missing.withColumns({"type": F.lit("MISSING_REQUIRED"), "severity": F.lit("CRITICAL")}))


def overtime_hours(segments: DataFrame) -> DataFrame:
    """Per employee and day: regular hours, overtime hours and rate-weighted overtime of the matched segments.

    An account on the rosters of two classes worked its hours once: the class whose
    rules match most of the day's segments counts, the first by name among equals.
    Hours of an employee's accounts add up.  Accounts without a card number belong to no
    employee and are left out.  Hours are summed from seconds and rounded once.
    """
    worked = segments.where("out_time IS NOT NULL AND segment IS NOT NULL AND emp_id IS NOT NULL")
    overtime = F.when(F.col("is_overtime"), F.col("hours")).otherwise(0.0)
    by_class = worked.groupBy("emp_id", "account_id", "punch_date", "shift_class").agg(
        F.count("*").alias("matched"), F.sum(F.col("hours") - overtime).alias("regular"), F.sum(overtime).alias("overtime"),
        F.sum(overtime * F.col("rate")).alias("weighted"),
    )
    best = F.min_by(F.struct("regular", "overtime", "weighted"), F.struct(-F.col("matched"), F.col("shift_class"))).alias("best")
    return by_class.groupBy("emp_id", "account_id", "punch_date").agg(best).groupBy("emp_id", "punch_date").agg(
        *[F.round(F.sum(f"best.{kind}"), 4).alias(name) for kind, name in
          (("regular", "regular_hours"), ("overtime", "overtime_hours"), ("weighted", "weighted_overtime_hours"))]
    )
