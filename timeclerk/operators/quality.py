"""Record rules: split valid from rejected rows and report why.

A rule is a (field, message column) pair: the message column is null when the
field passes and holds a readable reason when it fails.  One projection adds an
`errors` array of (field, error) structs; valid rows, rejected rows, error
listings and counts all derive from that single column, so every report comes
from one scan with no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclerk.functions.barriers import computed_once
from timeclerk.functions.dates import clock_time_text, iso_date, roc_date_text
from timeclerk.functions.joins import DEFAULT_BROADCAST_ROWS
from timeclerk.functions.text import blank_to_null, decimal_value, ustrip

ERRORS = "errors"
ERROR_TYPE = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType(), False), T.StructField("error", T.StringType())]), False
)

# Raw columns of a swipe record as a paged export yields them.
PUNCH_RAW_COLUMNS = ["seq_no", "emp_id", "account_id", "name", "punch_date", "punch_time"]
# Output columns of a valid swipe record.
PUNCH_COLUMNS = ["file", "sheet", "row_no", "seq_no", "emp_id", "account_id", "name", "punch_date", "punch_time"]
PUNCH_FIELDS = ["account_id", "punch_date", "punch_time", "seq_no"]

MAX_ID_LENGTH = 50
# Digits that are a whole number and fit a long, whatever they are: nearly every running number.
PLAIN_NUMBER = r"^[0-9]{1,18}$"


@dataclass(frozen=True)
class Rule:
    field: str
    message: Column  # null when the field passes


def with_errors(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `errors` array: one (field, error) struct per failing rule.

    The array is evaluated once per row, so the valid and rejected splits
    filter on the finished column instead of repeating every rule.  Only rows
    with a failing rule build one: Spark has no compiled code for `array_compact`.
    """
    items = [
        F.when(r.message.isNotNull(), F.struct(F.lit(r.field).alias("field"), r.message.alias("error")))
        for r in rules
    ]
    errs = F.array().cast(ERROR_TYPE)
    if items:
        errs = F.when(F.coalesce(*[r.message for r in rules]).isNotNull(), F.array_compact(F.array(*items))).otherwise(errs)
    return computed_once(df.withColumn(ERRORS, errs), [ERRORS])


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size(ERRORS) == 0)


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size(ERRORS) > 0)


def _required_id(raw: Column, field: str) -> Column:
    """Identifier of 1-50 characters before stripping, not blank after."""
    n = F.length(raw)
    return (
        F.when(raw.isNull(), F.lit(f"{field} is required"))
        .when((n < 1) | (n > MAX_ID_LENGTH), F.lit(f"{field} must have 1-{MAX_ID_LENGTH} characters"))
        .when(F.length(ustrip(raw)) == 0, F.lit(f"{field} is blank"))
    )


def punch_rules(date_text: Column, time_text: Column) -> list[Rule]:
    """Rules of a swipe record.

    The date and time must start with the shapes dddd-dd-dd and dd:dd:dd; a
    value with the right shape but an impossible calendar date or clock time
    fails with its own message.
    """
    acc = F.col("account_id")
    date10 = F.substring(date_text, 1, 10)
    hh = F.substring(time_text, 1, 2).cast("int")
    mi = F.substring(time_text, 4, 2).cast("int")
    ss = F.substring(time_text, 7, 2).cast("int")
    seq = F.col("seq_no")
    seq_num = decimal_value(seq)
    return [
        Rule("account_id", _required_id(acc, "account_id")),
        Rule(
            "punch_date",
            F.when(date_text.isNull(), F.lit("punch_date is required"))
            .when(~date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.lit("punch_date must look like YYYY-MM-DD"))
            .when(iso_date(date10).isNull(), F.lit("punch_date is not a calendar date")),
        ),
        Rule(
            "punch_time",
            F.when(time_text.isNull(), F.lit("punch_time is required"))
            .when(~time_text.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}"), F.lit("punch_time must look like HH:MM:SS"))
            .when((hh > 23) | (mi > 59) | (ss > 59), F.lit("punch_time is not a clock time")),
        ),
        Rule(
            "seq_no",
            F.when(seq.isNull() | seq.rlike(PLAIN_NUMBER) | (F.length(ustrip(seq)) == 0), F.lit(None).cast("string"))
            .when(seq_num.isNull(), F.lit("seq_no must be an integer"))
            .when(seq_num != F.floor(seq_num), F.lit("seq_no must be a whole number"))
            .when(seq_num.try_cast("bigint").isNull(), F.lit("seq_no is out of range")),
        ),
    ]


def check_punches(records: DataFrame, accept_hhmm: bool = False) -> DataFrame:
    """Swipe records of a paged export with normalized text and the `errors` array.

    Adds date_text and time_text (ROC dates and six-digit times normalized),
    then the typed outputs of a valid row: stripped account_id, punch_date as a
    date, punch_time as HH:MM:SS, seq_no as a long, blank emp_id and name as
    null.  Raw columns stay for error reports.
    """
    date_text = roc_date_text("punch_date")
    time_text = clock_time_text("punch_time", accept_hhmm)
    df = records.withColumns({"date_text": date_text, "time_text": time_text})
    df = with_errors(df, punch_rules(F.col("date_text"), F.col("time_text")))
    seq = decimal_value("seq_no")
    return df.withColumns(
        {
            "v_seq_no": seq.try_cast("bigint"),
            "v_emp_id": blank_to_null("emp_id"),
            "v_account_id": ustrip("account_id"),
            "v_name": blank_to_null("name"),
            "v_punch_date": iso_date(F.substring("date_text", 1, 10)),
            "v_punch_time": F.substring("time_text", 1, 8),
        }
    )


def typed_punches(checked: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The valid rows of `check_punches` in the swipe record layout."""
    return valid_rows(checked).select(
        "file",
        "sheet",
        "row_no",
        *[F.col(f"v_{c}").alias(c) for c in PUNCH_COLUMNS[3:]],
        *extra,
    )


def validate_punches(records: DataFrame, accept_hhmm: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Swipe rows that satisfy the record rules, cleaned and typed.  Repeats stay."""
    return typed_punches(check_punches(records, accept_hhmm), extra)


def raw_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def validation_errors(checked: DataFrame, raw_columns: Sequence[str] = PUNCH_RAW_COLUMNS) -> DataFrame:
    """One row per failed field of every rejected row, with the raw values as JSON."""
    return rejected_rows(checked).select(
        "file", "sheet", "row_no", F.explode(ERRORS).alias("e"), raw_json(raw_columns).alias("data")
    ).select("file", "sheet", "row_no", "e.field", "e.error", "data")


def validation_digest(checked: DataFrame, k: int = 10, order: Sequence[str] = ("file", "sheet_no", "row_no")) -> DataFrame:
    """The first `k` failed fields in source order, each with the exact number of failed fields in all.

    This is the one capped listing: only the sample is limited, the count
    (`total_errors`) is exact.  The top-k runs as a per-partition top-k
    followed by a merge of k rows per partition, never a full sort.
    """
    errors = rejected_rows(checked).select(
        *order, "sheet", F.posexplode(ERRORS).alias("pos", "e")
    ).select(*order, "sheet", "pos", "e.field", "e.error")
    total = checked.select(F.sum(F.size(ERRORS)).cast("bigint").alias("n")).scalar()
    return errors.orderBy(*order, "pos").limit(k).withColumn("total_errors", total).drop("pos")


def validation_summary(checked: DataFrame) -> DataFrame:
    """One row: rows checked, valid and rejected, failed fields, and success."""
    n_err = F.size(ERRORS)
    return checked.agg(
        F.count(F.lit(1)).alias("checked_count"),
        F.count_if(n_err == 0).alias("valid_count"),
        F.count_if(n_err > 0).alias("rejected_count"),
        F.coalesce(F.sum(n_err), F.lit(0)).cast("bigint").alias("error_count"),
    ).withColumn("success", F.col("rejected_count") == 0)


def _has_error(field: str) -> Column:
    return F.exists(ERRORS, lambda e: e.getField("field") == F.lit(field))


def rejects_by_file(checked: DataFrame, fields: Sequence[str] = PUNCH_FIELDS) -> DataFrame:
    """Per file and field: rows checked, valid and rejected, and rows failing the field.

    One aggregation per file, then each file's row is unfolded into one row
    per field, so the data is scanned and shuffled once.
    """
    n_err = F.size(ERRORS)
    per_file = checked.groupBy("file").agg(
        F.count(F.lit(1)).alias("checked_count"),
        F.count_if(n_err == 0).alias("valid_count"),
        F.count_if(n_err > 0).alias("rejected_count"),
        *[F.count_if(_has_error(f)).alias(f"_failed_{f}") for f in fields],
    )
    unfolded = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_failed_{f}").alias("failed_count")) for f in fields])
    )
    return per_file.select("file", "checked_count", "valid_count", "rejected_count", unfolded.alias("u")).select(
        "file", "u.field", "checked_count", "valid_count", "rejected_count", "u.failed_count"
    )


def validate_until_error(
    checked: DataFrame, order: Sequence[str] = ("sheet_no", "row_no"), broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per file, the valid rows before its first rejected row, and that row.

    The stop row of each file is found with one `min` over a struct of the
    ordering columns (no window, no sort of the data); the one-row-per-file
    result joins back to the valid rows.  It is derived from the whole checked
    table, so its size is left to adaptive execution, which broadcasts it from
    the measured size instead of computing it twice for an up-front count.
    """
    pos = F.struct(*[F.col(c) for c in order])
    stops = rejected_rows(checked).groupBy("file").agg(
        F.min(
            F.struct(
                pos.alias("pos"),
                F.col("sheet").alias("stop_sheet"),
                F.col("row_no").alias("stop_row_no"),
                F.array_join(F.array_sort(F.transform(ERRORS, lambda e: e.getField("field"))), ",").alias(
                    "stop_fields"
                ),
            )
        ).alias("stop")
    )
    valid = valid_rows(checked).withColumn("_pos", pos)
    joined = valid.join(stops, "file", "left")
    stop = F.col("stop")
    return joined.filter(stop.isNull() | (F.col("_pos") < stop.getField("pos"))).select(
        "file",
        "sheet",
        "row_no",
        *[F.col(f"v_{c}").alias(c) for c in PUNCH_COLUMNS[3:]],
        stop.getField("stop_sheet").alias("stop_sheet"),
        stop.getField("stop_row_no").alias("stop_row_no"),
        stop.getField("stop_fields").alias("stop_fields"),
    )


def custom_rule(predicate: Column | Callable, message: str, columns: Sequence[str] = ()) -> Rule:
    """A caller's check recorded under the field name `custom`.

    `predicate` is a boolean Column, or a function from pandas Series (one per
    name in `columns`) to a boolean Series that runs as an Arrow-batched pandas
    UDF.  A null result counts as a failure.
    """
    if not isinstance(predicate, Column):
        fn = predicate

        @F.pandas_udf(T.BooleanType())
        def _check(*series):
            return fn(*series)

        predicate = _check(*[F.col(c) for c in columns])
    return Rule("custom", F.when(~F.coalesce(predicate, F.lit(False)), F.lit(message)))


def validate_custom(df: DataFrame, predicate: Column | Callable, message: str, columns: Sequence[str] = ()) -> DataFrame:
    """Rows with the `errors` array of a caller's predicate; failures are not capped."""
    return with_errors(df, [custom_rule(predicate, message, columns)])


def not_null_check(df: DataFrame, field: str) -> Column:
    """False when the column is absent, null, or NaN for a float column."""
    if field not in df.columns:
        return F.lit(False)
    c = F.col(field)
    if isinstance(df.schema[field].dataType, (T.FloatType, T.DoubleType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def in_range_check(df: DataFrame, field: str, lo, hi, value: Column | None = None) -> Column:
    """True when the value is missing (null, NaN, absent) or lies in [lo, hi]."""
    if value is None:
        if field not in df.columns:
            return F.lit(True)
        value = F.col(field)
        if isinstance(df.schema[field].dataType, (T.FloatType, T.DoubleType)):
            return value.isNull() | F.isnan(value) | value.between(lo, hi)
    return value.isNull() | value.between(lo, hi)


def chain_counts(df: DataFrame, stages: Sequence[Column]) -> DataFrame:
    """Counts of a validation chain in which each stage sees the survivors of the last.

    Each stage is a boolean pass column over the same rows.  The first failing
    stage of every row is computed in one projection and counted in one
    aggregation, giving the same counts as running the stages one after
    another.  Only stages that received at least one row are reported.
    """
    first_fail = F.coalesce(
        *[F.when(~F.coalesce(ok, F.lit(False)), F.lit(i + 1)) for i, ok in enumerate(stages)], F.lit(None).cast("int")
    )
    ff = df.select(first_fail.alias("ff"))
    aggs = []
    for k in range(1, len(stages) + 1):
        reached = F.col("ff").isNull() | (F.col("ff") >= k)
        aggs += [
            F.count_if(reached).alias(f"in_{k}"),
            F.count_if(F.col("ff").isNull() | (F.col("ff") > k)).alias(f"ok_{k}"),
            F.count_if(F.col("ff") == k).alias(f"bad_{k}"),
        ]
    counts = ff.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("stage"),
                    F.col(f"in_{k}").alias("input_count"),
                    F.col(f"ok_{k}").alias("valid_count"),
                    F.col(f"bad_{k}").alias("rejected_count"),
                )
                for k in range(1, len(stages) + 1)
            ]
        )
    )
    return counts.select(rows.alias("s")).select("s.*").filter(F.col("input_count") > 0)


# ---------------------------------------------------------------- roster and drivers


def check_roster(table: DataFrame) -> DataFrame:
    """Roster lines with the `errors` array: account and class of 1-50 characters, not blank."""
    df = with_errors(
        table,
        [
            Rule("account_id", _required_id(F.col("account_id"), "account_id")),
            Rule("shift_class", _required_id(F.col("shift_class"), "shift_class")),
        ],
    )
    return df


def validate_roster(table: DataFrame) -> DataFrame:
    """Valid roster lines with account and class stripped; blank optional cells become null."""
    return valid_rows(check_roster(table)).select(
        "file",
        "sheet",
        "row_no",
        ustrip("account_id").alias("account_id"),
        blank_to_null("emp_id").alias("emp_id"),
        blank_to_null("name").alias("name"),
        ustrip("shift_class").alias("shift_class"),
        blank_to_null("shift_id").alias("shift_id"),
    )


def check_integrated(rows: DataFrame) -> DataFrame:
    """Integrated day rows with the `errors` array: account of 1-50 characters and a date are required."""
    return with_errors(
        rows,
        [
            Rule("account_id", _required_id(F.col("account_id"), "account_id")),
            Rule("punch_date", F.when(F.col("punch_date").isNull(), F.lit("punch_date is required"))),
        ],
    )


def check_night_meal(rows: DataFrame) -> DataFrame:
    """Night-meal rows with the `errors` array: class, account and a date in range are required."""
    return with_errors(
        rows,
        [
            Rule("shift_class", _required_id(F.col("shift_class"), "shift_class")),
            Rule("account_id", _required_id(F.col("account_id"), "account_id")),
            Rule("month", F.when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), F.lit("month must be 1-12"))),
            Rule("day", F.when(~F.coalesce(F.col("day").between(1, 31), F.lit(False)), F.lit("day must be 1-31"))),
        ],
    )


def validate_drivers(listing: DataFrame) -> DataFrame:
    """Valid driver-list lines: account present and not blank; the driver flag defaults to true."""
    acc = F.col("account_id")
    ok = acc.isNotNull() & (F.length(ustrip(acc)) > 0)
    flag = F.coalesce(F.col("is_driver"), F.lit(True)) if "is_driver" in listing.columns else F.lit(True)
    return listing.filter(ok).select(
        ustrip(acc).alias("account_id"),
        blank_to_null("emp_id").alias("emp_id"),
        blank_to_null("name").alias("name"),
        flag.alias("is_driver"),
    )
