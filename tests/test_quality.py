"""Record rules on odd values, the rule variants, and the valid + rejected = checked law.

Accounts and values are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.sheets import number, punch_export, swipe, text
from timeclerk.operators import quality
from timeclerk.sources import sheets

ODD = [
    swipe("1", "\tA1　", "1140210", "073251"),  # tab and ideographic space around the account
    swipe("2", "a1", "2025-02-10", "07:32:51"),  # lower case is kept
    swipe("3", "A" * 51, "1140210", "073251"),  # over-long placeholder
    swipe("4", "A1", "1140230", "073251"),  # 2025-02-30 has the right shape but is no date
    swipe("5", "A1", "1140210", "243000"),  # hour 24
    swipe("6", "A1", "1140210", "075960"),  # second 60
    swipe("7", "A1", "1140210", "073251", card=" ", name="　"),  # blank optional cells
    swipe("8", "A1", None, None),  # empty date and time
    swipe("9.5", "A1", "1140210", "073251"),  # fractional running number
    swipe("10", "A1", "2025-02-10T07", "07:32:51 extra"),  # prefixes are what count
]


def _checked(spark, records=ODD):
    return quality.check_punches(sheets.scan_paged_export(punch_export(spark, records))).cache()


def test_odd_values(spark):
    checked = _checked(spark)
    errors = {(r.row_no - 6, r.field): r.error for r in quality.validation_errors(checked).collect()}
    assert errors == {
        (3, "account_id"): "account_id must have 1-50 characters",
        (4, "punch_date"): "punch_date is not a calendar date",
        (5, "punch_time"): "punch_time is not a clock time",
        (6, "punch_time"): "punch_time is not a clock time",
        (8, "punch_date"): "punch_date is required",
        (8, "punch_time"): "punch_time is required",
        (9, "seq_no"): "seq_no must be a whole number",
    }
    valid = {r.seq_no: r for r in quality.typed_punches(checked).collect()}
    assert valid[1].account_id == "A1" and valid[2].account_id == "a1"
    assert valid[7].emp_id is None and valid[7].name is None
    assert (valid[10].punch_date, valid[10].punch_time) == (dt.date(2025, 2, 10), "07:32:51")
    summary = quality.validation_summary(checked).first()
    assert (summary.checked_count, summary.valid_count, summary.rejected_count, summary.error_count) == (10, 4, 6, 7)


def test_running_numbers_at_the_limits_of_a_long(spark):
    numbers = ["0" * 17 + "1", "9" * 18, "9223372036854775807", "9223372036854775808", "+7", "7.0"]
    checked = _checked(spark, [swipe(n, "A1", "1140210", "073251") for n in numbers])
    found = {r.seq_no: (r.v_seq_no, [e.error for e in r.errors]) for r in checked.collect()}
    assert found == {
        numbers[0]: (1, []), numbers[1]: (10**18 - 1, []), numbers[2]: (2**63 - 1, []),
        numbers[3]: (None, ["seq_no is out of range"]), "+7": (7, []), "7.0": (7, []),
    }


def test_rejects_by_file_and_until_error(spark):
    checked = _checked(spark)
    per_field = {r.field: r for r in quality.rejects_by_file(checked).collect()}
    assert per_field["punch_time"].failed_count == 3 and per_field["seq_no"].failed_count == 1
    assert {r.checked_count for r in per_field.values()} == {10}
    until = quality.validate_until_error(checked).collect()
    assert sorted(r.seq_no for r in until) == [1, 2]
    assert {(r.stop_row_no, r.stop_fields) for r in until} == {(9, "account_id")}


def test_chain_counts(spark):
    checked = _checked(spark)
    seq = quality.decimal_value("seq_no")
    stages = [quality.not_null_check(checked, "account_id"), quality.in_range_check(checked, "seq_no", 1, 5, value=seq),
              F.size(quality.ERRORS) == 0]
    got = [tuple(r) for r in quality.chain_counts(checked, stages).orderBy("stage").collect()]
    assert got == [(1, 10, 10, 0), (2, 10, 5, 5), (3, 5, 2, 3)]


def test_chain_stops_when_a_stage_leaves_nothing(spark):
    checked = _checked(spark)
    stages = [F.lit(False), F.lit(True)]
    assert [tuple(r) for r in quality.chain_counts(checked, stages).collect()] == [(1, 10, 0, 10)]


def test_not_null_and_in_range(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), ""), (None, None)], "v double, s string")
    assert [r[0] for r in df.select(quality.not_null_check(df, "v")).collect()] == [True, False, False]
    assert [r[0] for r in df.select(quality.not_null_check(df, "s")).collect()] == [True, True, False]
    assert [r[0] for r in df.select(quality.not_null_check(df, "absent")).collect()] == [False] * 3
    assert [r[0] for r in df.select(quality.in_range_check(df, "v", 2, 3)).collect()] == [False, True, True]
    assert [r[0] for r in df.select(quality.in_range_check(df, "absent", 2, 3)).collect()] == [True] * 3


def test_custom_rule_column_and_pandas(spark):
    df = spark.createDataFrame([("進",), ("出",), ("?",), (None,)], "direction string")
    by_column = quality.validate_custom(df, F.col("direction").isin("進", "出"), "unknown direction")
    assert [r[0] for r in by_column.select(F.size(quality.ERRORS)).collect()] == [0, 0, 1, 1]
    by_pandas = quality.validate_custom(df, lambda s: s.isin(["進", "出"]), "unknown direction", ["direction"])
    errs = by_pandas.select(F.get(quality.ERRORS, 0).getField("field").alias("f")).collect()
    assert [r.f for r in errs] == [None, None, "custom", "custom"]


def test_custom_rule_keeps_awkward_column_names(spark):
    df = spark.createDataFrame([(1, "x"), (5, None)], "`gate.no` int, `note``s` string")
    out = quality.validate_custom(df, F.col("`gate.no`") < 3, "gate out of range")
    assert out.columns == ["gate.no", "note`s", quality.ERRORS]
    rows = out.collect()
    assert [(r[0], r[1], len(r[2])) for r in rows] == [(1, "x", 0), (5, None, 1)]
    assert [r[0] for r in quality.valid_rows(out).collect()] == [1]


def test_roster_and_driver_rules(spark):
    table = spark.createDataFrame(
        [("f", "s", 2, " 日班 ", "C1", "甲", " A1", "S1"), ("f", "s", 3, "", "C2", "乙", "A2", None),
         ("f", "s", 4, "夜班", " ", " ", "A3", " ")],
        "file string, sheet string, row_no long, shift_class string, emp_id string, name string, account_id string, "
        "shift_id string",
    )
    got = quality.validate_roster(table).collect()
    assert [(r.account_id, r.shift_class, r.emp_id, r.shift_id) for r in got] == [("A1", "日班", "C1", "S1"),
                                                                                 ("A3", "夜班", None, None)]
    listing = spark.createDataFrame([(" A1 ", "", "甲"), ("　", "C2", "乙"), (None, "C3", None)],
                                    "account_id string, emp_id string, name string")
    assert [tuple(r) for r in quality.validate_drivers(listing).collect()] == [("A1", None, "甲", True)]


cell_text = st.one_of(
    st.none(),
    st.sampled_from(["1140210", "2025-02-10", "114/02/10", "1140232", "073251", "73251", "07:32:51", "0830", "250101",
                     " ", "　A1", "A1", "a" * 51, ""]),
    st.text(alphabet="0123456789-:/ A\t", max_size=12),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(cell_text, cell_text, cell_text), min_size=1, max_size=12))
def test_valid_plus_rejected_equals_checked(spark, rows):
    records = [[number(str(i + 1)), None, text(a), None, None, text(d), text(t)] for i, (a, d, t) in enumerate(rows)]
    checked = quality.check_punches(sheets.scan_paged_export(punch_export(spark, records)))
    s = quality.validation_summary(checked).first()
    assert s.valid_count + s.rejected_count == s.checked_count == len(rows)
    assert quality.typed_punches(checked).count() == s.valid_count
    assert quality.validation_errors(checked).count() == s.error_count


def test_digest_caps_the_sample_not_the_count(spark):
    checked = _checked(spark)
    digest = quality.validation_digest(checked, k=3).collect()
    assert len(digest) == 3 and {r.total_errors for r in digest} == {7}
    assert [r.row_no for r in digest] == sorted(r.row_no for r in digest)


def test_integrated_and_night_meal_rules(spark):
    rows = spark.createDataFrame([("A1", dt.date(2025, 1, 1), "Day", 1, 1), (" ", None, None, 13, 0)],
                                 "account_id string, punch_date date, shift_class string, month int, day int")
    got = [sorted(e.field for e in r.errors) for r in quality.check_integrated(rows).collect()]
    assert got == [[], ["account_id", "punch_date"]]
    got = [sorted(e.field for e in r.errors) for r in quality.check_night_meal(rows).collect()]
    assert got == [[], ["account_id", "day", "month", "shift_class"]]
