"""Persons behind accounts, missed workdays, and swipes that two exports repeat. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from timeclerk.operators import persons, punches

PAIRS = "account_id string, emp_id string"


def brute_persons(pairs: list[tuple]) -> dict[str, str]:
    """Merge accounts that share a card until nothing changes."""
    label = {account: account for account, _ in pairs}
    changed = True
    while changed:
        changed = False
        for one, card in pairs:
            for other, same in pairs:
                if card is not None and card == same and label[other] < label[one]:
                    label[one], changed = label[other], True
    return label


def test_accounts_linked_by_cards_are_one_person(spark):
    rng = random.Random(3)
    chain = [(f"B{i:02}", f"C{i + step}") for i in range(40) for step in (0, 1)]  # each card links two neighbours
    pairs = chain + [(f"A{rng.randrange(40)}", rng.choice([None, f"E{rng.randrange(25)}"])) for _ in range(60)]
    parts = [spark.createDataFrame(pairs[i::3], PAIRS) for i in range(3)]
    rows = {r.account_id: r for r in persons.person_accounts(parts[:2], parts[2].unionByName(parts[2])).collect()}
    expected = brute_persons(pairs)
    assert {account: row.person_id for account, row in rows.items()} == expected
    rostered = {account for account, _ in pairs[2::3]}
    for account, row in rows.items():
        own = {a for a, person in expected.items() if person == expected[account]}
        assert (row.account_count, row.card_count) == (len(own), len({card for a, card in pairs if a in own and card}))
        assert (row.is_rostered, row.person_rostered) == (account in rostered, bool(own & rostered))


def test_absences_are_days_without_swipes_or_leave(spark):
    def day(month, number):
        return dt.date(2025, month, number)

    lines = spark.createDataFrame([("A1", "E1"), ("A2", "E1"), ("A3", "E2"), ("A4", None)], PAIRS)
    swipes = [("E1", day(1, 29)), ("E1", day(1, 29)), ("E1", day(2, 1)), ("E1", day(2, 3)), (None, day(1, 27)), ("E9", day(2, 5))]
    leave = [("E1", day(1, 29)), ("E1", day(1, 30)), ("E2", day(2, 4)), ("E2", day(2, 4)), ("E2", day(2, 2))]
    found = persons.unexplained_absences(
        lines, spark.createDataFrame(swipes, "emp_id string, punch_date date"), spark.createDataFrame(leave, "emp_id string, date date"),
        (F.lit(day(1, 27)), F.lit(day(2, 5))), holidays=[day(1, 28)],
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("E1", day(1, 1), 3, 1, 1, 1, "31"), ("E1", day(2, 1), 3, 1, 0, 2, "04, 05"),
        ("E2", day(1, 1), 4, 0, 0, 4, "27, 29, 30, 31"), ("E2", day(2, 1), 3, 0, 1, 2, "03, 05"),
    ]


def test_overlapping_exports_repeat_no_swipe(spark):
    day = dt.date(2025, 2, 10)
    rows = [("A", day, "08:00:00", "one"), ("A", day, "08:00:00", "two"), ("A", day, "17:00:00", "one"), ("A", day, "17:00:00", "one"), ("A", day, "17:00:00", "two")]
    valid = spark.createDataFrame(rows, "account_id string, punch_date date, punch_time string, file string")
    merged = punches.day_time_counts(valid, merge_exports=True).first()
    assert [tuple(pair) for pair in merged.time_counts] == [("08:00:00", 1), ("17:00:00", 2)] and merged.punch_count == 3
