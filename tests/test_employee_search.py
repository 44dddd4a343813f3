"""Searches through the stored employee index, against a plain scan. All people are made up."""

from __future__ import annotations

import os

from timeclerk.operators.employee_search import employee_index, find_employees
from timeclerk.plans import jobs
from timeclerk.sinks.tables import Tables, read_table

PEOPLE = [
    ("E001", "A0001", "Ann Lee", "Day"), ("E001", "A0001", "Ann Lee", "Late"), ("E010", "A0010", "安娜", "日班"), (None, "A0009", None, None),
    ("e100", "B%_1", "banana ana", "Day"), (None, "x", None, None), (None, None, None, None), ("E002", "A0002", "ÄÖ  ü", "Day"),
]
TERMS = ["", "a", "A0", "an", "ann", "ANA", "anana", "a0001 ann", "001", "e001 a0001 ann lee day", "%_", "b%_", "安", "安娜 日", "äö  Ü", "zzz", "aan", "lee late", "y", " ", "x", "xx"]


def _found(people, term):
    return sorted((p for p in people if term.lower() in " ".join(v for v in p if v is not None).lower()), key=str)


def test_index_finds_what_a_scan_finds(spark, scratch_dir):
    people = spark.createDataFrame(PEOPLE + PEOPLE[:3], "emp_id string, account_id string, name string, shift_class string")
    with Tables(spark, scratch_dir) as stored:
        stored.replace(jobs.INTEGRATED_TABLE, people)
    assert jobs.index_employees(spark, scratch_dir) > len(PEOPLE)
    index = read_table(spark, os.path.join(scratch_dir, jobs.EMPLOYEE_INDEX))
    for term in TERMS:
        assert sorted(map(tuple, find_employees(index, term).collect()), key=str) == _found(PEOPLE, term), term
    assert "EqualTo(piece,ann)" in find_employees(index, "ann")._jdf.queryExecution().toString()


def test_index_of_nobody(spark):
    index = employee_index(spark.createDataFrame([], "emp_id string, account_id string, name string, shift_class string"))
    assert [find_employees(index, term).count() for term in ("", "a", "ann")] == [0, 0, 0]
