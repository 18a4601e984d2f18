"""Survey files with awkward text; the records are made up for the test."""

from __future__ import annotations

import csv
import decimal
import io

import pytest

from subscope.plans.survey_files import load_survey_files

HEADER = ["user_id", "cord_status", "segment_name", "female", "age", "contact_email"]
ROWS = [
    ["u1", " Cord Cutter ", 'say "hi", twice', "1", "34.50", "zoë@post.example"],
    ["u2", "two\nlines\n\nand more", "🎬\ttab", "0", "7.00", "a,b"],
    ["u2", "two\nlines\n\nand more", "🎬\ttab", "0", "7.00", "a,b"],
    ["u3", "", "  ", "", " ", ""],
]
BROKEN = [["u4", "too", "few"], ["u5", "", "", "1", "2.00", "x", "too many"], ["u6", "", "", "one", "2.00", ""]]


@pytest.mark.parametrize("sep", [",", "\t"])
def test_awkward_records(spark, scratch, sep):
    for name, rows in (("a", ROWS[:2] + BROKEN), ("b", ROWS[2:]), ("empty", [])):
        text = io.StringIO()
        csv.writer(text, delimiter=sep, lineterminator="\n").writerows([HEADER, *rows])
        with open(f"{scratch}/{name}.txt", "w", encoding="utf-8") as out:
            out.write(text.getvalue())
    load_survey_files(spark, f"{scratch}/*.txt", f"{scratch}/table", f"{scratch}/broken", sep)
    found = sorted(map(tuple, spark.read.parquet(f"{scratch}/table").collect()))
    assert found == sorted(
        tuple(v if v.strip() else None for v in r[:3])
        + ((int(r[3]), decimal.Decimal(r[4]), r[5]) if r[3] else (None, None, None))
        for r in ROWS
    )
    broken = [r.record for r in spark.read.parquet(f"{scratch}/broken").collect()]
    assert sorted(r[:2] for r in broken) == ["u4", "u5", "u6"]
