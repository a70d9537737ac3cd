"""Unreadable CSV lines are set aside, and everything else arrives as written."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import types as T

from churnlens.sources.csv_lines import ingest_csv_files, parse_csv_lines, read_csv_lines

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("note", T.StringType()), T.StructField("at", T.TimestampType())]
)
LONG = 'say ""yes"", please. ' * 20_000

# Lines made up for the test, with the expected values or a word of the reason.
CASES = {
    '1,2019-07-01,"a, ""b"" c",2019-07-02 10:00:00': (1, dt.date(2019, 7, 1), 'a, "b" c', 10),
    '"2",,,': (2, None, None, None),
    '3,,"",': (3, None, "", None),
    '4,, plain "text" ,': (4, None, ' plain "text" ', None),
    f'5,,"{LONG}",': (5, None, LONG.replace('""', '"'), None),
    ",,,": (None, None, None, None),
    "6,,a,b,": "not 4 fields",
    "7,": "not 4 fields",
    '8,,"a"b,': "quote",
    '9,,"never closed,': "quote",
    '10,,"odd"",': "quote",
    "-11,,,": "id",
    "12.0,,,": "id",
    "99999999999999999999,,,": "id",
    '"",,,': "id",
    "13,2019-02-30,,": "day",
    "14,01/07/2019,,": "day",
    "15,,,2019-07-02T10:00:00": "at",
    "16,,,2019-07-02 25:00:00": "at",
    "id,day,note,at": "id",
    "-- 12 rows exported --": "not 4 fields",
}


def test_lines_by_the_rules(spark):
    lines = spark.createDataFrame([("f", line) for line in CASES], "file_name string, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    found = parse_csv_lines(lines, SCHEMA).selectExpr("*", "unix_seconds(at) % 86400 / 3600 as hour").collect()
    spark.conf.unset("spark.sql.session.timeZone")
    for row, (line, expected) in zip(found, CASES.items()):
        if isinstance(expected, str):
            assert row.bad_line == line and expected in row.reason and (row.id, row.day, row.note, row.at) == (None,) * 4
        else:
            assert (row.id, row.day, row.note, row.hour, row.bad_line) == (*expected, None), line[:80]


def test_files_with_headers_and_blank_lines(spark):
    root = tempfile.mkdtemp(prefix="lines-test-")
    header, kept = "id,day,note,at", ["1,,x,", "1,,x,", "id,day,note,at", "\t2,,,"]
    for name in ("a.csv", "b.csv"):
        text = "\n".join([header, kept[0], "", "  ", *kept[1:]])
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{root}/in/file_name={name}")
    rows = ingest_csv_files(spark, f"{root}/in", SCHEMA, f"{root}/out").collect()
    assert sorted((r.file_name, r.bad_line or "") for r in rows) == [
        (name, line) for name in ("a.csv", "b.csv") for line in ("", "", "\t2,,,", "id,day,note,at")
    ]
    assert read_csv_lines(spark, f"{root}/in").count() == 8
