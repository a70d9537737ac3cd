"""Reading CSV exports: declared types, NULL versus empty text, quoted multi-line fields."""

from __future__ import annotations

import datetime as dt
import tempfile

from churnlens.sources import read_csv_export

# Made-up export text for the test: comments with commas, doubled quotes,
# line breaks, tabs, padding and non-Latin characters.
EXPORT = (
    '"id","comment","day","amount"\n'
    '"1",,"2019-01-31","12.25"\n'
    '"2","","2019-02-01",\n'
    '"3","said ""late"", twice","2019-02-02","NA"\n'
    '"4","line one\nline two\r\nend","2019-02-03","0"\n'
    '"5","  padded\t ",,"-4.50"\n'
    '"6","日本語 ümlaut","2019-02-05","7"\n'
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(f"{folder}/export.csv", "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return folder


def test_declared_schema_keeps_text_exact(spark):
    folder = _write(EXPORT)
    rows = read_csv_export(spark, folder, "id long, comment string, day date, amount string").orderBy("id").collect()
    assert [r["comment"] for r in rows] == [
        None, "", 'said "late", twice', "line one\nline two\r\nend", "  padded\t ", "日本語 ümlaut"
    ]
    assert rows[0]["day"] == dt.date(2019, 1, 31) and rows[4]["day"] is None
    assert [r["amount"] for r in rows] == ["12.25", None, "NA", "0", "-4.50", "7"]


def test_inferred_schema_reads_the_same_rows(spark):
    folder = _write(EXPORT)
    inferred = read_csv_export(spark, folder, None)
    assert inferred.count() == 6
    assert inferred.schema["id"].dataType.simpleString() in ("int", "bigint")
