"""CSV files whose lines may be unreadable: every good row is kept, every bad line set aside.

Nightly exports hold cut-off lines, notes of the export tool and second headers.
Spark's CSV parser guesses a value for some of these, so each line is checked as
a whole first: it must consist of exactly the declared fields, with every opened
quote closed right before a comma or the end. Each field must then fit its type.
A line that fails is returned unchanged with the reason.

Files are read line by line, so large ones are split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import parse_iso_date
from churnlens.sources.store import publish_table, read_table_version

# One field behind its comma: quoted, with inner quotes doubled, or plain up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# Spark's CSV source leaves out each file's header and blank lines. With a separator
# that no text holds, and no quotes, it hands over the other lines as they are.
_LINE_OPTIONS = {
    "header": "true",
    "sep": "\u0000\u0001\u0000",
    "quote": "",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

FILE_COLUMN, LINE_COLUMN, REASON_COLUMN = "file_name", "bad_line", "reason"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)``: all lines of CSV files but their headers and blank lines.

    ``path`` holds one folder ``file_name=<name>`` for each file, as exports land.
    """
    return spark.read.options(**_LINE_OPTIONS).schema("line string, file_name string").csv(path).select(FILE_COLUMN, "line")


def _typed(text: Column, kind: T.DataType) -> Column:
    """A field's value, or NULL where the text does not fit the type."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return parse_iso_date(text)
    if isinstance(kind, T.TimestampType):
        return F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.concat(text, F.lit("Z")).try_cast(kind))
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(kind))


def parse_csv_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per line: the schema's columns, or NULLs with ``bad_line`` and ``reason``.

    An unquoted empty field is NULL, a quoted one empty text. Numbers are digits
    only, dates ``YYYY-MM-DD`` and times UTC as ``YYYY-MM-DD HH:MM:SS``.
    """
    n, led = len(schema), F.concat(F.lit(","), F.col("line"))
    whole = led.rlike(rf"^(?:{_FIELD}){{{n}}}\z")
    raw = F.when(whole, F.regexp_extract_all(led, F.lit(_FIELD), 1))
    inner = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    texts = F.transform(raw, lambda x: F.when(x.startswith('"'), inner(x)).when(x != "", x))
    split = lines.withColumn("_texts", texts)
    values = {f.name: _typed(F.col("_texts")[i], f.dataType) for i, f in enumerate(schema)}
    misfits = [
        F.when(F.col("_texts")[i].isNotNull() & values[f.name].isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}"))
        for i, f in enumerate(schema)
    ]
    closed = F.col("line").rlike(rf"^(?:{_FIELD[1:]}(?:,|\z))*+\z")
    reason = F.when(
        F.col("_texts").isNull(), F.when(closed, F.lit(f"not {n} fields")).otherwise(F.lit("quote not closed"))
    ).otherwise(F.coalesce(*misfits))
    judged = split.withColumn(REASON_COLUMN, reason)
    good = F.col(REASON_COLUMN).isNull()
    return judged.select(
        FILE_COLUMN,
        *[F.when(good, value).alias(name) for name, value in values.items()],
        F.when(~good, F.col("line")).alias(LINE_COLUMN),
        REASON_COLUMN,
    )


def ingest_csv_files(spark: SparkSession, path: str, schema: T.StructType, table_dir: str) -> DataFrame:
    """Ingest CSV files into a table with the good rows and a quarantine of the bad lines.

    Both are folders of one committed version, ``readable=true`` and
    ``readable=false``, and so appear together. The lines of each file are counted
    again in the files, and must equal its good rows and bad lines; the counts are
    published beside the table. Returns all rows, the quarantined lines included.
    """
    parsed = parse_csv_lines(read_csv_lines(spark, path), schema)
    rows = parsed.withColumn("readable", F.col(REASON_COLUMN).isNull())
    stored = read_table_version(spark, table_dir, publish_table(rows, table_dir, partition_by=["readable"]))
    counts = stored.groupBy(FILE_COLUMN).agg(
        F.count_if("readable").alias("n_good"), F.count_if(~F.col("readable")).alias("n_bad")
    )
    lines = read_csv_lines(spark, path).groupBy(FILE_COLUMN).agg(F.count("*").alias("n_lines"))
    counts_dir = f"{table_dir}/counts"
    checked = lines.join(counts, FILE_COLUMN, "full").na.fill(0)
    checked = read_table_version(spark, counts_dir, publish_table(checked, counts_dir))
    wrong = checked.where("n_lines != n_good + n_bad").first()
    if wrong:
        raise ValueError(f"{wrong[FILE_COLUMN]} has {wrong.n_lines} lines, but {wrong.n_good} rows and {wrong.n_bad} bad lines came in")
    return stored.select(FILE_COLUMN, *schema.fieldNames(), LINE_COLUMN, REASON_COLUMN)
