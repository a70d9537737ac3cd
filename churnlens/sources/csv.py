"""Reading CSV exports with a declared schema.

The raw exports of the business are CSV files with a header line. Reading them
with the table's declared schema avoids the extra pass of type inference and
keeps money and date text exactly as exported: ``NA`` stays text, an
unquoted empty field is NULL and a quoted empty field is empty text. Quoted
fields may hold commas, doubled quotes and tabs, and line breaks where a table
has free text. The reader takes ``"`` as both quote and escape character and
keeps leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.sources.raw import SCHEMAS

# Raw tables whose text columns people write freely, line breaks included.
FREE_TEXT_TABLES = frozenset({"complaints"})

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # The parser hands an unquoted empty field over as ``nullValue`` and a quoted
    # empty field as ``emptyValue``. A NUL character, which text never holds,
    # keeps the two apart: the first becomes NULL, the second empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_csv_export(
    spark: SparkSession, path: str, schema: T.StructType | str | None, multi_line: bool | None = None
) -> DataFrame:
    """Read a CSV export with a declared schema: a StructType, a DDL string or a raw table name.

    With ``multi_line``, quoted fields may hold line breaks and each file is
    read by one task, so large exports should come as many files. Without it,
    Spark splits large files. By default, only the raw tables that have no free
    text are read without it. ``schema=None`` infers the types from the data
    instead, at the cost of an extra pass over the files; production jobs
    declare their schemas.
    """
    if multi_line is None:
        multi_line = schema not in SCHEMAS or schema in FREE_TEXT_TABLES if isinstance(schema, str) else True
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    if isinstance(schema, str) and schema in SCHEMAS:
        schema = SCHEMAS[schema]
    return reader.schema(schema).csv(path)
