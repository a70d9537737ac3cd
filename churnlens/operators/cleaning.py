"""Row cleaning: exact repeats, empty rows and zero-filling.

``drop_repeated_rows`` groups on every column; Spark aggregates partially on
the map side first, so even a group holding a large share of the table is
collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (NULLs compare equal).

    Spark deduplicates partially inside each task before shuffling on all
    columns, so copies collapse where they are read.
    """
    return df.dropDuplicates()


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows whose every column is NULL."""
    return df.na.drop(how="all")


def clean_rows(df: DataFrame) -> DataFrame:
    """The cleaning of the churn jobs: drop repeated rows, then all-NULL rows."""
    return drop_empty_rows(drop_repeated_rows(df))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and f.name not in excluded
    ]


def fill_zero(df: DataFrame, exclude=()) -> DataFrame:
    """Replace NULL by 0 in numeric columns; text, dates and ``exclude`` stay as they are."""
    cols = numeric_columns(df, exclude)
    return df.na.fill(0, subset=cols) if cols else df
