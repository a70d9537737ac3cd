"""Dates of the raw exports in the types that later steps need, row by row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_PARAMS
from churnlens.functions import days_between

_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def parse_timestamp(text: str) -> Column:
    """A date or a date and time in UTC as a timestamp; NULL for anything else, such as ``NA``."""
    trimmed = F.trim(text)
    full = F.when(F.length(trimmed) == 10, F.concat(trimmed, F.lit(" 00:00:00"))).otherwise(trimmed)
    return F.when(trimmed.rlike(_TIME_TEXT), F.concat(full, F.lit("+00:00")).try_cast("timestamp"))


def subscription_timestamps(subscriptions: DataFrame) -> DataFrame:
    """All subscription rows with ``renewal_at`` and ``payment_at`` as timestamps."""
    return subscriptions.withColumns(
        {"renewal_at": parse_timestamp("renewal_date"), "payment_at": parse_timestamp("payment_date")}
    )


def complaint_date_parts(complaints: DataFrame, as_of: dt.date = DEFAULT_PARAMS.as_of) -> DataFrame:
    """All complaint rows with year, month, day and age in days of their date."""
    return complaints.withColumns(
        {
            "year": F.year("complaint_date"),
            "month": F.month("complaint_date"),
            "day": F.dayofmonth("complaint_date"),
            "recency_days": days_between(F.lit(as_of), "complaint_date"),
        }
    )
