"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and work under ANSI mode: text that does not parse becomes
NULL through a pattern check plus ``try_cast`` instead of raising.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_TYPE = T.DecimalType(18, 2)

# An optionally signed decimal number with a point as separator ("12.25",
# "-4.50", "0"). A decimal comma, "NA" or other text does not match.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A calendar date written as YYYY-MM-DD; invalid days still fail the cast.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: str | Column) -> Column:
    """Money text to DECIMAL(18,2); NULL unless the trimmed text is a point decimal."""
    text = F.trim(_col(c))
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY_TYPE))


def is_money_text(c: str | Column) -> Column:
    """True when the text parses as money (see ``parse_money``)."""
    return F.trim(_col(c)).rlike(MONEY_PATTERN)


def parse_iso_date(c: str | Column) -> Column:
    """YYYY-MM-DD text to DATE; anything else (NA, malformed, impossible days) is NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast(T.DateType()))


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def equals_flag(c: str | Column, value) -> Column:
    """1 where the column equals ``value`` exactly, else 0 (NULL gives 0)."""
    return flag(_col(c) == F.lit(value))


def coverage_end(end: str | Column, renewal: str | Column, months: str | Column) -> Column:
    """The last covered day of a subscription.

    Without a renewal the contract ends on its end date. A renewal extends the
    coverage by the plan's duration in calendar months, clamping to the month's
    last day; a renewal on an unknown duration gives NULL, not the end date.
    """
    renewal = _col(renewal)
    return F.when(renewal.isNull(), _col(end)).otherwise(F.add_months(renewal, _col(months)))


def churn_label(coverage: str | Column, cutoff: dt.date) -> Column:
    """0 when coverage runs strictly past the cutoff, else 1 (NULL coverage is churn)."""
    return F.when(_col(coverage) > F.lit(cutoff), F.lit(0)).otherwise(F.lit(1))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier))


def epoch_seconds(date_col: str | Column) -> Column:
    """Seconds from the epoch to UTC midnight of a date, as a 64-bit integer.

    Computed from the day number, so it does not depend on the session time
    zone and does not overflow past 2038.
    """
    return F.unix_date(_col(date_col)).cast(T.LongType()) * F.lit(_SECONDS_PER_DAY)


def date_from_epoch_seconds(seconds: str | Column) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    days = F.floor(_col(seconds) / F.lit(_SECONDS_PER_DAY)).cast(T.IntegerType())
    return F.date_from_unix_date(days)


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def quarter_start(c: str | Column) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(_col(c), "quarter")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    den = _col(denominator).cast(T.DoubleType())
    return F.when(den != 0, _col(numerator).cast(T.DoubleType()) / den)


def snake_case(name: str) -> str:
    """Lower snake case of letters, digits and underscores ("Chef Max (incl. staff)" -> "chef_max_incl_staff")."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def safe_column_names(names: list[str]) -> list[str]:
    """Snake-case names and suffix clashes with _2, _3 in column order."""
    seen: dict[str, int] = {}
    used: set[str] = set()
    out = []
    for name in names:
        base = snake_case(name) or "column"
        candidate = base
        count = seen.get(base, 1)
        while candidate in used:
            count += 1
            candidate = f"{base}_{count}"
        seen[base] = count
        used.add(candidate)
        out.append(candidate)
    return out
