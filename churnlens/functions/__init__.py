"""Column expressions: parsing, flags, coverage, labels, dates and names."""

from churnlens.functions.columns import (
    MONEY_TYPE,
    churn_label,
    coverage_end,
    date_from_epoch_seconds,
    days_between,
    epoch_seconds,
    equals_flag,
    flag,
    is_money_text,
    month_start,
    parse_iso_date,
    parse_money,
    quarter_start,
    safe_column_names,
    safe_ratio,
    snake_case,
)

__all__ = [
    "MONEY_TYPE",
    "churn_label",
    "coverage_end",
    "date_from_epoch_seconds",
    "days_between",
    "epoch_seconds",
    "equals_flag",
    "flag",
    "is_money_text",
    "month_start",
    "parse_iso_date",
    "parse_money",
    "quarter_start",
    "safe_column_names",
    "safe_ratio",
    "snake_case",
]
