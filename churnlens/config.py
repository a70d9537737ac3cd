"""Business parameters of the churn jobs.

Everything that the analysis fixes by decision rather than by data lives here,
so jobs never discover categories from the data: the column set of the base
table is the same on every run and every partitioning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Regions that get a 0/1 flag. Region 3 has no flag on purpose: it is the
# reference level of the one-hot encoding.
DEFAULT_REGIONS: tuple[int, ...] = (1, 2, 4, 5, 6, 7, 8, 9, 10)

# Calendar years that get a delivery count each.
DEFAULT_YEARS: tuple[int, ...] = (2014, 2015, 2016, 2017, 2018, 2019)

# Category values of the complaint export, exactly as they appear in the data
# (case-sensitive). The text "NA" is a category of its own, not a missing value.
PRODUCT_NAMES: tuple[str, ...] = ("Chef Flex (excl. staff)", "Chef Max (incl. staff)", "NA")
COMPLAINT_REASONS: tuple[str, ...] = (
    "late delivery",
    "missing dish",
    "food quality",
    "billing",
    "courier conduct",
    "other",
    "NA",
)
SOLUTIONS: tuple[str, ...] = ("refund", "voucher", "redelivery", "other", "NA")
FEEDBACKS: tuple[str, ...] = ("satisfied", "not satisfied", "other", "NA")

# Delivery class codes and delivery type texts (exact matches only).
DELIVERY_NORMAL = "NOR"
DELIVERY_ABNORMAL = "ABN"
DELIVERY_WITH_STAFF = "delivery w/ staff"
DELIVERY_WITHOUT_STAFF = "delivery w/o staff"
DELIVERY_DROP_OFF = "drop off"

# Columns of the subscription export that vary between repeats of one
# subscription and carry no feature; they are dropped before deduplication.
SUBSCRIPTION_VOLATILE_COLUMNS: tuple[str, ...] = ("payment_type", "gross_price", "product_name")

# Money columns of subscription facts, in output order.
FACT_MONEY_COLUMNS: tuple[str, ...] = (
    "meal_price",
    "net_price",
    "total_price",
    "product_discount",
    "formula_discount",
    "total_discount",
    "total_credit",
)


@dataclass(frozen=True)
class ChurnParams:
    """Dates and category lists of one base-table build."""

    cutoff: dt.date = dt.date(2019, 1, 1)
    as_of: dt.date = dt.date(2019, 7, 1)
    regions: tuple[int, ...] = DEFAULT_REGIONS
    years: tuple[int, ...] = DEFAULT_YEARS
    products: tuple[str, ...] = PRODUCT_NAMES
    reasons: tuple[str, ...] = COMPLAINT_REASONS
    solutions: tuple[str, ...] = SOLUTIONS
    feedbacks: tuple[str, ...] = FEEDBACKS


DEFAULT_PARAMS = ChurnParams()
