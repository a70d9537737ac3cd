"""Reference SQL (DuckDB dialect) for the feature jobs, used to test them.

Each constant computes, over the raw tables registered as views under their
own names, exactly what the same-named job in ``features`` returns. The SQL is
written independently of the DataFrame plans: plain CTEs, no shared code.
"""

from __future__ import annotations

from churnlens import config
from churnlens.functions import snake_case

_YEARS = config.DEFAULT_YEARS
_REGIONS = config.DEFAULT_REGIONS


def money_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST(trim({c}) AS DECIMAL(18,2)) END"
    )


_DELIVERY_COUNTS = ",\n".join(
    [
        "CAST(count(*) FILTER (WHERE delivery_class = 'NOR') AS BIGINT) AS deliveries_normal",
        "CAST(count(*) FILTER (WHERE delivery_class = 'ABN') AS BIGINT) AS deliveries_abnormal",
        "CAST(count(*) FILTER (WHERE delivery_class IS NULL) AS BIGINT) AS deliveries_no_info",
        "CAST(count(*) FILTER (WHERE delivery_type = 'delivery w/ staff') AS BIGINT) AS deliveries_with_staff",
        "CAST(count(*) FILTER (WHERE delivery_type = 'delivery w/o staff') AS BIGINT) AS deliveries_without_staff",
        "CAST(count(*) FILTER (WHERE delivery_type = 'drop off') AS BIGINT) AS deliveries_drop_off",
    ]
    + [f"CAST(count(*) FILTER (WHERE year(delivery_date) = {y}) AS BIGINT) AS deliveries_{y}" for y in _YEARS]
)

_DELIVERY_COLS = [
    "deliveries_normal",
    "deliveries_abnormal",
    "deliveries_no_info",
    "deliveries_with_staff",
    "deliveries_without_staff",
    "deliveries_drop_off",
] + [f"deliveries_{y}" for y in _YEARS]

SUBSCRIBER_FEATURES_SQL = "SELECT customer_id, " + ", ".join(
    f"CAST(CASE WHEN region_code = {r} THEN 1 ELSE 0 END AS INTEGER) AS region_{r}" for r in _REGIONS
) + " FROM subscribers"

DELIVERY_FEATURES_SQL = f"SELECT subscription_id, {_DELIVERY_COUNTS} FROM deliveries GROUP BY subscription_id"

MEAL_PLAN_DIMENSION_SQL = """
SELECT formula_id, duration_months,
       CAST(CASE WHEN formula_type = 'CAM' THEN 1 ELSE 0 END AS INTEGER) AS cam,
       CAST(CASE WHEN formula_type = 'REG' THEN 1 ELSE 0 END AS INTEGER) AS reg
FROM (SELECT DISTINCT * FROM meal_plans) p
WHERE NOT (formula_id IS NULL AND formula_type IS NULL AND duration_months IS NULL)
"""

FACTS_CTES = f"""
plan_dim AS ({MEAL_PLAN_DIMENSION_SQL}),
delivery_counts AS ({DELIVERY_FEATURES_SQL}),
subs AS (
  SELECT DISTINCT subscription_id, customer_id, formula_id, start_date, end_date, renewal_date,
         payment_status, payment_date, meals_regular, meals_exceptional, meal_price, net_price,
         total_price, product_discount, formula_discount, total_discount, total_credit
  FROM subscriptions
),
parsed AS (
  SELECT s.*,
         CASE WHEN regexp_full_match(renewal_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(renewal_date AS DATE) END AS renewal
  FROM subs s
),
facts AS (
  SELECT s.subscription_id, s.customer_id, s.formula_id, s.start_date, s.end_date, s.renewal,
         CASE WHEN s.renewal IS NULL THEN s.end_date
              ELSE CAST(s.renewal + to_months(p.duration_months) AS DATE) END AS coverage_end,
         p.duration_months,
         CAST(coalesce(p.cam, 0) AS INTEGER) AS cam,
         CAST(coalesce(p.reg, 0) AS INTEGER) AS reg,
         CAST(CASE WHEN s.payment_status = 'Paid' THEN 1 ELSE 0 END AS INTEGER) AS paid,
         CAST(CASE WHEN s.payment_status = 'Not Paid' THEN 1 ELSE 0 END AS INTEGER) AS not_paid,
         s.meals_regular, s.meals_exceptional,
         {", ".join(f"{money_sql('s.' + c)} AS {c}" for c in config.FACT_MONEY_COLUMNS)},
         {", ".join(f"CAST(coalesce(d.{c}, 0) AS BIGINT) AS {c}" for c in _DELIVERY_COLS)}
  FROM parsed s
  LEFT JOIN (SELECT * FROM plan_dim WHERE formula_id IS NOT NULL) p ON s.formula_id = p.formula_id
  LEFT JOIN delivery_counts d ON s.subscription_id = d.subscription_id
)"""

SUBSCRIPTION_FACTS_SQL = f"WITH {FACTS_CTES}\nSELECT * FROM facts"


def _avg(c: str) -> str:
    return f"CAST(sum({c}) AS DOUBLE) / count({c})"


def _nonzero(c: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 0) AS BIGINT)"


_ROLLUP_SELECT = ",\n".join(
    [
        "customer_id",
        "min(start_date) AS first_start",
        "max(end_date) AS last_end",
        "max(renewal) AS last_renewal",
        "max(coverage_end) AS coverage_end",
    ]
    + [
        part
        for c in ("total_discount", "total_credit", "net_price", "total_price")
        for part in (f"CAST(sum({c}) AS DECIMAL(18,2)) AS sum_{c}", f"{_avg(c)} AS avg_{c}")
    ]
    + [
        "min(meal_price) AS min_meal_price",
        "max(meal_price) AS max_meal_price",
        f"{_avg('meal_price')} AS avg_meal_price",
        "CAST(count(meal_price) AS BIGINT) AS n_priced_subscriptions",
        f"{_nonzero('total_discount')} AS n_discounts",
        f"{_nonzero('total_credit')} AS n_credits",
        f"{_nonzero('product_discount')} AS n_product_discounts",
        f"{_nonzero('formula_discount')} AS n_formula_discounts",
        "CAST(count(*) AS BIGINT) AS n_subscriptions",
        "CAST(count(renewal) AS BIGINT) AS n_renewals",
        "CAST(sum(meals_regular) AS BIGINT) AS sum_meals_regular",
        "CAST(sum(meals_exceptional) AS BIGINT) AS sum_meals_exceptional",
        "CAST(max(end_date) - min(start_date) AS INTEGER) AS tenure_days",
        "CAST(sum(duration_months) AS BIGINT) AS sum_duration_months",
        "CAST(sum(cam) AS BIGINT) AS n_cam",
        "CAST(sum(reg) AS BIGINT) AS n_reg",
        "CAST(sum(product_discount) AS DECIMAL(18,2)) AS sum_product_discount",
        "CAST(sum(formula_discount) AS DECIMAL(18,2)) AS sum_formula_discount",
        "CAST(sum(paid) AS BIGINT) AS n_paid",
        "CAST(sum(not_paid) AS BIGINT) AS n_not_paid",
    ]
    + [f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _DELIVERY_COLS]
)

_ROLLUP_CTE = f"rollup AS (SELECT {_ROLLUP_SELECT} FROM facts WHERE customer_id IS NOT NULL GROUP BY customer_id)"

SUBSCRIPTION_ROLLUP_SQL = f"WITH {FACTS_CTES},\n{_ROLLUP_CTE}\nSELECT * FROM rollup"

_FAMILIES = [
    ("product", "product_name", "product_id", config.PRODUCT_NAMES),
    ("reason", "complaint_type_desc", "complaint_type_id", config.COMPLAINT_REASONS),
    ("solution", "solution_type_desc", "solution_type_id", config.SOLUTIONS),
    ("feedback", "feedback_type_desc", "feedback_type_id", config.FEEDBACKS),
]
_CATEGORY_COLS = [f"{prefix}_{snake_case(v)}" for prefix, _, _, values in _FAMILIES for v in values]

_COMPLAINT_COLUMNS = [
    "complaint_id", "customer_id", "complaint_date", "product_id", "product_name",
    "complaint_type_id", "complaint_type_desc", "solution_type_id", "solution_type_desc",
    "feedback_type_id", "feedback_type_desc", "comment", "recorded_at",
]

CLEAN_COMPLAINTS_CTE = (
    "clean_complaints AS (SELECT * FROM (SELECT DISTINCT * FROM complaints) c WHERE NOT ("
    + " AND ".join(f"{c} IS NULL" for c in _COMPLAINT_COLUMNS)
    + "))"
)

COMPLAINT_BLOCK_CTE = (
    "complaint_block AS (SELECT customer_id, CAST(count(complaint_id) AS BIGINT) AS n_complaints, "
    "CAST(min(DATE '2019-07-01' - complaint_date) AS INTEGER) AS complaint_recency_days, "
    + ", ".join(
        f"CAST(count(CASE WHEN {desc} = '{v}' THEN {code} END) AS BIGINT) AS {prefix}_{snake_case(v)}"
        for prefix, desc, code, values in _FAMILIES
        for v in values
    )
    + " FROM clean_complaints WHERE customer_id IS NOT NULL GROUP BY customer_id)"
)

COMPLAINT_FEATURES_SQL = f"WITH {CLEAN_COMPLAINTS_CTE},\n{COMPLAINT_BLOCK_CTE}\nSELECT * FROM complaint_block"

_ROLLUP_NUMERIC = [
    c.split(" AS ")[-1].strip()
    for c in _ROLLUP_SELECT.split(",\n")
    if c.strip() not in ("customer_id",)
    and not c.strip().endswith(("first_start", "last_end", "last_renewal", "coverage_end"))
]
_DECIMAL_COLS = {
    "sum_total_discount", "sum_total_credit", "sum_net_price", "sum_total_price",
    "min_meal_price", "max_meal_price", "sum_product_discount", "sum_formula_discount",
}


def _zero(c: str) -> str:
    if c in _DECIMAL_COLS:
        return f"coalesce({c}, CAST(0 AS DECIMAL(18,2))) AS {c}"
    return f"coalesce({c}, 0) AS {c}"


_BASE_SELECT = ",\n".join(
    ["customer_id", "first_start", "last_end", "last_renewal", "coverage_end"]
    + [_zero(c) for c in _ROLLUP_NUMERIC]
    + [_zero(c) for c in ["n_complaints", "complaint_recency_days", *_CATEGORY_COLS]]
    + [_zero(f"region_{r}") for r in _REGIONS]
    + ["CAST(CASE WHEN coverage_end > DATE '2019-01-01' THEN 0 ELSE 1 END AS INTEGER) AS churn"]
)

BASE_TABLE_CTES = f"""{FACTS_CTES},
{_ROLLUP_CTE},
{CLEAN_COMPLAINTS_CTE},
{COMPLAINT_BLOCK_CTE},
region_block AS ({SUBSCRIBER_FEATURES_SQL} WHERE customer_id IS NOT NULL),
base AS (
  SELECT {_BASE_SELECT}
  FROM rollup FULL JOIN complaint_block USING (customer_id) FULL JOIN region_block USING (customer_id)
)"""

CHURN_BASE_TABLE_SQL = f"WITH {BASE_TABLE_CTES}\nSELECT * FROM base"

_MODEL_FEATURES = [c for c in _ROLLUP_NUMERIC] + ["n_complaints", "complaint_recency_days", *_CATEGORY_COLS] + [
    f"region_{r}" for r in _REGIONS
]

MODEL_TABLE_SQL = (
    f"WITH {BASE_TABLE_CTES}\nSELECT customer_id, "
    + ", ".join(_MODEL_FEATURES)
    + ", CAST(churn AS DOUBLE) AS label FROM base"
)

BASE_TABLE_SUBSCRIPTION_CHANGES_SQL = f"""
WITH newest AS (
  SELECT * FROM subscription_changes
  QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1),
replaced AS (
  SELECT * FROM subscriptions WHERE subscription_id NOT IN (SELECT subscription_id FROM newest)
  UNION ALL
  SELECT * EXCLUDE (change_id, changed_at, recorded_at, operation) FROM newest WHERE operation <> 'delete'),
before AS MATERIALIZED ({CHURN_BASE_TABLE_SQL}),
after AS MATERIALIZED (WITH subscriptions AS (SELECT * FROM replaced), {CHURN_BASE_TABLE_SQL.removeprefix("WITH ")}),
differing AS ((SELECT * FROM before EXCEPT SELECT * FROM after) UNION (SELECT * FROM after EXCEPT SELECT * FROM before))
SELECT c.customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'added' WHEN a.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.sum_total_price AS old_total_price, b.churn AS old_churn,
       a.n_subscriptions, a.coverage_end, a.sum_total_price AS total_price, a.churn
FROM (SELECT DISTINCT customer_id FROM differing) c
LEFT JOIN before b USING (customer_id) LEFT JOIN after a USING (customer_id)"""
