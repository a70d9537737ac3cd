"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them."""

from __future__ import annotations

from churnlens import config
from churnlens.sources.raw import KEY_COLUMNS, SCHEMAS, TABLE_NAMES

_INTEGER_TYPES = ("IntegerType", "LongType")


def _cols(table: str, drop=()) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name not in drop]


def _dedup_cols(table: str) -> list[str]:
    return _cols(table, config.SUBSCRIPTION_VOLATILE_COLUMNS if table == "subscriptions" else ())


def _all_null(cols: list[str]) -> str:
    return "(" + " AND ".join(f"{c} IS NULL" for c in cols) + ")"


CLEANING_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS n_raw,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {", ".join(_dedup_cols(t))} FROM {t})) AS n_distinct,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {", ".join(_dedup_cols(t))} FROM {t})
        WHERE NOT {_all_null(_dedup_cols(t))}) AS n_clean"""
    for t in TABLE_NAMES
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {t}"
    for t in TABLE_NAMES
    for c in _cols(t)
)

COLUMN_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST(count({f.name}) AS BIGINT) AS n, "
    f"avg(CAST({f.name} AS DOUBLE)) AS mean, stddev_samp(CAST({f.name} AS DOUBLE)) AS stddev, "
    f"CAST(min({f.name}) AS DOUBLE) AS min_value, CAST(max({f.name}) AS DOUBLE) AS max_value FROM {t}"
    for t in TABLE_NAMES
    for f in SCHEMAS[t].fields
    if type(f.dataType).__name__ in _INTEGER_TYPES
)


def _money(c: str) -> str:
    return (
        f"CAST(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST(trim({c}) AS DECIMAL(18,2)) END AS DOUBLE)"
    )


_QUARTILE_VALUES = [("meals_regular", "CAST(meals_regular AS DOUBLE)"), ("meals_exceptional", "CAST(meals_exceptional AS DOUBLE)")] + [
    (c, _money(c)) for c in config.FACT_MONEY_COLUMNS + ("gross_price",)
]

COLUMN_QUARTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, CAST(count(v) AS BIGINT) AS n, quantile_cont(v, 0.25) AS p25, "
    f"quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75 FROM (SELECT {expr} AS v FROM subscriptions)"
    for name, expr in _QUARTILE_VALUES
)

_DISTINCT = (
    ("subscribers", "customer_id"),
    ("meal_plans", "formula_id"),
    ("subscriptions", "subscription_id"),
    ("subscriptions", "customer_id"),
    ("subscriptions", "formula_id"),
    ("deliveries", "delivery_id"),
    ("deliveries", "subscription_id"),
    ("complaints", "complaint_id"),
    ("complaints", "customer_id"),
)

DISTINCT_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM {t}"
    for t, c in _DISTINCT
)

GRAIN_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{KEY_COLUMNS[t]}' AS key_column, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT {KEY_COLUMNS[t]}) + max(CASE WHEN {KEY_COLUMNS[t]} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_keys,
       count(*) = count(DISTINCT {KEY_COLUMNS[t]}) + max(CASE WHEN {KEY_COLUMNS[t]} IS NULL THEN 1 ELSE 0 END) AS is_grain
FROM (SELECT DISTINCT {", ".join(_dedup_cols(t))} FROM {t}) d WHERE NOT {_all_null(_dedup_cols(t))}"""
    for t in TABLE_NAMES
)


def _several(t: str, cols: list[str]) -> str:
    key = KEY_COLUMNS[t]
    return (
        f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT {key} FROM (SELECT DISTINCT {', '.join(cols)} FROM {t}) d "
        f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))"
    )


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       (SELECT CAST(count(*) AS BIGINT) FROM {t}) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS n_extra_copies,
       {_several(t, _cols(t))} AS n_keys_repeated,
       {_several(t, _cols(t))} AS n_keys_conflicting,
       {_several(t, _dedup_cols(t)) if t == "subscriptions" else "CAST(NULL AS BIGINT)"} AS n_keys_conflicting_kept"""
    for t in TABLE_NAMES
)

ORPHAN_REFERENCE_REPORT_SQL = """
SELECT 'subscription_unknown_plan' AS check_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT formula_id) AS BIGINT) AS n_keys
FROM subscriptions s WHERE formula_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM meal_plans p WHERE p.formula_id = s.formula_id)
UNION ALL
SELECT 'subscription_null_plan', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM subscriptions WHERE formula_id IS NULL
UNION ALL
SELECT 'subscription_unknown_customer', CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT)
FROM subscriptions s WHERE NOT EXISTS (SELECT 1 FROM subscribers c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT 'delivery_unknown_subscription', CAST(count(*) AS BIGINT), CAST(count(DISTINCT subscription_id) AS BIGINT)
FROM deliveries d WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = d.subscription_id)
UNION ALL
SELECT 'complaint_unknown_customer', CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT)
FROM complaints k WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscribers c WHERE c.customer_id = k.customer_id)
UNION ALL
SELECT 'complaint_null_customer', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM complaints WHERE customer_id IS NULL
UNION ALL
SELECT 'plan_unused', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT formula_id FROM meal_plans WHERE formula_id IS NOT NULL) p
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.formula_id = p.formula_id)
UNION ALL
SELECT 'subscription_without_delivery', CAST(count(*) AS BIGINT), CAST(count(DISTINCT subscription_id) AS BIGINT)
FROM subscriptions s WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.subscription_id = s.subscription_id)
"""


def _validation(t: str) -> str:
    cols = _cols(t)
    key = cols[0]
    checks = [f"WHEN {key} IS NULL THEN 'null_key'", "WHEN rn > 1 THEN 'repeated_row'"]
    if t == "subscriptions":
        money = " OR ".join(
            f"NOT ({c} IS NULL OR {c} = 'NA' OR regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?'))"
            for c in ("meal_price", "gross_price", "net_price", "total_price", "product_discount",
                      "formula_discount", "total_discount", "total_credit")
        )
        dates = " OR ".join(
            f"NOT ({c} IS NULL OR {c} = 'NA' OR (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND TRY_CAST({c} AS DATE) IS NOT NULL))"
            for c in ("renewal_date", "payment_date")
        )
        checks += [f"WHEN {money} THEN 'bad_money'", f"WHEN {dates} THEN 'bad_date_text'"]
        checks.append("WHEN customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL) "
                      "THEN 'unknown_reference'")
    elif t == "deliveries":
        checks.append("WHEN subscription_id NOT IN (SELECT subscription_id FROM subscriptions "
                      "WHERE subscription_id IS NOT NULL) THEN 'unknown_reference'")
    elif t == "complaints":
        checks.append("WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscribers "
                      "WHERE customer_id IS NOT NULL) THEN 'unknown_reference'")
    partition = ", ".join(cols)
    return f"""SELECT '{t}' AS table_name, reason, CAST(sum(n) AS BIGINT) AS n_rows FROM (
  SELECT CASE {" ".join(checks)} ELSE 'ok' END AS reason, 1 AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY {partition}) AS rn FROM {t}) r
  UNION ALL SELECT 'ok', 0
) v GROUP BY reason HAVING sum(n) > 0 OR reason = 'ok'"""


RAW_SOURCE_VALIDATION_SQL = "\nUNION ALL\n".join(_validation(t) for t in TABLE_NAMES)
