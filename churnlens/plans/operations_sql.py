"""Reference SQL (DuckDB dialect) for the operational reports, used to test them."""

from __future__ import annotations

from churnlens.plans.features_sql import (
    FACTS_CTES,
    CLEAN_COMPLAINTS_CTE,
    DELIVERY_FEATURES_SQL,
    MEAL_PLAN_DIMENSION_SQL,
    money_sql,
)

_UTC_DAY = "CAST(floor(epoch(recorded_at) / 86400) AS INTEGER)"

DELIVERY_HEALTH_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_deliveries,
       CAST(count(*) FILTER (WHERE delivery_class = 'NOR') AS BIGINT) AS n_normal,
       CAST(count(*) FILTER (WHERE delivery_class = 'ABN') AS BIGINT) AS n_abnormal,
       CAST(count(*) FILTER (WHERE delivery_class IS NULL) AS BIGINT) AS n_no_info,
       CAST(count(*) FILTER (WHERE delivery_type = 'drop off') AS BIGINT) AS n_drop_off,
       CAST(count(*) FILTER (WHERE delivery_type = 'delivery w/ staff') AS BIGINT) AS n_with_staff,
       CAST(count(*) FILTER (WHERE delivery_type = 'delivery w/o staff') AS BIGINT) AS n_without_staff,
       CAST(count(*) FILTER (WHERE delivery_class = 'ABN') AS DOUBLE) / count(*) AS abnormal_rate
FROM deliveries GROUP BY 1"""

ABNORMAL_DELIVERY_LEADERS_SQL = f"""
WITH counts AS ({DELIVERY_FEATURES_SQL}),
eligible AS (
  SELECT subscription_id, deliveries_normal + deliveries_abnormal + deliveries_no_info AS n_deliveries,
         deliveries_abnormal AS n_abnormal
  FROM counts)
SELECT CAST(row_number() OVER (ORDER BY CAST(n_abnormal AS DOUBLE) / n_deliveries DESC, n_deliveries DESC,
                               subscription_id) AS INTEGER) AS position,
       subscription_id, CAST(n_deliveries AS BIGINT) AS n_deliveries, CAST(n_abnormal AS BIGINT) AS n_abnormal,
       CAST(n_abnormal AS DOUBLE) / n_deliveries AS abnormal_share
FROM eligible WHERE n_deliveries >= 20
ORDER BY position LIMIT 50"""

FULFILMENT_RATIO_SQL = f"""
WITH counts AS ({DELIVERY_FEATURES_SQL}),
subs AS (SELECT DISTINCT * EXCLUDE (payment_type, gross_price, product_name) FROM subscriptions)
SELECT s.subscription_id, s.customer_id,
       CAST(coalesce(s.meals_regular, 0) + coalesce(s.meals_exceptional, 0) AS BIGINT) AS meals_ordered,
       CAST(coalesce(c.deliveries_normal + c.deliveries_abnormal + c.deliveries_no_info, 0) AS BIGINT) AS n_deliveries,
       CASE WHEN coalesce(s.meals_regular, 0) + coalesce(s.meals_exceptional, 0) <> 0
            THEN CAST(coalesce(c.deliveries_normal + c.deliveries_abnormal + c.deliveries_no_info, 0) AS DOUBLE)
                 / (coalesce(s.meals_regular, 0) + coalesce(s.meals_exceptional, 0)) END AS ratio
FROM subs s LEFT JOIN counts c USING (subscription_id)"""

DELIVERY_COUNT_DISTRIBUTION_SQL = """
WITH per_sub AS (SELECT subscription_id, count(*) AS n FROM deliveries GROUP BY subscription_id),
b AS (
  SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 4 THEN '2-4' WHEN n <= 9 THEN '5-9' WHEN n <= 49 THEN '10-49'
              WHEN n <= 99 THEN '50-99' WHEN n <= 999 THEN '100-999' ELSE '1000+' END AS bucket, n
  FROM per_sub)
SELECT bucket, CAST(count(*) AS BIGINT) AS n_subscriptions, CAST(sum(n) AS BIGINT) AS n_deliveries,
       CAST(sum(n) AS DOUBLE) / (SELECT count(*) FROM deliveries) AS share_of_deliveries
FROM b GROUP BY bucket"""

COMPLAINT_REASON_BY_PRODUCT_SQL = f"""
WITH {CLEAN_COMPLAINTS_CTE}
SELECT product_name, complaint_type_desc, CAST(count(*) AS BIGINT) AS n_complaints,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM clean_complaints GROUP BY product_name, complaint_type_desc"""

COMPLAINT_RESOLUTION_MATRIX_SQL = f"""
WITH {CLEAN_COMPLAINTS_CTE},
m AS (SELECT solution_type_desc, feedback_type_desc, count(*) AS n FROM clean_complaints GROUP BY ALL)
SELECT solution_type_desc, feedback_type_desc, CAST(n AS BIGINT) AS n_complaints,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY solution_type_desc) AS share_of_solution
FROM m"""

_REGION_FACTS = f"""WITH {FACTS_CTES},
rf AS (SELECT f.*, s.region_code FROM facts f
       LEFT JOIN (SELECT customer_id, region_code FROM subscribers WHERE customer_id IS NOT NULL) s
       USING (customer_id))"""

REGION_PLAN_MIX_SQL = f"""{_REGION_FACTS}
SELECT region_code, CASE WHEN cam = 1 THEN 'CAM' WHEN reg = 1 THEN 'REG' ELSE 'unknown' END AS plan_type,
       CAST(count(*) AS BIGINT) AS n_subscriptions, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue
FROM rf GROUP BY 1, 2"""

MONTHLY_REVENUE_SQL = f"""WITH {FACTS_CTES}
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_subscriptions,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_price, CAST(sum(net_price) AS DECIMAL(18,2)) AS net_price,
       CAST(sum(total_discount) AS DECIMAL(18,2)) AS total_discount,
       CAST(sum(total_credit) AS DECIMAL(18,2)) AS total_credit,
       CAST(count(*) FILTER (WHERE total_price IS NULL) AS BIGINT) AS n_unpriced
FROM facts GROUP BY 1"""

REVENUE_BY_PLAN_SQL = f"""WITH {FACTS_CTES},
sold AS (SELECT formula_id, count(*) AS n, count(DISTINCT customer_id) AS nc, sum(total_price) AS revenue,
                count(renewal) AS renewed FROM facts GROUP BY formula_id),
cat AS (SELECT DISTINCT formula_id FROM ({MEAL_PLAN_DIMENSION_SQL}) d WHERE formula_id IS NOT NULL)
SELECT coalesce(cat.formula_id, sold.formula_id) AS formula_id, cat.formula_id IS NOT NULL AS in_catalogue,
       CAST(coalesce(sold.n, 0) AS BIGINT) AS n_subscriptions, CAST(coalesce(sold.nc, 0) AS BIGINT) AS n_customers,
       CAST(sold.revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN coalesce(sold.n, 0) > 0 THEN CAST(sold.renewed AS DOUBLE) / sold.n END AS renewal_share
FROM cat FULL JOIN sold ON cat.formula_id = sold.formula_id"""

RENEWAL_RATE_BY_DURATION_SQL = f"""WITH {FACTS_CTES}
SELECT duration_months, CAST(count(*) AS BIGINT) AS n_subscriptions, CAST(count(renewal) AS BIGINT) AS n_renewed,
       CAST(count(renewal) AS DOUBLE) / count(*) AS renewal_rate
FROM facts GROUP BY duration_months"""

DISCOUNT_USAGE_BY_REGION_SQL = f"""{_REGION_FACTS}
SELECT region_code, CAST(count(*) AS BIGINT) AS n_subscriptions,
       CAST(count(*) FILTER (WHERE total_discount IS NOT NULL AND total_discount <> 0) AS BIGINT) AS n_discounted,
       CAST(count(*) FILTER (WHERE total_credit IS NOT NULL AND total_credit <> 0) AS BIGINT) AS n_credited,
       CAST(sum(total_discount) AS DECIMAL(18,2)) AS discount_total,
       CAST(sum(total_credit) AS DECIMAL(18,2)) AS credit_total
FROM rf GROUP BY region_code"""

UNPAID_EXPOSURE_SQL = f"""
WITH subs AS (SELECT DISTINCT * EXCLUDE (payment_type, gross_price, product_name) FROM subscriptions)
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_unpaid,
       CAST(coalesce(sum({money_sql('total_price')}), 0) AS DECIMAL(18,2)) AS outstanding,
       max(start_date) AS latest_unpaid_start
FROM subs WHERE payment_status = 'Not Paid' AND customer_id IS NOT NULL GROUP BY customer_id"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH rows AS (
  SELECT 'deliveries' AS table_name, {_UTC_DAY} - CAST(delivery_date - DATE '1970-01-01' AS INTEGER) AS days
  FROM deliveries
  UNION ALL
  SELECT 'complaints', {_UTC_DAY} - CAST(complaint_date - DATE '1970-01-01' AS INTEGER) FROM complaints),
b AS (
  SELECT table_name, CASE WHEN days IS NULL THEN 'undated' WHEN days <= 1 THEN '0-1' WHEN days <= 7 THEN '2-7'
                          WHEN days <= 30 THEN '8-30' ELSE '31+' END AS bucket
  FROM rows)
SELECT table_name, bucket, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM b GROUP BY table_name, bucket"""

EPOCH_SECONDS_DATES_SQL = """
SELECT subscription_id,
       CAST(start_date - DATE '1970-01-01' AS BIGINT) * 86400 AS start_seconds,
       CAST(end_date - DATE '1970-01-01' AS BIGINT) * 86400 AS end_seconds,
       CAST(CASE WHEN regexp_full_match(renewal_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(renewal_date AS DATE) END - DATE '1970-01-01' AS BIGINT) * 86400 AS renewal_seconds,
       start_date AS start_back
FROM subscriptions"""
