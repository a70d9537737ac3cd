"""Reference SQL (DuckDB dialect) for the base-table reports, used to test them."""

from __future__ import annotations

from churnlens.plans.features_sql import (
    BASE_TABLE_CTES,
    MODEL_TABLE_SQL,
    COMPLAINT_BLOCK_CTE,
    CLEAN_COMPLAINTS_CTE,
)


def _with_base(select: str) -> str:
    return f"WITH {BASE_TABLE_CTES}\n{select}"


CHURN_RATE_BY_REGION_SQL = _with_base(
    """SELECT s.region_code, CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS n_churned,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / count(*) AS churn_rate
FROM base b LEFT JOIN (SELECT customer_id, region_code FROM subscribers WHERE customer_id IS NOT NULL) s
  USING (customer_id)
GROUP BY s.region_code"""
)

CHURN_RATE_BY_PLAN_TYPE_SQL = _with_base(
    """SELECT CASE WHEN n_cam > 0 AND n_reg = 0 THEN 'cam_only'
            WHEN n_reg > 0 AND n_cam = 0 THEN 'reg_only'
            WHEN n_cam > 0 AND n_reg > 0 THEN 'both' ELSE 'none' END AS plan_mix,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS n_churned,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / count(*) AS churn_rate
FROM base GROUP BY 1"""
)

CHURN_RATE_BY_START_COHORT_SQL = _with_base(
    """SELECT CAST(date_trunc('month', first_start) AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS n_churned,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / count(*) AS churn_rate,
       avg(tenure_days) AS avg_tenure_days
FROM base GROUP BY 1"""
)

CHURN_LABEL_AT_CUTOFFS_SQL = _with_base(
    """SELECT c.cutoff, CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE NOT coalesce(b.coverage_end > c.cutoff, false)) AS BIGINT) AS n_churned,
       CAST(count(*) FILTER (WHERE NOT coalesce(b.coverage_end > c.cutoff, false)) AS DOUBLE) / count(*) AS churn_rate
FROM base b, (VALUES (DATE '2017-01-01'), (DATE '2017-07-01'), (DATE '2018-01-01'),
                     (DATE '2018-07-01'), (DATE '2019-01-01')) c(cutoff)
GROUP BY c.cutoff"""
)

COMPLAINT_RECENCY_BUCKETS_SQL = _with_base(
    """SELECT CASE WHEN k.complaint_recency_days IS NULL THEN 'unknown'
            WHEN k.complaint_recency_days <= 30 THEN '0-30'
            WHEN k.complaint_recency_days <= 90 THEN '31-90'
            WHEN k.complaint_recency_days <= 365 THEN '91-365' ELSE '366+' END AS bucket,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE b.churn = 1) AS BIGINT) AS n_churned,
       CAST(count(*) FILTER (WHERE b.churn = 1) AS DOUBLE) / count(*) AS churn_rate
FROM base b LEFT JOIN complaint_block k USING (customer_id)
WHERE b.n_complaints > 0
GROUP BY 1"""
)

COMPLAINTS_BEFORE_COVERAGE_END_SQL = _with_base(
    """, per_customer AS (
  SELECT b.customer_id, b.churn,
         (SELECT count(*) FROM clean_complaints c
          WHERE c.customer_id = b.customer_id AND c.complaint_date IS NOT NULL
            AND c.complaint_date >= b.coverage_end - INTERVAL 90 DAY
            AND c.complaint_date <= b.coverage_end) AS n
  FROM base b WHERE b.coverage_end IS NOT NULL
)
SELECT churn, CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS n_with_complaint,
       avg(n) AS avg_complaints
FROM per_customer GROUP BY churn""".lstrip()
).replace("\n, per_customer", ", per_customer")

TOP_SPENDERS_SQL = _with_base(
    """SELECT CAST(row_number() OVER (ORDER BY sum_total_price DESC, customer_id) AS INTEGER) AS position,
       customer_id, sum_total_price, n_subscriptions, churn
FROM base ORDER BY sum_total_price DESC, customer_id LIMIT 100"""
)

BASE_TABLE_PREVIEW_SQL = _with_base(
    """SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position, *
FROM base ORDER BY customer_id LIMIT 20"""
)

TOP_COMPLAINERS_SQL = f"""WITH {CLEAN_COMPLAINTS_CTE},
{COMPLAINT_BLOCK_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_complaints DESC, customer_id) AS INTEGER) AS position,
       customer_id, n_complaints, complaint_recency_days
FROM complaint_block ORDER BY n_complaints DESC, customer_id LIMIT 100"""

HEURISTIC_RANKING_QUALITY_SQL = _with_base(
    """, scores AS (
  SELECT 'n_complaints' AS score_name, CAST(n_complaints AS DOUBLE) AS score, churn FROM base
  UNION ALL SELECT 'n_not_paid', CAST(n_not_paid AS DOUBLE), churn FROM base
  UNION ALL SELECT 'deliveries_abnormal', CAST(deliveries_abnormal AS DOUBLE), churn FROM base
  UNION ALL SELECT 'complaint_recency_days', CAST(complaint_recency_days AS DOUBLE), churn FROM base
), steps AS (
  SELECT score_name, score, count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn <> 1) AS neg
  FROM scores GROUP BY score_name, score
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY score_name) AS p_all, sum(neg) OVER (PARTITION BY score_name) AS n_all
  FROM steps WINDOW w AS (PARTITION BY score_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
), areas AS (
  SELECT score_name, p_all, n_all,
         neg * ((tp - pos) + pos / 2.0) AS roc_part,
         pos * (tp / (tp + fp) + CASE WHEN (tp - pos) + (fp - neg) > 0
                                      THEN (tp - pos) / ((tp - pos) + (fp - neg))
                                      ELSE tp / (tp + fp) END) / 2.0 AS pr_part
  FROM cum
)
SELECT score_name, CAST(max(p_all) AS BIGINT) AS n_positive, CAST(max(n_all) AS BIGINT) AS n_negative,
       CASE WHEN max(p_all) > 0 AND max(n_all) > 0 THEN sum(roc_part) / (max(p_all) * max(n_all)) END AS roc_area,
       CASE WHEN max(p_all) > 0 AND max(n_all) > 0 THEN sum(pr_part) / max(p_all) END AS pr_area
FROM areas GROUP BY score_name""".lstrip()
).replace("\n, scores", ", scores")

FEATURE_MEANS_BY_LABEL_SQL = f"""WITH model AS ({MODEL_TABLE_SQL}),
long AS (UNPIVOT model ON COLUMNS(* EXCLUDE (customer_id, label)) INTO NAME feature VALUE value)
SELECT feature, label, CAST(count(*) AS BIGINT) AS n, avg(CAST(value AS DOUBLE)) AS mean
FROM long GROUP BY feature, label"""

FEATURE_VECTORS_LONG_SQL = f"""WITH model AS ({MODEL_TABLE_SQL}),
long AS (UNPIVOT model ON COLUMNS(* EXCLUDE (customer_id, label)) INTO NAME feature VALUE value),
positions AS (
  SELECT column_name AS feature, CAST(row_number() OVER () - 2 AS INTEGER) AS position
  FROM (DESCRIBE SELECT * FROM model)
)
SELECT customer_id, feature, position, CAST(value AS DOUBLE) AS value
FROM long JOIN positions USING (feature)"""

FEATURE_LABEL_CORRELATION_SQL = f"""WITH model AS ({MODEL_TABLE_SQL}),
long AS (UNPIVOT model ON COLUMNS(* EXCLUDE (customer_id, label)) INTO NAME feature VALUE value),
c AS (
  SELECT feature,
         CASE WHEN var_samp(CAST(value AS DOUBLE)) > 0 AND var_samp(label) > 0
              THEN corr(CAST(value AS DOUBLE), label) END AS correlation
  FROM long GROUP BY feature)
SELECT feature, correlation,
       CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS abs_rank
FROM c"""

CHURN_RATE_BY_TENURE_BAND_SQL = _with_base(
    """SELECT CASE WHEN n_subscriptions = 0 THEN 'no subscription'
            WHEN tenure_days BETWEEN 0 AND 90 THEN '0-90'
            WHEN tenure_days BETWEEN 91 AND 365 THEN '91-365'
            WHEN tenure_days BETWEEN 366 AND 730 THEN '366-730' ELSE '731+' END AS tenure_band,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS n_churned,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / count(*) AS churn_rate
FROM base GROUP BY 1"""
)

CHURN_RATE_BY_PAYMENT_BAND_SQL = _with_base(
    """SELECT CASE WHEN n_subscriptions = 0 THEN 'no subscription'
            WHEN n_paid = n_subscriptions THEN 'always paid'
            WHEN n_not_paid = 0 THEN 'status unknown'
            WHEN CAST(n_not_paid AS DOUBLE) / n_subscriptions < 0.5 THEN 'some unpaid'
            ELSE 'mostly unpaid' END AS payment_band,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS n_churned,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / count(*) AS churn_rate
FROM base GROUP BY 1"""
)

CHURN_SURVIVAL_CURVE_SQL = f"""
WITH {BASE_TABLE_CTES},
watched AS (
  SELECT s.region_code, date_diff('day', first_start, least(coverage_end, DATE '2019-01-01')) AS days, churn
  FROM base LEFT JOIN subscribers s USING (customer_id)
  WHERE coverage_end >= first_start AND first_start <= DATE '2019-01-01'),
leaving AS (SELECT region_code, days, count(*) AS n_churned FROM watched WHERE churn = 1 GROUP BY ALL),
risk AS (
  SELECT l.region_code, l.days, n_churned,
         (SELECT count(*) FROM watched w WHERE w.region_code IS NOT DISTINCT FROM l.region_code AND w.days >= l.days) AS n_at_risk
  FROM leaving l)
SELECT region_code, CAST(days AS INTEGER) AS days, n_at_risk, n_churned,
       product(1 - n_churned / n_at_risk) OVER (PARTITION BY region_code ORDER BY days) AS survival
FROM risk"""
