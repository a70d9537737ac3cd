"""Reference SQL (DuckDB dialect) for the coverage jobs, used to test them."""

from __future__ import annotations

from churnlens.plans.features_sql import FACTS_CTES

_INTERVALS = f"""WITH {FACTS_CTES},
iv AS (
  SELECT subscription_id, customer_id, start_date AS f, coalesce(coverage_end, end_date) AS t
  FROM facts
  WHERE start_date IS NOT NULL AND coalesce(coverage_end, end_date) IS NOT NULL
    AND start_date <= coalesce(coverage_end, end_date)
)"""

MONTHLY_ACTIVE_SUBSCRIBERS_SQL = f"""{_INTERVALS},
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2014-01-01', DATE '2019-06-01', INTERVAL 1 MONTH) g(m))
SELECT m.month,
       CAST(count(DISTINCT iv.customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT iv.subscription_id) AS BIGINT) AS active_subscriptions
FROM months m LEFT JOIN iv
  ON iv.f <= CAST(m.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AND iv.t >= m.month
GROUP BY m.month"""

COHORT_RETENTION_CURVE_SQL = f"""{_INTERVALS},
firsts AS (SELECT customer_id, min(start_date) AS first_start FROM facts WHERE customer_id IS NOT NULL GROUP BY customer_id),
ks AS (SELECT * FROM (VALUES (0), (3), (6), (12), (24)) k(months_after)),
flags AS (
  SELECT CAST(date_trunc('quarter', c.first_start) AS DATE) AS cohort_quarter, CAST(k.months_after AS INTEGER) AS months_after,
         EXISTS (SELECT 1 FROM iv WHERE iv.customer_id = c.customer_id
                 AND iv.f <= CAST(c.first_start + to_months(k.months_after) AS DATE)
                 AND CAST(c.first_start + to_months(k.months_after) AS DATE) <= iv.t) AS retained
  FROM firsts c, ks k WHERE c.first_start IS NOT NULL)
SELECT cohort_quarter, months_after, CAST(count(*) AS BIGINT) AS n_cohort,
       CAST(count(*) FILTER (WHERE retained) AS BIGINT) AS n_retained,
       CAST(count(*) FILTER (WHERE retained) AS DOUBLE) / count(*) AS retention
FROM flags GROUP BY cohort_quarter, months_after"""

_SPELLS = f"""{_INTERVALS},
o AS (
  SELECT *, max(t) OVER (PARTITION BY customer_id ORDER BY f, t, subscription_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM iv WHERE customer_id IS NOT NULL),
g AS (
  SELECT *, sum(CASE WHEN prev_max IS NULL OR f > prev_max + 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY f, t, subscription_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM o),
spells AS (
  SELECT customer_id, min(f) AS spell_start, max(t) AS spell_end,
         CAST(count(DISTINCT subscription_id) AS BIGINT) AS n_subscriptions,
         CAST(max(t) - min(f) + 1 AS INTEGER) AS spell_days
  FROM g GROUP BY customer_id, grp)"""

SUBSCRIPTION_SPELLS_SQL = f"{_SPELLS}\nSELECT * FROM spells"

COVERAGE_GAP_STATS_SQL = f"""{_SPELLS},
gaps AS (
  SELECT *, lead(spell_start) OVER (PARTITION BY customer_id ORDER BY spell_start) - spell_end - 1 AS gap
  FROM spells)
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_spells, CAST(count(*) - 1 AS BIGINT) AS n_gaps,
       CAST(max(gap) AS INTEGER) AS longest_gap_days, CAST(sum(spell_days) AS BIGINT) AS covered_days
FROM gaps GROUP BY customer_id"""

RENEWAL_CHAINS_SQL = f"""WITH RECURSIVE {FACTS_CTES.lstrip()},
r AS (SELECT subscription_id, customer_id, start_date, coalesce(coverage_end, end_date) AS e
      FROM facts WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
edges AS (
  SELECT DISTINCT a.subscription_id AS src, b.subscription_id AS dst FROM r a JOIN r b
    ON a.customer_id = b.customer_id AND a.subscription_id <> b.subscription_id
   AND b.start_date > a.start_date AND b.start_date <= a.e + 31
  UNION
  SELECT DISTINCT b.subscription_id, a.subscription_id FROM r a JOIN r b
    ON a.customer_id = b.customer_id AND a.subscription_id <> b.subscription_id
   AND b.start_date > a.start_date AND b.start_date <= a.e + 31),
reach(node, label) AS (
  SELECT DISTINCT subscription_id, subscription_id FROM r
  UNION
  SELECT e.dst, reach.label FROM reach JOIN edges e ON reach.node = e.src),
comp AS (SELECT node, min(label) AS chain_id FROM reach GROUP BY node),
sizes AS (SELECT c.chain_id, CAST(count(DISTINCT c.node) AS BIGINT) AS chain_length, min(r.start_date) AS chain_start
          FROM comp c JOIN r ON r.subscription_id = c.node GROUP BY c.chain_id)
SELECT c.node AS subscription_id, (SELECT min(customer_id) FROM r WHERE r.subscription_id = c.node) AS customer_id,
       c.chain_id, s.chain_length, s.chain_start
FROM comp c JOIN sizes s USING (chain_id)"""
