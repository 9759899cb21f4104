-- Rows of the three result tables after the final batch.
{scored},
monthly AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', activity_date) AS DATE) AS activity_month FROM timeline
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
    FROM crm_customers
    WHERE signup_date IS NOT NULL
),
sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY ALL HAVING COUNT(*) >= 5
),
retained AS (
    SELECT c.cohort_month,
           (year(m.activity_month) - year(c.cohort_month)) * 12
             + (month(m.activity_month) - month(c.cohort_month)) AS month_offset,
           COUNT(DISTINCT c.customer_id) AS k
    FROM cohorts c JOIN monthly m ON m.customer_id = c.customer_id
    GROUP BY ALL
),
grid AS (
    SELECT s.cohort_month, s.cohort_size, o.month_offset, COALESCE(r.k, 0) AS k
    FROM sizes s
    CROSS JOIN range(0, 13) AS o(month_offset)
    LEFT JOIN retained r ON r.cohort_month = s.cohort_month AND r.month_offset = o.month_offset
),
rated AS (
    SELECT *, (2 * k * 1000 + cohort_size) // (2 * cohort_size) AS tenths FROM grid
),
lagged AS (
    SELECT *, 1000 * k - cohort_size * LAG(tenths) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS delta
    FROM rated
),
retention AS (
    SELECT cohort_month,
           CAST(cohort_size AS BIGINT) AS cohort_size,
           CAST(month_offset AS BIGINT) AS month_offset,
           CAST(k AS BIGINT) AS retained_customers,
           CAST(tenths AS DOUBLE) / 10 AS retention_pct,
           CAST(sign(delta) * ((2 * abs(delta) + cohort_size) // (2 * cohort_size)) AS DOUBLE) / 10
             AS pct_point_change_vs_prev_month
    FROM lagged
)
SELECT 'cohort_retention_results' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM retention
UNION ALL SELECT 'ltv_scores', CAST(count(*) AS BIGINT) FROM scored_tiers
UNION ALL SELECT 'churn_risk_scores', CAST(count(*) AS BIGINT) FROM scored_tiers
