-- Cohort retention grid: kept cohorts (5+ customers) x offsets 0..12,
-- retention and point change rounded exactly half away from zero.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE) FROM product_events
    UNION ALL SELECT customer_id, session_date FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date FROM support_interactions
),
monthly AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', activity_date) AS DATE) AS activity_month
    FROM timeline
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
    FROM crm_customers
    WHERE signup_date IS NOT NULL
),
sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month HAVING COUNT(*) >= 5
),
retained AS (
    SELECT c.cohort_month,
           (year(m.activity_month) - year(c.cohort_month)) * 12
             + (month(m.activity_month) - month(c.cohort_month)) AS month_offset,
           COUNT(DISTINCT c.customer_id) AS k
    FROM cohorts c JOIN monthly m ON m.customer_id = c.customer_id
    GROUP BY 1, 2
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
    SELECT *, LAG(tenths) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS prev_tenths,
           1000 * k - cohort_size * LAG(tenths) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS delta
    FROM rated
)
SELECT cohort_month,
       CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(month_offset AS BIGINT) AS month_offset,
       CAST(k AS BIGINT) AS retained_customers,
       CAST(tenths AS DOUBLE) / 10 AS retention_pct,
       CASE WHEN prev_tenths IS NULL THEN NULL
            ELSE CAST(sign(delta) * ((2 * abs(delta) + cohort_size) // (2 * cohort_size)) AS DOUBLE) / 10
       END AS pct_point_change_vs_prev_month
FROM lagged
ORDER BY cohort_month, month_offset
