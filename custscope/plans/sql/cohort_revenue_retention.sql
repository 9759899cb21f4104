-- Spend per kept signup cohort (5+ customers) and month offset 0..12, relative to the signup month.
WITH spend AS (
    SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           COALESCE(sum(TRY_CAST(amount AS DECIMAL(38, 2))), 0) AS spend
    FROM transactions
    GROUP BY 1, 2
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
    FROM crm_customers WHERE signup_date IS NOT NULL
),
sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1 HAVING COUNT(*) >= 5
),
per AS (
    SELECT c.cohort_month,
           (year(s.month) - year(c.cohort_month)) * 12 + month(s.month) - month(c.cohort_month) AS month_offset,
           sum(s.spend) AS revenue, COUNT(*) AS purchasers
    FROM spend s JOIN cohorts c ON c.customer_id = s.customer_id
    GROUP BY 1, 2
),
grid AS (
    SELECT z.cohort_month, z.cohort_size, o.month_offset, COALESCE(p.purchasers, 0) AS purchasers,
           CAST(COALESCE(p.revenue, 0) * 100 AS BIGINT) AS cents
    FROM sizes z CROSS JOIN range(0, 13) AS o(month_offset)
    LEFT JOIN per p ON p.cohort_month = z.cohort_month AND p.month_offset = o.month_offset
),
firsts AS (
    SELECT *, max(CASE WHEN month_offset = 0 THEN cents END) OVER (PARTITION BY cohort_month) AS first_cents FROM grid
)
SELECT cohort_month, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(month_offset AS BIGINT) AS month_offset,
       CAST(purchasers AS BIGINT) AS purchasers,
       CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(sign(cents) * ((2 * abs(cents) + cohort_size) // (2 * cohort_size)) AS DOUBLE) / 100 AS revenue_per_customer,
       CASE WHEN first_cents > 0
            THEN CAST(sign(cents) * ((2 * abs(1000 * cents) + first_cents) // (2 * first_cents)) AS DOUBLE) / 10
       END AS revenue_retention_pct
FROM firsts
ORDER BY cohort_month, month_offset
