WITH sales AS (
    SELECT row_number() OVER () AS sale, * FROM transactions
),
changes AS (
    SELECT
        s.sale, u.segment,
        row_number() OVER (PARTITION BY s.sale ORDER BY u.updated_at DESC, u.segment DESC NULLS LAST) AS turn
    FROM sales s
    JOIN crm_customer_updates u
        ON u.customer_id = s.customer_id AND CAST(u.updated_at AS DATE) <= s.transaction_date
)
SELECT
    CAST(date_trunc('month', s.transaction_date) AS DATE) AS month,
    CASE WHEN c.sale IS NOT NULL THEN c.segment ELSE h.segment END AS segment,
    count(*) AS purchases,
    count(DISTINCT s.customer_id) AS customers,
    CAST(coalesce(sum(CAST(round(CAST(CAST(s.amount AS VARCHAR) AS DECIMAL(30, 12)), 2) AS DECIMAL(30, 2))), 0) AS DOUBLE) AS revenue
FROM sales s
LEFT JOIN changes c ON c.sale = s.sale AND c.turn = 1
LEFT JOIN crm_customers h ON h.customer_id = s.customer_id
GROUP BY 1, 2
