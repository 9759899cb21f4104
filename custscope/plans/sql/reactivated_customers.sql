-- Hub customers who returned after three or more calendar months without activity.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE) FROM product_events
    UNION ALL SELECT customer_id, session_date FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date FROM support_interactions
),
monthly AS (
    SELECT DISTINCT t.customer_id, CAST(date_trunc('month', t.activity_date) AS DATE) AS m
    FROM timeline t JOIN crm_customers h ON h.customer_id = t.customer_id
),
gaps AS (
    SELECT customer_id, m,
           (year(m) - year(prev)) * 12 + month(m) - month(prev) - 1 AS gap
    FROM (SELECT *, LAG(m) OVER (PARTITION BY customer_id ORDER BY m) AS prev FROM monthly)
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS reactivations, CAST(max(gap) AS BIGINT) AS longest_gap_months,
       max(m) AS last_return_month
FROM gaps WHERE gap >= 3 GROUP BY customer_id
