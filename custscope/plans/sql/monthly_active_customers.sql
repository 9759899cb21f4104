-- Distinct hub customers and rows per month.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS spend
    FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE), 'event', NULL FROM product_events
    UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
)
SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month,
       CAST(COUNT(DISTINCT x.customer_id) AS BIGINT) AS active_customers, CAST(count(*) AS BIGINT) AS activity_rows
FROM timeline x JOIN crm_customers h ON h.customer_id = x.customer_id GROUP BY 1
