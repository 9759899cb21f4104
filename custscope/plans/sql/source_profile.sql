-- Rows, ids, orphans and date range per source.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS spend
    FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE), 'event', NULL FROM product_events
    UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
)
SELECT source, CAST(count(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = x.customer_id)) AS BIGINT) AS orphan_rows,
       min(activity_date) AS first_date, max(activity_date) AS last_date
FROM timeline x GROUP BY source
