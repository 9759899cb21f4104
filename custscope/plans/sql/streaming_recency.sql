-- First and last activity per non-null customer id.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS spend
    FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE), 'event', NULL FROM product_events
    UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
)
SELECT customer_id, min(activity_date) AS first_activity_date, max(activity_date) AS last_activity_date, CAST(count(*) AS BIGINT) AS n_rows
FROM timeline WHERE customer_id IS NOT NULL GROUP BY customer_id
