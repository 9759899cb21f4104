-- The monthly view registered by the timeline step: distinct (customer, month) pairs.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS spend
    FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE), 'event', NULL FROM product_events
    UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
),
monthly AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', activity_date) AS DATE) AS activity_month FROM timeline
)
SELECT customer_id, activity_month FROM monthly
