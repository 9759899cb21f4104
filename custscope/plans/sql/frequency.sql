-- Distinct active months in the six-month window.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS spend
    FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE), 'event', NULL FROM product_events
    UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
),
ref AS (
    SELECT max(activity_date) AS t FROM timeline
),
bounds AS (
    SELECT t, (CAST(CAST(date_trunc('month', t) AS DATE) - to_months(CAST(6 AS INTEGER)) AS DATE) + CAST(day(t) - 1 AS INTEGER)) AS six, (CAST(CAST(date_trunc('month', t) AS DATE) - to_months(CAST(3 AS INTEGER)) AS DATE) + CAST(day(t) - 1 AS INTEGER)) AS three FROM ref
)
SELECT customer_id, CAST(COUNT(DISTINCT date_trunc('month', activity_date)) AS BIGINT) AS frequency_months
FROM timeline, bounds WHERE activity_date >= six GROUP BY customer_id
