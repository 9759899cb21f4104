-- Distinct activity dates moved back 3 and 6 months with day overflow.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS spend
    FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE), 'event', NULL FROM product_events
    UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
)
SELECT d.activity_date, CAST(m.months AS BIGINT) AS months, (CAST(CAST(date_trunc('month', d.activity_date) AS DATE) - to_months(CAST(m.months AS INTEGER)) AS DATE) + CAST(day(d.activity_date) - 1 AS INTEGER)) AS shifted
FROM (SELECT DISTINCT activity_date FROM timeline) d CROSS JOIN (VALUES (3), (6)) AS m(months)
