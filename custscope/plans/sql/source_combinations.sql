-- Hub customers per set of sources.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS spend
    FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE), 'event', NULL FROM product_events
    UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
),
sets AS (
    SELECT x.customer_id, string_agg(DISTINCT source, '+' ORDER BY source) AS sources, COUNT(DISTINCT source) AS n
    FROM timeline x JOIN crm_customers h ON h.customer_id = x.customer_id GROUP BY x.customer_id
)
SELECT sources, CAST(n AS BIGINT) AS n_sources, CAST(count(*) AS BIGINT) AS customers FROM sets GROUP BY sources, n
