-- Hub customers with activity before signup.
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS spend
    FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE), 'event', NULL FROM product_events
    UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
)
SELECT h.customer_id, h.signup_date, min(x.activity_date) AS first_activity_date,
       CAST(count(*) FILTER (WHERE x.activity_date < h.signup_date) AS BIGINT) AS rows_before_signup
FROM crm_customers h JOIN timeline x ON x.customer_id = h.customer_id
WHERE h.signup_date IS NOT NULL
GROUP BY h.customer_id, h.signup_date
HAVING count(*) FILTER (WHERE x.activity_date < h.signup_date) > 0
