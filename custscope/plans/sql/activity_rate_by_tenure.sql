-- Share active per month of tenure.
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
),
monthly AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', activity_date) AS DATE) AS activity_month FROM timeline
),
panel AS (
    SELECT h.customer_id, CAST(g.m AS DATE) AS month, CAST(date_trunc('month', h.signup_date) AS DATE) AS start
    FROM crm_customers h, bounds b,
         LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', h.signup_date) AS DATE), CAST(date_trunc('month', b.t) AS DATE), INTERVAL 1 MONTH)) AS m) g
    WHERE h.signup_date IS NOT NULL AND date_trunc('month', h.signup_date) <= date_trunc('month', b.t)
),
tenure AS (
    SELECT p.customer_id, p.month,
           CAST((year(p.month) - year(p.start)) * 12 + month(p.month) - month(p.start) AS BIGINT) AS tenure,
           EXISTS (SELECT 1 FROM monthly m WHERE m.customer_id = p.customer_id AND m.activity_month = p.month) AS is_active
    FROM panel p
)
SELECT tenure, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_customers,
       CAST((2 * 1000 * count(*) FILTER (WHERE is_active) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS active_pct
FROM tenure GROUP BY tenure
