-- Churn tier of every signed-up customer at each month end.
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
months AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS m
    FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(activity_date) FROM timeline)),
                                        date_trunc('month', (SELECT t FROM ref)), INTERVAL 1 MONTH)) AS m)
),
mb AS (
    SELECT m, (CAST(CAST(date_trunc('month', m) AS DATE) - to_months(CAST(3 AS INTEGER)) AS DATE) + CAST(day(m) - 1 AS INTEGER)) AS a, (CAST(CAST(date_trunc('month', m) AS DATE) - to_months(CAST(6 AS INTEGER)) AS DATE) + CAST(day(m) - 1 AS INTEGER)) AS b FROM months
),
agg AS (
    SELECT mb.m, x.customer_id, max(x.activity_date) AS last_date,
           count(*) FILTER (WHERE x.activity_date BETWEEN mb.a AND mb.m) AS last_n,
           count(*) FILTER (WHERE x.activity_date BETWEEN mb.b AND mb.a) AS prior_n
    FROM mb JOIN timeline x ON x.activity_date <= mb.m
    GROUP BY mb.m, x.customer_id
),
hist AS (
    SELECT mb.m AS as_of_date, h.customer_id,
           CAST(mb.m - g.last_date AS BIGINT) AS recency_days,
           COALESCE(g.last_n, 0) AS last_n, COALESCE(g.prior_n, 0) AS prior_n
    FROM crm_customers h JOIN mb ON h.signup_date <= mb.m
    LEFT JOIN agg g ON g.customer_id = h.customer_id AND g.m = mb.m
    WHERE h.signup_date IS NOT NULL
),
changed AS (
    SELECT *, CASE WHEN prior_n = 0 THEN NULL
                   ELSE CAST(sign(last_n - prior_n) * ((2 * abs(1000 * (last_n - prior_n)) + prior_n) // (2 * prior_n)) AS DOUBLE) / 10
              END AS activity_change_pct
    FROM hist
),
history AS (
    SELECT as_of_date, customer_id,
           CASE WHEN recency_days > 90 THEN 'CRITICAL'
                WHEN activity_change_pct <= -35 AND recency_days > 30 THEN 'CRITICAL'
                WHEN activity_change_pct <= -35 THEN 'AT_RISK'
                WHEN recency_days > 45 THEN 'AT_RISK'
                WHEN activity_change_pct <= -15 THEN 'MONITOR'
                ELSE 'HEALTHY' END AS churn_risk_tier,
           recency_days, activity_change_pct
    FROM changed
)
SELECT as_of_date, customer_id, churn_risk_tier, recency_days, activity_change_pct FROM history
