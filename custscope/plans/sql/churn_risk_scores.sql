-- Churn-risk tier per hub customer from recency and the change between the
-- last three months and the three before (both bounds inclusive).
WITH timeline AS (
    SELECT customer_id, transaction_date AS activity_date FROM transactions
    UNION ALL SELECT customer_id, CAST(event_timestamp AS DATE) FROM product_events
    UNION ALL SELECT customer_id, session_date FROM web_sessions
    UNION ALL SELECT customer_id, engagement_date FROM social_engagement
    UNION ALL SELECT customer_id, interaction_date FROM support_interactions
),
ref AS (
    SELECT max(activity_date) AS t FROM timeline
),
bounds AS (
    SELECT t,
           CAST(CAST(date_trunc('month', t) AS DATE) - INTERVAL 3 MONTH AS DATE) + CAST(day(t) - 1 AS INTEGER) AS a,
           CAST(CAST(date_trunc('month', t) AS DATE) - INTERVAL 6 MONTH AS DATE) + CAST(day(t) - 1 AS INTEGER) AS b
    FROM ref
),
per_customer AS (
    SELECT customer_id,
           max(activity_date) AS last_date,
           count(*) FILTER (WHERE activity_date BETWEEN a AND t) AS last_n,
           count(*) FILTER (WHERE activity_date BETWEEN b AND a) AS prior_n
    FROM timeline, bounds
    GROUP BY customer_id
),
periods AS (
    SELECT h.customer_id,
           CAST(x.t - p.last_date AS BIGINT) AS recency_days,
           CAST(COALESCE(p.last_n, 0) AS BIGINT) AS last_3mo_activity,
           CAST(COALESCE(p.prior_n, 0) AS BIGINT) AS prior_3mo_activity
    FROM crm_customers h
    CROSS JOIN bounds x
    LEFT JOIN per_customer p ON p.customer_id = h.customer_id
),
changed AS (
    SELECT *,
           CASE WHEN prior_3mo_activity = 0 THEN NULL
                ELSE CAST(sign(last_3mo_activity - prior_3mo_activity)
                          * ((2 * abs(1000 * (last_3mo_activity - prior_3mo_activity)) + prior_3mo_activity)
                             // (2 * prior_3mo_activity)) AS DOUBLE) / 10
           END AS activity_change_pct
    FROM periods
)
SELECT *,
       CASE WHEN recency_days > 90 THEN 'CRITICAL'
            WHEN activity_change_pct <= -35 AND recency_days > 30 THEN 'CRITICAL'
            WHEN activity_change_pct <= -35 THEN 'AT_RISK'
            WHEN recency_days > 45 THEN 'AT_RISK'
            WHEN activity_change_pct <= -15 THEN 'MONITOR'
            ELSE 'HEALTHY' END AS churn_risk_tier
FROM changed
ORDER BY CASE churn_risk_tier WHEN 'CRITICAL' THEN 1 WHEN 'AT_RISK' THEN 2 WHEN 'MONITOR' THEN 3 ELSE 4 END,
         recency_days DESC NULLS LAST, customer_id
