-- Days on which a customer's silence first exceeded 45 or 90 days.
WITH days AS (
    SELECT customer_id, transaction_date AS activity_date FROM transactions
    UNION SELECT customer_id, CAST(event_timestamp AS DATE) FROM product_events
    UNION SELECT customer_id, session_date FROM web_sessions
    UNION SELECT customer_id, engagement_date FROM social_engagement
    UNION SELECT customer_id, interaction_date FROM support_interactions
), alerts AS (
    SELECT customer_id, threshold_days, activity_date AS last_activity_date,
           activity_date + CAST(threshold_days + 1 AS INTEGER) AS alert_date
    FROM days CROSS JOIN (VALUES (CAST(45 AS BIGINT)), (CAST(90 AS BIGINT))) AS thresholds(threshold_days)
)
SELECT * FROM alerts a
WHERE customer_id IN (SELECT customer_id FROM crm_customers)
  AND alert_date <= (SELECT max(activity_date) FROM days)
  AND NOT EXISTS (
      SELECT 1 FROM days d
      WHERE d.customer_id = a.customer_id AND d.activity_date > a.last_activity_date AND d.activity_date <= a.alert_date
  )
