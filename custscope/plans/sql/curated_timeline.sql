-- Delivered rows once each, with the hub customer of exactly their id or the only one of a like id.
WITH delivered AS (
    SELECT 'transaction' AS source, CAST(transaction_id AS VARCHAR) AS row_id, customer_id, transaction_date AS activity_date,
           TRY_CAST(amount AS DECIMAL(38, 2)) AS amount
    FROM transactions
    UNION ALL SELECT 'event', CAST(event_id AS VARCHAR), customer_id, CAST(event_timestamp AS DATE), NULL FROM product_events
    UNION ALL SELECT 'web_session', CAST(session_id AS VARCHAR), customer_id, session_date, NULL FROM web_sessions
    UNION ALL SELECT 'social', CAST(engagement_id AS VARCHAR), customer_id, engagement_date, NULL FROM social_engagement
    UNION ALL SELECT 'support', CAST(interaction_id AS VARCHAR), customer_id, interaction_date, NULL FROM support_interactions
), hub AS (
    SELECT customer_id FROM crm_customers UNION SELECT customer_id FROM crm_customer_updates
), plain AS (
    SELECT customer_id, CASE WHEN regexp_full_match(p, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN left(p, 8) ELSE p END AS p
    FROM (SELECT customer_id, translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS p
          FROM (SELECT customer_id FROM hub UNION SELECT customer_id FROM delivered) ids) x
), only_one AS (
    SELECT p, min(customer_id) AS hub_id FROM plain WHERE customer_id IN (SELECT customer_id FROM hub) GROUP BY p HAVING count(*) = 1
)
SELECT d.source, d.row_id, COALESCE(h.customer_id, o.hub_id) AS customer_id, d.activity_date, CAST(d.amount AS DOUBLE) AS amount, count(*) AS n_rows
FROM delivered d
LEFT JOIN hub h ON h.customer_id = d.customer_id
LEFT JOIN plain p ON p.customer_id = d.customer_id
LEFT JOIN only_one o ON o.p = p.p
GROUP BY ALL
