-- Key values held by more than one row.
SELECT 'crm_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM crm_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'product_events' AS table_name, CAST(event_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM product_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'web_sessions' AS table_name, CAST(session_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM web_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'social_engagement' AS table_name, CAST(engagement_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM social_engagement WHERE engagement_id IS NOT NULL GROUP BY engagement_id HAVING count(*) > 1
UNION ALL
SELECT 'support_interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM support_interactions WHERE interaction_id IS NOT NULL GROUP BY interaction_id HAVING count(*) > 1
