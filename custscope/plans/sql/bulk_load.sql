-- Rows appended per loaded table.
SELECT 'crm_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM crm_customers
UNION ALL
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM transactions
UNION ALL
SELECT 'product_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM product_events
UNION ALL
SELECT 'web_sessions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM web_sessions
UNION ALL
SELECT 'social_engagement' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM social_engagement
UNION ALL
SELECT 'support_interactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM support_interactions
UNION ALL
SELECT 'crm_customer_updates' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM crm_customer_updates
