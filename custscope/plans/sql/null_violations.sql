-- Nulls per required column.
SELECT 'crm_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_null FROM crm_customers
UNION ALL
SELECT 'crm_customers' AS table_name, 'signup_date' AS column_name, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS n_null FROM crm_customers
UNION ALL
SELECT 'crm_customers' AS table_name, 'segment' AS column_name, CAST(count(*) FILTER (WHERE segment IS NULL) AS BIGINT) AS n_null FROM crm_customers
UNION ALL
SELECT 'crm_customers' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS n_null FROM crm_customers
UNION ALL
SELECT 'crm_customers' AS table_name, 'acquisition_channel' AS column_name, CAST(count(*) FILTER (WHERE acquisition_channel IS NULL) AS BIGINT) AS n_null FROM crm_customers
UNION ALL
SELECT 'transactions' AS table_name, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS n_null FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_null FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'transaction_date' AS column_name, CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS n_null FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS n_null FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'product_category' AS column_name, CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS n_null FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS n_null FROM transactions
UNION ALL
SELECT 'product_events' AS table_name, 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS n_null FROM product_events
UNION ALL
SELECT 'product_events' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_null FROM product_events
UNION ALL
SELECT 'product_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS n_null FROM product_events
UNION ALL
SELECT 'product_events' AS table_name, 'event_timestamp' AS column_name, CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) AS n_null FROM product_events
UNION ALL
SELECT 'product_events' AS table_name, 'ingested_at' AS column_name, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) AS n_null FROM product_events
UNION ALL
SELECT 'web_sessions' AS table_name, 'session_id' AS column_name, CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS n_null FROM web_sessions
UNION ALL
SELECT 'web_sessions' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_null FROM web_sessions
UNION ALL
SELECT 'web_sessions' AS table_name, 'session_date' AS column_name, CAST(count(*) FILTER (WHERE session_date IS NULL) AS BIGINT) AS n_null FROM web_sessions
UNION ALL
SELECT 'web_sessions' AS table_name, 'duration_seconds' AS column_name, CAST(count(*) FILTER (WHERE duration_seconds IS NULL) AS BIGINT) AS n_null FROM web_sessions
UNION ALL
SELECT 'web_sessions' AS table_name, 'pages_viewed' AS column_name, CAST(count(*) FILTER (WHERE pages_viewed IS NULL) AS BIGINT) AS n_null FROM web_sessions
UNION ALL
SELECT 'web_sessions' AS table_name, 'device' AS column_name, CAST(count(*) FILTER (WHERE device IS NULL) AS BIGINT) AS n_null FROM web_sessions
UNION ALL
SELECT 'social_engagement' AS table_name, 'engagement_id' AS column_name, CAST(count(*) FILTER (WHERE engagement_id IS NULL) AS BIGINT) AS n_null FROM social_engagement
UNION ALL
SELECT 'social_engagement' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_null FROM social_engagement
UNION ALL
SELECT 'social_engagement' AS table_name, 'engagement_date' AS column_name, CAST(count(*) FILTER (WHERE engagement_date IS NULL) AS BIGINT) AS n_null FROM social_engagement
UNION ALL
SELECT 'social_engagement' AS table_name, 'platform' AS column_name, CAST(count(*) FILTER (WHERE platform IS NULL) AS BIGINT) AS n_null FROM social_engagement
UNION ALL
SELECT 'social_engagement' AS table_name, 'engagement_type' AS column_name, CAST(count(*) FILTER (WHERE engagement_type IS NULL) AS BIGINT) AS n_null FROM social_engagement
UNION ALL
SELECT 'support_interactions' AS table_name, 'interaction_id' AS column_name, CAST(count(*) FILTER (WHERE interaction_id IS NULL) AS BIGINT) AS n_null FROM support_interactions
UNION ALL
SELECT 'support_interactions' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_null FROM support_interactions
UNION ALL
SELECT 'support_interactions' AS table_name, 'interaction_date' AS column_name, CAST(count(*) FILTER (WHERE interaction_date IS NULL) AS BIGINT) AS n_null FROM support_interactions
UNION ALL
SELECT 'support_interactions' AS table_name, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS n_null FROM support_interactions
UNION ALL
SELECT 'support_interactions' AS table_name, 'resolved' AS column_name, CAST(count(*) FILTER (WHERE resolved IS NULL) AS BIGINT) AS n_null FROM support_interactions
