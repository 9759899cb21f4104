-- Non-null values outside their documented domains.
SELECT 'crm_customers' AS table_name, 'segment' AS column_name, CAST(count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('individual', 'smb', 'enterprise')) AS BIGINT) AS n_bad FROM crm_customers
UNION ALL
SELECT 'crm_customers' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NOT NULL AND region NOT IN ('North', 'South', 'East', 'West')) AS BIGINT) AS n_bad FROM crm_customers
UNION ALL
SELECT 'crm_customers' AS table_name, 'acquisition_channel' AS column_name, CAST(count(*) FILTER (WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('organic', 'paid_search', 'referral', 'social_ads', 'partner')) AS BIGINT) AS n_bad FROM crm_customers
UNION ALL
SELECT 'transactions' AS table_name, 'product_category' AS column_name, CAST(count(*) FILTER (WHERE product_category IS NOT NULL AND product_category NOT IN ('electronics', 'apparel', 'home', 'grocery', 'beauty')) AS BIGINT) AS n_bad FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('web', 'mobile', 'store')) AS BIGINT) AS n_bad FROM transactions
UNION ALL
SELECT 'product_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('login', 'search', 'add_to_cart', 'wishlist_add', 'support_ticket_opened')) AS BIGINT) AS n_bad FROM product_events
UNION ALL
SELECT 'web_sessions' AS table_name, 'device' AS column_name, CAST(count(*) FILTER (WHERE device IS NOT NULL AND device NOT IN ('mobile', 'desktop', 'tablet')) AS BIGINT) AS n_bad FROM web_sessions
UNION ALL
SELECT 'social_engagement' AS table_name, 'platform' AS column_name, CAST(count(*) FILTER (WHERE platform IS NOT NULL AND platform NOT IN ('instagram', 'twitter', 'linkedin')) AS BIGINT) AS n_bad FROM social_engagement
UNION ALL
SELECT 'social_engagement' AS table_name, 'engagement_type' AS column_name, CAST(count(*) FILTER (WHERE engagement_type IS NOT NULL AND engagement_type NOT IN ('like', 'comment', 'share')) AS BIGINT) AS n_bad FROM social_engagement
UNION ALL
SELECT 'support_interactions' AS table_name, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('email', 'chat', 'phone')) AS BIGINT) AS n_bad FROM support_interactions
UNION ALL
SELECT 'support_interactions' AS table_name, 'resolved' AS column_name, CAST(count(*) FILTER (WHERE resolved IS NOT NULL AND resolved NOT IN (0, 1)) AS BIGINT) AS n_bad FROM support_interactions
UNION ALL
SELECT 'support_interactions' AS table_name, 'csat_score' AS column_name, CAST(count(*) FILTER (WHERE csat_score IS NOT NULL AND csat_score NOT BETWEEN 1 AND 5) AS BIGINT) AS n_bad FROM support_interactions
