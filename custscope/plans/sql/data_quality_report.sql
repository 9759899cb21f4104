-- Key, null, domain and orphan problems per table.
SELECT 'crm_customers' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, FALSE AS is_orphan FROM crm_customers f) x
UNION ALL
SELECT 'crm_customers' AS table_name, 'null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL OR signup_date IS NULL OR segment IS NULL OR region IS NULL OR acquisition_channel IS NULL) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, FALSE AS is_orphan FROM crm_customers f) x
UNION ALL
SELECT 'crm_customers' AS table_name, 'domain' AS check_name, CAST(count(*) FILTER (WHERE (segment IS NOT NULL AND segment NOT IN ('individual', 'smb', 'enterprise')) OR (region IS NOT NULL AND region NOT IN ('North', 'South', 'East', 'West')) OR (acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('organic', 'paid_search', 'referral', 'social_ads', 'partner'))) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, FALSE AS is_orphan FROM crm_customers f) x
UNION ALL
SELECT 'transactions' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) - count(DISTINCT transaction_id) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM transactions f) x
UNION ALL
SELECT 'transactions' AS table_name, 'null' AS check_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR transaction_date IS NULL OR amount IS NULL OR product_category IS NULL OR channel IS NULL) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM transactions f) x
UNION ALL
SELECT 'transactions' AS table_name, 'domain' AS check_name, CAST(count(*) FILTER (WHERE (product_category IS NOT NULL AND product_category NOT IN ('electronics', 'apparel', 'home', 'grocery', 'beauty')) OR (channel IS NOT NULL AND channel NOT IN ('web', 'mobile', 'store'))) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM transactions f) x
UNION ALL
SELECT 'transactions' AS table_name, 'orphan' AS check_name, CAST(count(*) FILTER (WHERE is_orphan) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM transactions f) x
UNION ALL
SELECT 'product_events' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) - count(DISTINCT event_id) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM product_events f) x
UNION ALL
SELECT 'product_events' AS table_name, 'null' AS check_name, CAST(count(*) FILTER (WHERE event_id IS NULL OR customer_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL OR ingested_at IS NULL) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM product_events f) x
UNION ALL
SELECT 'product_events' AS table_name, 'domain' AS check_name, CAST(count(*) FILTER (WHERE (event_type IS NOT NULL AND event_type NOT IN ('login', 'search', 'add_to_cart', 'wishlist_add', 'support_ticket_opened'))) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM product_events f) x
UNION ALL
SELECT 'product_events' AS table_name, 'orphan' AS check_name, CAST(count(*) FILTER (WHERE is_orphan) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM product_events f) x
UNION ALL
SELECT 'web_sessions' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) - count(DISTINCT session_id) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM web_sessions f) x
UNION ALL
SELECT 'web_sessions' AS table_name, 'null' AS check_name, CAST(count(*) FILTER (WHERE session_id IS NULL OR customer_id IS NULL OR session_date IS NULL OR duration_seconds IS NULL OR pages_viewed IS NULL OR device IS NULL) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM web_sessions f) x
UNION ALL
SELECT 'web_sessions' AS table_name, 'domain' AS check_name, CAST(count(*) FILTER (WHERE (device IS NOT NULL AND device NOT IN ('mobile', 'desktop', 'tablet'))) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM web_sessions f) x
UNION ALL
SELECT 'web_sessions' AS table_name, 'orphan' AS check_name, CAST(count(*) FILTER (WHERE is_orphan) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM web_sessions f) x
UNION ALL
SELECT 'social_engagement' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) - count(DISTINCT engagement_id) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM social_engagement f) x
UNION ALL
SELECT 'social_engagement' AS table_name, 'null' AS check_name, CAST(count(*) FILTER (WHERE engagement_id IS NULL OR customer_id IS NULL OR engagement_date IS NULL OR platform IS NULL OR engagement_type IS NULL) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM social_engagement f) x
UNION ALL
SELECT 'social_engagement' AS table_name, 'domain' AS check_name, CAST(count(*) FILTER (WHERE (platform IS NOT NULL AND platform NOT IN ('instagram', 'twitter', 'linkedin')) OR (engagement_type IS NOT NULL AND engagement_type NOT IN ('like', 'comment', 'share'))) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM social_engagement f) x
UNION ALL
SELECT 'social_engagement' AS table_name, 'orphan' AS check_name, CAST(count(*) FILTER (WHERE is_orphan) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM social_engagement f) x
UNION ALL
SELECT 'support_interactions' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) - count(DISTINCT interaction_id) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM support_interactions f) x
UNION ALL
SELECT 'support_interactions' AS table_name, 'null' AS check_name, CAST(count(*) FILTER (WHERE interaction_id IS NULL OR customer_id IS NULL OR interaction_date IS NULL OR channel IS NULL OR resolved IS NULL) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM support_interactions f) x
UNION ALL
SELECT 'support_interactions' AS table_name, 'domain' AS check_name, CAST(count(*) FILTER (WHERE (channel IS NOT NULL AND channel NOT IN ('email', 'chat', 'phone')) OR (resolved IS NOT NULL AND resolved NOT IN (0, 1)) OR (csat_score IS NOT NULL AND csat_score NOT BETWEEN 1 AND 5)) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM support_interactions f) x
UNION ALL
SELECT 'support_interactions' AS table_name, 'orphan' AS check_name, CAST(count(*) FILTER (WHERE is_orphan) AS BIGINT) AS n_bad, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id) AS is_orphan FROM support_interactions f) x
