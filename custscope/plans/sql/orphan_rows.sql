-- Activity rows whose customer is not in the hub.
SELECT 'transaction' AS source, CAST(transaction_id AS VARCHAR) AS row_id, customer_id FROM transactions f WHERE NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id)
UNION ALL
SELECT 'event' AS source, CAST(event_id AS VARCHAR) AS row_id, customer_id FROM product_events f WHERE NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id)
UNION ALL
SELECT 'web_session' AS source, CAST(session_id AS VARCHAR) AS row_id, customer_id FROM web_sessions f WHERE NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id)
UNION ALL
SELECT 'social' AS source, CAST(engagement_id AS VARCHAR) AS row_id, customer_id FROM social_engagement f WHERE NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id)
UNION ALL
SELECT 'support' AS source, CAST(interaction_id AS VARCHAR) AS row_id, customer_id FROM support_interactions f WHERE NOT EXISTS (SELECT 1 FROM crm_customers h WHERE h.customer_id = f.customer_id)
