-- The hub with the latest change per customer applied; new customers added.
WITH latest AS (
    SELECT customer_id, arg_max(struct_pack(signup_date, segment, region, acquisition_channel), updated_at) AS r
    FROM crm_customer_updates GROUP BY customer_id
)
SELECT h.customer_id, h.signup_date, h.segment, h.region, h.acquisition_channel
FROM crm_customers h WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.customer_id = h.customer_id)
UNION ALL
SELECT customer_id, r.signup_date, r.segment, r.region, r.acquisition_channel FROM latest
