-- Versions of every hub record: the delivered row, then one per distinct time of change.
WITH versions AS (
    SELECT customer_id, CAST(NULL AS TIMESTAMP) AS valid_from, signup_date, segment, region, acquisition_channel FROM crm_customers
    UNION ALL
    SELECT customer_id, updated_at, signup_date, segment, region, acquisition_channel
    FROM crm_customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY segment DESC NULLS LAST, region DESC NULLS LAST, acquisition_channel DESC NULLS LAST, signup_date DESC NULLS LAST
    ) = 1
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       signup_date, segment, region, acquisition_channel
FROM versions
