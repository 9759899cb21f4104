-- Value scores and churn tiers over the updated hub and the cleaned timeline.
WITH cleaned AS MATERIALIZED (
    SELECT * FROM ({curated_timeline})
), updated AS MATERIALIZED (
    SELECT * FROM ({keyed_upsert})
)
SELECT * FROM (
    WITH crm_customers AS (SELECT * FROM updated),
    transactions AS (SELECT customer_id, activity_date AS transaction_date, amount FROM cleaned WHERE source = 'transaction'),
    product_events AS (SELECT customer_id, activity_date AS event_timestamp FROM cleaned WHERE source = 'event'),
    web_sessions AS (SELECT customer_id, activity_date AS session_date FROM cleaned WHERE source = 'web_session'),
    social_engagement AS (SELECT customer_id, activity_date AS engagement_date FROM cleaned WHERE source = 'social'),
    support_interactions AS (SELECT customer_id, activity_date AS interaction_date FROM cleaned WHERE source = 'support')
    SELECT * FROM (
        {scored}
        SELECT customer_id, recency_days, frequency_months, monetary_6mo_inr, source_diversity, rfm_segment, estimated_ltv_inr,
               last_3mo_activity, prior_3mo_activity, activity_change_pct, churn_risk_tier
        FROM scored_tiers
    )
)
