-- One wide row per hub customer.
{scored}
SELECT h.customer_id, h.signup_date, h.segment, h.region, h.acquisition_channel,
       CAST(date_trunc('month', h.signup_date) AS DATE) AS cohort_month,
       s.recency_days, s.frequency_months, s.monetary_6mo_inr, s.source_diversity, s.rfm_segment, s.estimated_ltv_inr,
       s.last_3mo_activity, s.prior_3mo_activity, s.activity_change_pct, s.churn_risk_tier
FROM crm_customers h JOIN scored_tiers s ON s.customer_id = h.customer_id
