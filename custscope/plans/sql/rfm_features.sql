-- RFM inputs per hub customer.
{scored}
SELECT customer_id, recency_days, frequency_months, CAST(monetary AS DOUBLE) AS monetary_6mo, source_diversity FROM scored_tiers
