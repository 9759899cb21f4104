-- Top ten LTVs per segment.
{scored}
SELECT rfm_segment, rank, customer_id, estimated_ltv_inr, monetary_6mo_inr FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY rfm_segment ORDER BY estimated_ltv_inr DESC, customer_id) AS BIGINT) AS rank
    FROM scored_tiers) WHERE rank <= 10
