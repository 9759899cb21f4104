-- Support contacts by outcome and rating, and how many were followed by 90 days without activity.
WITH timeline AS (
{unified_activity}
), contacts AS (
    SELECT interaction_id, customer_id, interaction_date AS day,
           COALESCE(bool_or(resolved = 1), false) AS resolved,
           max(csat_score) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS csat_score
    FROM support_interactions
    WHERE customer_id IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
      AND interaction_date + 90 <= (SELECT max(activity_date) FROM timeline)
    GROUP BY ALL
), judged AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM timeline t WHERE t.customer_id = c.customer_id
                          AND t.activity_date BETWEEN c.day + 1 AND c.day + 90) AS lost
    FROM contacts c
)
SELECT resolved, csat_score, count(*) AS contacts, count(*) FILTER (WHERE lost) AS lost_contacts,
       CAST((2000 * count(*) FILTER (WHERE lost) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS lost_pct
FROM judged GROUP BY ALL
