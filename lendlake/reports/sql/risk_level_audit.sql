WITH pairs AS (
    SELECT risk_level,
           CASE WHEN credit_score < 450 THEN 'very_high' WHEN credit_score < 600 THEN 'high'
                WHEN credit_score < 750 THEN 'medium' WHEN credit_score IS NOT NULL THEN 'low' END AS score_level,
           count(*) AS customers
    FROM dim_customer
    WHERE is_current
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY risk_level) AS share_of_level FROM pairs
