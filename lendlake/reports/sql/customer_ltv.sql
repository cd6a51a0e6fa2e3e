WITH worth AS (
    SELECT customer_sk, segment,
           (SELECT sum(commission) FROM fact_transactions t WHERE t.customer_sk = c.customer_sk AND status = 'success')
           + (SELECT coalesce(sum(accrued_interest), 0) FROM fact_loans l WHERE l.customer_sk = c.customer_sk) AS income
    FROM dim_customer c
    WHERE is_current
)
SELECT customer_sk, segment, income::DECIMAL(24, 4) AS ltv, avg(income) OVER (PARTITION BY segment) AS segment_avg_ltv
FROM worth
WHERE income IS NOT NULL
