WITH income AS (
    SELECT customer_sk, commission AS fees, 0 AS accrued FROM fact_transactions WHERE status = 'success'
    UNION ALL
    (SELECT customer_sk, 0, accrued_interest FROM fact_loans
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date_sk DESC, snapshot_sk DESC) = 1)
)
SELECT customer_sk, segment,
       sum(fees)::DECIMAL(24, 4) AS commission,
       sum(accrued)::DECIMAL(24, 4) AS interest,
       sum(fees + accrued)::DECIMAL(24, 4) AS ltv,
       avg(sum(fees + accrued)) OVER (PARTITION BY segment) AS segment_avg_ltv
FROM income JOIN dim_customer USING (customer_sk)
WHERE is_current
GROUP BY 1, 2
