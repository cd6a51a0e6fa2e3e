-- Bisection between zero and the rate of an endless loan.
WITH RECURSIVE latest AS (
    SELECT * FROM fact_loans
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date_sk DESC, snapshot_sk DESC) = 1
), search AS (
    SELECT loan_id, product_sk, annual_rate, installments_total AS n, principal / installment AS factor,
           0 AS halvings, installment / principal / 2 AS rate, installment / principal / 4 AS step
    FROM latest
    WHERE annual_rate > 0 AND principal > 0 AND installments_total > 0 AND installments_total * installment > principal
    UNION ALL
    SELECT loan_id, product_sk, annual_rate, n, factor,
           halvings + 1, rate + if((1 - pow(1 + rate, -n)) / rate > factor, step, -step), step / 2
    FROM search
    WHERE halvings < 60
)
SELECT loan_id, product_sk, annual_rate, rate AS monthly_rate, pow(1 + rate, 12) - 1 AS effective_annual_rate
FROM search
WHERE halvings = 60
