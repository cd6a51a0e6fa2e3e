WITH loans AS (
    SELECT loan_id, product_sk, principal, annual_rate FROM fact_loans
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date_sk DESC, snapshot_sk DESC) = 1
), weighted AS (
    SELECT loans.*, effective_annual_rate, if(effective_annual_rate IS NULL, NULL, principal) AS weight
    FROM loans LEFT JOIN ($loan_effective_rate) USING (loan_id)
)
SELECT product_sk, product_name, reference_rate, count(*) AS loan_count, count(weight) AS rated_loans,
       coalesce(sum(weight), 0)::DECIMAL(28, 2) AS rated_principal,
       sum(weight::DOUBLE * annual_rate) / sum(weight) AS stated_rate,
       sum(weight::DOUBLE * effective_annual_rate) / sum(weight) AS effective_rate
FROM weighted JOIN dim_product USING (product_sk)
GROUP BY ALL
