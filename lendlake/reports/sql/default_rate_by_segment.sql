WITH origins AS (
    SELECT loan_id, customer_sk, principal FROM fact_loans
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date_sk, snapshot_sk) = 1
), losses AS (
    SELECT loan_id, balance FROM fact_loans WHERE is_written_off
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date_sk, snapshot_sk) = 1
)
SELECT segment,
       count(*) AS total_loans,
       count(balance) AS defaulted_loans,
       sum(principal)::DECIMAL(24, 2) AS principal,
       coalesce(sum(balance), 0)::DECIMAL(24, 2) AS lost_balance,
       defaulted_loans / total_loans AS default_rate
FROM origins JOIN dim_customer USING (customer_sk) LEFT JOIN losses USING (loan_id)
GROUP BY segment
