WITH current_versions AS (
    SELECT * FROM dim_customer WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
), payments AS (
    SELECT customer_id, count(*) AS n, sum(amount) AS paid, max(cal_date) AS last_txn_on
    FROM fact_transactions JOIN dim_calendar USING (date_sk) JOIN dim_customer USING (customer_sk)
    WHERE status = 'success'
    GROUP BY ALL
), latest AS (
    SELECT * FROM fact_loans JOIN dim_calendar USING (date_sk)
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY cal_date DESC, snapshot_sk DESC) = 1
), loans AS (
    SELECT customer_id, count(*) AS n, sum(balance) AS owed, max(dpd) AS worst_dpd
    FROM latest JOIN dim_customer USING (customer_sk)
    GROUP BY ALL
)
SELECT customer_id, customer_sk, segment,
       floor((DATE '2024-12-31' - birth_date) / 365)::INT AS age,
       coalesce(payments.n, 0) AS txn_count, coalesce(paid, 0)::DECIMAL(24, 2) AS amount, last_txn_on,
       coalesce(loans.n, 0) AS loan_count, coalesce(owed, 0)::DECIMAL(24, 2) AS balance, worst_dpd
FROM current_versions LEFT JOIN payments USING (customer_id) LEFT JOIN loans USING (customer_id)
