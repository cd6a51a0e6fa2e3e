WITH facts AS (
    SELECT 'fact_transactions' AS table_name, txn_sk AS fact_sk, customer_sk, date_sk FROM fact_transactions
    UNION ALL
    SELECT 'fact_loans', snapshot_sk, customer_sk, date_sk FROM fact_loans
)
SELECT table_name, fact_sk, own.customer_sk AS old_customer_sk,
       (SELECT max(c.customer_sk) FROM dim_customer c
        WHERE c.customer_id = own.customer_id AND cal_date BETWEEN c.valid_from AND coalesce(c.valid_to, 'infinity'))
           AS new_customer_sk
FROM facts JOIN dim_customer own USING (customer_sk) JOIN dim_calendar USING (date_sk)
WHERE cal_date NOT BETWEEN own.valid_from AND coalesce(own.valid_to, 'infinity')
