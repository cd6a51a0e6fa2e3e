WITH payments AS (
    SELECT customer_id, txn_sk AS first_txn_sk, cal_date AS first_txn_on
    FROM fact_transactions JOIN dim_customer USING (customer_sk) JOIN dim_calendar USING (date_sk)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cal_date, txn_time, txn_sk) = 1
), loans AS (
    SELECT customer_id, loan_id AS first_loan_id, cal_date AS first_loan_on
    FROM fact_loans l JOIN dim_customer USING (customer_sk) JOIN dim_calendar c ON c.date_sk = l.disbursed_date_sk
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cal_date, loan_id) = 1
)
SELECT * FROM payments FULL JOIN loans USING (customer_id)
