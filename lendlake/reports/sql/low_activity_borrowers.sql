WITH loans AS (
    SELECT loan_id, customer_sk, dpd, state_sk
    FROM fact_loans
    WHERE NOT is_written_off AND installments_paid < installments_total
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date_sk, snapshot_sk) = 1
)
SELECT loans.*, count(*) AS txn_count
FROM loans JOIN fact_transactions USING (customer_sk) JOIN dim_calendar USING (date_sk)
WHERE status = 'success' AND cal_date >= (SELECT max(cal_date) - 60 FROM dim_calendar)
GROUP BY ALL
HAVING count(*) = 1
