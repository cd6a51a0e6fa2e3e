WITH latest AS (
    SELECT * FROM fact_loans
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date_sk DESC, snapshot_sk DESC) = 1
), recent AS (
    SELECT customer_sk, count(*) AS n
    FROM fact_transactions JOIN dim_calendar USING (date_sk)
    WHERE status = 'success' AND cal_date >= (SELECT max(cal_date) - 60 FROM dim_calendar)
    GROUP BY ALL
)
SELECT loan_id, customer_sk, dpd, state_sk, coalesce(n, 0) AS txn_count
FROM latest LEFT JOIN recent USING (customer_sk)
WHERE NOT is_written_off AND installments_paid < installments_total AND txn_count <= 1
