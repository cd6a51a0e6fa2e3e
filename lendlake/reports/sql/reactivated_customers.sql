SELECT customer_sk,
       cal_date AS reactivated_on,
       lag(cal_date) OVER (PARTITION BY customer_sk ORDER BY cal_date, txn_id, txn_sk) AS previous_txn_on,
       (cal_date - previous_txn_on)::INT AS days_inactive,
       channel_name
FROM fact_transactions JOIN dim_calendar USING (date_sk) JOIN dim_channel USING (channel_sk)
WHERE status = 'success'
QUALIFY days_inactive >= 90
