WITH days AS (
    SELECT date_sk, unnest(['train', 'test']) AS data_split,
           cal_date - unnest([DATE '2023-12-31', DATE '2024-06-30']) AS days_after
    FROM dim_calendar
)
SELECT customer_id, data_split,
       sum(if(days_after BETWEEN 1 AND 180, commission, 0))::DECIMAL(24, 4) AS actual_commission
FROM fact_transactions JOIN days USING (date_sk) JOIN dim_customer USING (customer_sk)
WHERE status = 'success'
GROUP BY customer_id, data_split
HAVING bool_or(days_after <= 0)
