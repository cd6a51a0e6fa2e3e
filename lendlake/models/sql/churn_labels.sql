WITH days AS (
    SELECT date_sk, unnest(['train', 'test']) AS data_split,
           cal_date - unnest([DATE '2024-06-30', DATE '2024-09-30']) AS days_after
    FROM dim_calendar
)
SELECT customer_id, data_split, (NOT bool_or(days_after BETWEEN 1 AND 90))::INT AS label
FROM fact_transactions JOIN days USING (date_sk) JOIN dim_customer USING (customer_sk)
WHERE status = 'success'
GROUP BY customer_id, data_split
HAVING bool_or(days_after BETWEEN -89 AND 0)
