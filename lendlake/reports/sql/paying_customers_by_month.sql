SELECT cal_year * 12 + cal_month AS month_no, count(*) AS txn_count, list(DISTINCT customer_id) AS customers
FROM fact_transactions JOIN dim_calendar USING (date_sk) JOIN dim_customer USING (customer_sk)
WHERE status = 'success'
GROUP BY month_no
