SELECT customer_id,
       (DATE '2024-12-31' - max(cal_date))::INT AS recency,
       count(*) AS frequency,
       sum(amount)::DECIMAL(24, 2) AS monetary
FROM fact_transactions JOIN dim_calendar USING (date_sk) JOIN dim_customer USING (customer_sk)
WHERE status = 'success'
GROUP BY customer_id
