SELECT cal_year, district,
       sum(t.amount)::DECIMAL(24, 2) AS amount,
       rank() OVER (PARTITION BY cal_year ORDER BY sum(t.amount) DESC)::INT AS district_rank
FROM fact_transactions t JOIN dim_calendar USING (date_sk) JOIN dim_customer USING (customer_sk)
GROUP BY 1, 2
