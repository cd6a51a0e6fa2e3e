SELECT product_name, cal_year, cal_month,
       avg(dpd) AS avg_dpd,
       avg(avg(dpd)) OVER (PARTITION BY product_name ORDER BY cal_year, cal_month ROWS 2 PRECEDING) AS moving_avg_dpd
FROM fact_loans JOIN dim_product USING (product_sk) JOIN dim_calendar USING (date_sk)
WHERE product_type = 'loan'
GROUP BY 1, 2, 3
