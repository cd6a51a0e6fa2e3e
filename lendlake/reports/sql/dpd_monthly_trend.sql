SELECT product_type, cal_year, cal_month,
       trunc(avg(dpd))::INT AS avg_dpd,
       trunc(avg(trunc(avg(dpd))) OVER (ORDER BY cal_year, cal_month ROWS 2 PRECEDING))::INT AS moving_avg_dpd
FROM fact_loans JOIN dim_product USING (product_sk) JOIN dim_calendar USING (date_sk)
WHERE product_type = 'loan'
GROUP BY 1, 2, 3
