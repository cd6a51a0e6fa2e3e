SELECT cal_year, cal_month,
       count(*) AS new_customers,
       sum(count(*)) OVER (ORDER BY cal_year, cal_month)::BIGINT AS cumulative_customers
FROM (SELECT min(registered_on) AS cal_date FROM dim_customer GROUP BY customer_id) JOIN dim_calendar USING (cal_date)
GROUP BY 1, 2
