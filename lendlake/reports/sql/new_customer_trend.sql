SELECT cal_year, cal_month,
       count(*) AS new_customers,
       sum(count(*)) OVER (ORDER BY cal_year, cal_month)::BIGINT AS cumulative_customers
FROM dim_customer JOIN dim_calendar ON cal_date = registered_on
GROUP BY 1, 2
