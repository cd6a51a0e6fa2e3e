WITH members AS (
    SELECT customer_sk, registered_on, count(*) OVER (PARTITION BY date_trunc('month', registered_on)) AS peers
    FROM dim_customer
    WHERE is_current
)
SELECT year(registered_on)::INT AS cohort_year,
       month(registered_on)::INT AS cohort_month,
       date_diff('month', registered_on, cal_date)::INT AS month_offset,
       count(DISTINCT customer_sk) AS active_customers,
       any_value(peers) AS cohort_size,
       100 * active_customers / cohort_size AS retention_pct
FROM fact_transactions JOIN members USING (customer_sk) JOIN dim_calendar USING (date_sk)
WHERE status = 'success' AND month_offset BETWEEN 0 AND 12
GROUP BY 1, 2, 3
