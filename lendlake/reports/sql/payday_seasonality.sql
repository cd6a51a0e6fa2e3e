SELECT cal_year, cal_month,
       avg(amount) FILTER (is_payday) AS payday_avg,
       nullif(count(*) FILTER (is_payday), 0) AS payday_count,
       avg(amount) FILTER (NOT is_payday) AS other_avg,
       nullif(count(*) FILTER (NOT is_payday), 0) AS other_count
FROM fact_transactions JOIN dim_calendar USING (date_sk)
WHERE status = 'success'
GROUP BY ALL
