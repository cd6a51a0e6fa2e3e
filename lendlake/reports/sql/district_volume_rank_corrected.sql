WITH years AS (
    SELECT cal_year, district,
           sum(t.amount)::DECIMAL(24, 2) AS amount,
           rank() OVER (PARTITION BY cal_year ORDER BY sum(t.amount) DESC)::INT AS district_rank
    FROM fact_transactions t JOIN dim_calendar USING (date_sk) JOIN dim_customer USING (customer_sk)
    GROUP BY 1, 2
)
SELECT y.*, earlier.amount AS prior_amount, earlier.district_rank AS prior_rank,
       100 * (y.amount - earlier.amount) / nullif(earlier.amount, 0) AS growth_pct
FROM years y
LEFT JOIN years earlier ON earlier.cal_year = y.cal_year - 1 AND earlier.district IS NOT DISTINCT FROM y.district
