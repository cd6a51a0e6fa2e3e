WITH months AS (
    SELECT cal_year, cal_month, sum(commission)::DECIMAL(24, 4) AS commission
    FROM fact_transactions JOIN dim_calendar USING (date_sk)
    WHERE status = 'success'
    GROUP BY ALL
)
SELECT m.*,
       sum(m.commission) OVER (PARTITION BY m.cal_year ORDER BY m.cal_month)::DECIMAL(24, 4) AS ytd_commission,
       earlier.commission AS prior_year_commission,
       100 * (m.commission - earlier.commission) / nullif(earlier.commission, 0) AS growth_pct
FROM months m LEFT JOIN months earlier ON earlier.cal_year = m.cal_year - 1 AND earlier.cal_month = m.cal_month
