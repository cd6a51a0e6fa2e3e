WITH month_ends AS (
    SELECT *
    FROM fact_loans JOIN dim_calendar USING (date_sk)
    QUALIFY row_number() OVER (PARTITION BY loan_id, cal_year, cal_month ORDER BY cal_date DESC, snapshot_sk DESC) = 1
)
SELECT cal_year, cal_month, state_id, regulatory_category,
       count(*) AS loan_count,
       sum(m.balance)::DECIMAL(24, 2) AS balance,
       sum(m.overdue)::DECIMAL(24, 2) AS overdue,
       sum(m.balance::DECIMAL(24, 2) * coalesce(provision_rate, 0))::DECIMAL(30, 6) AS provision
FROM month_ends m JOIN dim_loan_state USING (state_sk)
GROUP BY ALL
