WITH daily AS (
    SELECT *
    FROM fact_loans JOIN dim_calendar USING (date_sk) JOIN dim_loan_state USING (state_sk)
    QUALIFY row_number() OVER (PARTITION BY loan_id, cal_date ORDER BY snapshot_sk DESC) = 1
)
SELECT a.cal_year, a.cal_quarter, a.state_id AS from_state, b.state_id AS to_state,
       count(*) AS transitions,
       sum(a.balance)::DECIMAL(24, 2) AS balance,
       count(*) / sum(count(*)) OVER (PARTITION BY a.cal_year, a.cal_quarter, a.state_id) AS roll_rate
FROM daily a ASOF JOIN daily b ON a.loan_id = b.loan_id AND a.cal_date < b.cal_date
WHERE b.cal_date - a.cal_date = 30
GROUP BY 1, 2, 3, 4
