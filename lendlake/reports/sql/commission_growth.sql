WITH months AS (
    SELECT cal_year, cal_month, sum(t.commission)::DECIMAL(24, 4) AS commission,
           lag(sum(t.commission)::DECIMAL(24, 4)) OVER (ORDER BY cal_year, cal_month) AS prev_commission
    FROM fact_transactions t JOIN dim_calendar USING (date_sk)
    WHERE status = 'success'
    GROUP BY 1, 2
), whole_numbers AS (
    SELECT *, ((commission - prev_commission) * 1000000)::HUGEINT AS a, (prev_commission * 10000)::HUGEINT AS b
    FROM months
)
SELECT * EXCLUDE (a, b), (sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // nullif(2 * abs(b), 0)))::BIGINT AS growth_pct
FROM whole_numbers
