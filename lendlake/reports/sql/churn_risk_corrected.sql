WITH months AS (
    SELECT customer_sk, cal_year * 12 + cal_month AS n, make_date(cal_year, cal_month, 1) AS first_day, count(*) AS txns
    FROM fact_transactions JOIN dim_calendar USING (date_sk)
    GROUP BY ALL
)
SELECT m.customer_sk, m.first_day AS streak_month, first_name || ' ' || last_name AS full_name,
       coalesce(later.txns, 0) AS next_month_txns
FROM months m
JOIN dim_customer c ON c.customer_sk = m.customer_sk
JOIN months one_back ON one_back.customer_sk = m.customer_sk AND one_back.n = m.n - 1
JOIN months two_back ON two_back.customer_sk = m.customer_sk AND two_back.n = m.n - 2
LEFT JOIN months later ON later.customer_sk = m.customer_sk AND later.n = m.n + 1
WHERE least(m.txns, one_back.txns, two_back.txns) >= 2 AND next_month_txns < 2
  AND m.n < (SELECT max(cal_year * 12 + cal_month) FROM dim_calendar)
