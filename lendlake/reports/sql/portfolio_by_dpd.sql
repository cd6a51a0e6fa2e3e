SELECT dpd,
       sum(l.balance)::DECIMAL(24, 2) AS balance,
       sum(l.balance) / (SELECT nullif(sum(balance), 0) FROM fact_loans) AS balance_share,
       CASE WHEN dpd < 0 OR dpd > 90 THEN 'severe' WHEN dpd <= 30 THEN 'early' WHEN dpd <= 60 THEN 'middle'
            ELSE 'late' END AS dpd_bucket
FROM fact_loans l
GROUP BY dpd
