WITH assessed AS (
    SELECT state_sk, balance AS owed,
           CASE WHEN is_written_off OR dpd > 120 THEN 'written_off' WHEN dpd > 60 THEN 'severe_arrears'
                WHEN dpd > 30 THEN 'mid_arrears' WHEN dpd > 0 THEN 'early_arrears' WHEN balance = 0 THEN 'paid'
                ELSE 'current' END AS due_state
    FROM fact_loans
)
SELECT held.state_id AS stored_state, due_state,
       count(*) AS snapshots,
       sum(owed)::DECIMAL(24, 2) AS balance,
       sum(owed::DECIMAL(24, 2) * (coalesce(due.provision_rate, 0) - coalesce(held.provision_rate, 0)))::DECIMAL(30, 6)
           AS provision_shortfall
FROM assessed LEFT JOIN dim_loan_state held USING (state_sk) LEFT JOIN dim_loan_state due ON due.state_id = due_state
GROUP BY ALL
