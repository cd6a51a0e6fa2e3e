SELECT seen.date_sk, customer_sk, product_sk, channel_sk, state_sk, loan_id, lent.date_sk AS disbursed_date_sk,
       principal, balance, overdue::DECIMAL(18, 2) AS overdue, accrued_interest::DECIMAL(18, 4) AS accrued_interest,
       snapshots.installment, annual_rate, term_days, maturity_date, dpd,
       installments_total, installments_paid, installments_overdue,
       coalesce(is_refinanced, false) AS is_refinanced, state_id = 'written_off' AS is_written_off
FROM ($loan_snapshot_build) snapshots
JOIN ($loan_contract_intake) USING (contract_no)
JOIN (SELECT DISTINCT * FROM loan_contracts) USING (contract_no)
JOIN dim_loan_state USING (state_id)
JOIN dim_calendar seen ON seen.cal_date = snapshot_on
JOIN dim_calendar lent ON lent.cal_date = disbursed_on
WHERE is_accepted
