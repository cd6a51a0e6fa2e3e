-- Follows each loan step by step, in whole cents, from a state before step 0.
WITH RECURSIVE terms AS (
    SELECT DISTINCT contract_no, disbursed_on, (principal * 100)::HUGEINT AS cents,
           (annual_rate * 10000)::HUGEINT AS basis_points, annual_rate / 12 AS r, greatest(1, term_days // 30) AS n,
           floor(cents * if(r = 0, 1 / n, r / (1 - pow(1 + r, -n))) + 0.50000001)::HUGEINT AS due,
           (due * (2800 - greatest(28, 560 - coalesce(credit_score, 600))) + 1400) // 2800 AS payment
    FROM loan_contracts
    WHERE disbursed_on IS NOT NULL AND term_days > 0 AND principal > 0 AND annual_rate >= 0
), deltas AS MATERIALIZED (
    SELECT * FROM arrears_feed
    QUALIFY row_number() OVER (PARTITION BY contract_no, step_no ORDER BY movement_id DESC) = 1
), life(contract_no, k, dpd, opening, closing) AS (
    SELECT contract_no, -1, 0, cents, cents FROM terms
    UNION ALL
    SELECT l.contract_no, k + 1, greatest(0, dpd + coalesce(dpd_delta, 0)), closing, greatest(0, closing - payment)
    FROM life l JOIN terms USING (contract_no) LEFT JOIN deltas d ON d.contract_no = l.contract_no AND step_no = k + 1
    WHERE k < n + 2 AND disbursed_on + 30 * (k + 1) <= DATE '2024-12-31' AND dpd <= 120 AND NOT (k >= n AND dpd = 0)
)
SELECT contract_no, k AS step_no, disbursed_on + 30 * k AS snapshot_on, dpd,
       CASE WHEN dpd = 0 THEN if(k >= n, 'paid', 'current') WHEN dpd <= 30 THEN 'early_arrears'
            WHEN dpd <= 60 THEN 'mid_arrears' WHEN dpd <= 120 THEN 'severe_arrears' ELSE 'written_off' END AS state_id,
       (due::BIGINT * 0.01)::DECIMAL(18, 2) AS installment,
       (closing::BIGINT * 0.01)::DECIMAL(18, 2) AS balance,
       (((opening * dpd + 450) // 900)::BIGINT * 0.01)::DECIMAL(24, 2) AS overdue,
       (((cents * basis_points * k + 600) // 1200)::BIGINT * 0.0001)::DECIMAL(24, 4) AS accrued_interest,
       least(k, n) AS installments_paid,
       round_even(dpd / 30, 0)::INT AS installments_overdue
FROM life JOIN terms USING (contract_no)
WHERE k >= 0
