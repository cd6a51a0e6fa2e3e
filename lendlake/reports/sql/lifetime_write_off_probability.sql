-- Walks the chain for 2,000 steps, by which the chances have stopped changing.
WITH RECURSIVE daily AS (
    SELECT *
    FROM fact_loans JOIN dim_calendar USING (date_sk) JOIN dim_loan_state USING (state_sk)
    QUALIFY row_number() OVER (PARTITION BY loan_id, cal_date ORDER BY snapshot_sk DESC) = 1
), moves AS MATERIALIZED (
    SELECT a.state_id AS origin, b.state_id AS target, a.is_final, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state_id) AS share
    FROM daily a ASOF JOIN daily b ON a.loan_id = b.loan_id AND a.cal_date < b.cal_date
    WHERE b.cal_date - a.cal_date = 30
    GROUP BY 1, 2, 3
), walk(steps, state, chance) AS (
    SELECT 0, 'written_off', 1::DOUBLE
    UNION ALL
    SELECT steps + 1, origin, sum(share * chance)
    FROM walk JOIN moves ON target = state
    WHERE steps < 2000 AND NOT is_final AND origin <> 'written_off'
    GROUP BY ALL
)
SELECT state_id,
       (SELECT coalesce(sum(n), 0) FROM moves WHERE origin = state_id)::BIGINT AS transitions,
       (SELECT coalesce(sum(chance), 0) FROM walk WHERE state = state_id) AS write_off_probability
FROM dim_loan_state
