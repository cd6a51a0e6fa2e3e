-- The installment is computed in doubles; the tiny addition keeps an exact half cent from being rounded down.
WITH terms AS (
    SELECT DISTINCT *, annual_rate / 12 AS r,
           CASE WHEN disbursed_on IS NOT NULL AND term_days > 0 AND principal > 0 AND annual_rate >= 0
                THEN greatest(1, term_days // 30) END AS n
    FROM loan_contracts
), keyed AS (
    SELECT *,
           (SELECT max(customer_sk) FROM dim_customer c
            WHERE c.customer_id = t.customer_id AND disbursed_on BETWEEN valid_from AND coalesce(valid_to, 'infinity'))
               AS customer_sk,
           (SELECT product_sk FROM dim_product d WHERE d.product_id = t.product_id) AS product_sk,
           coalesce((SELECT channel_sk FROM dim_channel d WHERE d.channel_id = t.channel_id),
                    (SELECT min(channel_sk) FROM dim_channel)) AS channel_sk
    FROM terms t
)
SELECT contract_no, printf('PREST%06d', contract_no) AS loan_id, customer_sk, product_sk, channel_sk,
       n AS installments_total,
       CASE WHEN n > 0 THEN disbursed_on + term_days END AS maturity_date,
       (floor(100 * principal * if(r = 0, 1 / n, r / (1 - pow(1 + r, -n))) + 0.50000001)::BIGINT * 0.01)::DECIMAL(18, 2)
           AS installment,
       n IS NOT NULL AND customer_sk IS NOT NULL AND product_sk IS NOT NULL
           AND disbursed_on IN (SELECT cal_date FROM dim_calendar) AS is_accepted
FROM keyed
