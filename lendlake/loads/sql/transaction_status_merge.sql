WITH verdicts AS (
    SELECT * FROM payment_feed WHERE status IN ('success', 'failed', 'reversed')
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY message_id DESC) = 1
), merged AS (
    SELECT txn_sk, t.txn_id, coalesce(v.status, t.status) AS status,
           CASE WHEN v.status IS NULL THEN t.failure_reason WHEN v.status <> 'success' THEN v.failure_reason END
               AS failure_reason,
           CASE WHEN v.status IS NULL THEN t.commission
                WHEN v.status = 'success' THEN round(t.amount::DECIMAL(24, 2) * coalesce(mdr, 0), 4)
                ELSE 0 END::DECIMAL(18, 4) AS commission,
           operating_cost, v.status IS NOT NULL AS was_updated
    FROM fact_transactions t
    LEFT JOIN verdicts v ON v.txn_id = t.txn_id AND v.status <> t.status
    LEFT JOIN dim_merchant USING (merchant_sk)
)
SELECT txn_sk, txn_id, status, failure_reason, commission,
       (commission - operating_cost)::DECIMAL(18, 4) AS margin, was_updated
FROM merged
