WITH messages AS (
    SELECT * FROM payment_feed ANTI JOIN fact_transactions USING (txn_id)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY message_id DESC) = 1
), keyed AS (
    SELECT txn_id, date_sk, product_sk, amount, status, occurred_at, failure_reason AS reason,
           (SELECT max(customer_sk) FROM dim_customer c
            WHERE c.customer_id = m.customer_id AND cal_date BETWEEN valid_from AND coalesce(valid_to, 'infinity'))
               AS customer_sk,
           coalesce((SELECT max(merchant_sk) FROM dim_merchant d
                     WHERE d.merchant_id = m.merchant_id AND product_type <> 'transfer'),
                    (SELECT min(merchant_sk) FROM dim_merchant)) AS merchant_sk,
           coalesce((SELECT channel_sk FROM dim_channel d WHERE d.channel_id = m.channel_id),
                    (SELECT min(channel_sk) FROM dim_channel)) AS channel_sk
    FROM messages m JOIN dim_calendar ON cal_date = occurred_at::DATE JOIN dim_product USING (product_id)
    WHERE amount IS NOT NULL AND status IS NOT NULL
), priced AS (
    SELECT keyed.*, if(status = 'success', round(amount::DECIMAL(24, 2) * coalesce(mdr, 0), 4), 0) AS earned
    FROM keyed JOIN dim_merchant USING (merchant_sk)
)
SELECT txn_id, date_sk, customer_sk, product_sk, merchant_sk, channel_sk, amount, status,
       strftime(occurred_at, '%H:%M:%S') AS txn_time,
       if(status = 'success', NULL, reason) AS failure_reason,
       earned::DECIMAL(10, 4) AS commission,
       coalesce(unit_cost, 0)::DECIMAL(10, 4) AS operating_cost,
       (commission - operating_cost)::DECIMAL(11, 4) AS margin
FROM priced JOIN dim_channel USING (channel_sk)
WHERE customer_sk IS NOT NULL AND abs(earned) < 1000000
