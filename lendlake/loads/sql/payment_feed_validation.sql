WITH checks AS (
    SELECT message_id,
           unnest([
               CASE WHEN occurred_at IS NULL THEN 'missing_time' END,
               CASE WHEN occurred_at::DATE NOT IN (SELECT cal_date FROM dim_calendar) THEN 'outside_calendar' END,
               if(customer_id IN (SELECT customer_id FROM dim_customer), NULL, 'unknown_customer'),
               CASE WHEN product_sk IS NULL THEN 'unknown_product' END,
               if(channel_id IN (SELECT channel_id FROM dim_channel), NULL, 'unknown_channel'),
               CASE WHEN merchant_id NOT IN (SELECT merchant_id FROM dim_merchant) THEN 'unknown_merchant' END,
               CASE WHEN amount IS NULL THEN 'missing_amount' END,
               CASE WHEN amount < min_amount OR amount > max_amount THEN 'amount_out_of_range' END,
               if(status IN ('success', 'failed', 'reversed'), NULL, 'bad_status'),
               CASE WHEN length(failure_reason) > 100 THEN 'reason_too_long' END,
               CASE WHEN response_ms NOT BETWEEN -32768 AND 32767 THEN 'response_overflow' END
           ]) AS rule_name,
           txn_id
    FROM payment_feed LEFT JOIN dim_product USING (product_id)
)
SELECT DISTINCT * FROM checks WHERE rule_name IS NOT NULL
