SELECT sector,
       count(DISTINCT merchant_id) AS merchants,
       sum(t.amount)::DECIMAL(24, 2) AS amount,
       sum(t.commission)::DECIMAL(24, 4) AS commission,
       sum(t.commission) / nullif(sum(t.amount), 0) AS effective_mdr,
       sum(t.amount::DECIMAL(24, 2) * mdr) / nullif(sum(t.amount) FILTER (mdr IS NOT NULL), 0) AS listed_mdr
FROM fact_transactions t JOIN dim_merchant USING (merchant_sk)
WHERE status = 'success'
GROUP BY sector
