SELECT product_name,
       sum(t.commission)::DECIMAL(24, 4) AS commission,
       sum(t.operating_cost)::DECIMAL(24, 4) AS operating_cost,
       sum(t.commission - t.operating_cost)::DECIMAL(24, 4) AS margin,
       rank() OVER (ORDER BY sum(t.commission - t.operating_cost) DESC)::INT AS margin_rank
FROM fact_transactions t JOIN dim_product USING (product_sk)
WHERE status = 'success'
GROUP BY product_name
