WITH moves AS (
    SELECT year(valid_from)::INT AS move_year, lag(segment) OVER history AS from_segment, segment AS to_segment,
           credit_score::BIGINT - lag(credit_score) OVER history AS score_change
    FROM dim_customer
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from, customer_sk)
    QUALIFY row_number() OVER history > 1
)
SELECT move_year, from_segment, to_segment,
       count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY move_year, from_segment) AS move_share,
       avg(score_change) AS avg_score_change
FROM moves
GROUP BY 1, 2, 3
