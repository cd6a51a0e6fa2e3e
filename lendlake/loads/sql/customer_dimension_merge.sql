WITH heads AS (
    SELECT * FROM dim_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, customer_sk DESC) = 1
), changes AS (
    SELECT NULL::BIGINT AS head_sk, customer_id, effective_on AS starts, f.segment,
           if(f.credit_score IS NULL, NULL, least(950, greatest(300, f.credit_score))) AS score, f.district
    FROM customer_feed f LEFT JOIN heads USING (customer_id)
    WHERE f.segment IS NOT NULL AND effective_on > coalesce(valid_from, '-infinity')
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_on ORDER BY change_id DESC) = 1
), openings AS (
    SELECT * REPLACE (first_value(district) OVER history AS district)
    FROM (FROM changes
          UNION ALL SELECT customer_sk, customer_id, valid_from, segment, credit_score, district FROM heads)
    WINDOW history AS (PARTITION BY customer_id ORDER BY starts)
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER history OR score IS DISTINCT FROM lag(score) OVER history
), versions AS (
    SELECT *, lead(starts) OVER (PARTITION BY customer_id ORDER BY starts) - 1 AS ends FROM openings
)
SELECT customer_sk, c.customer_id, valid_from, coalesce(ends, c.valid_to) AS valid_to,
       c.is_current AND ends IS NULL AS is_current, c.segment, credit_score, c.district
FROM dim_customer c LEFT JOIN versions ON head_sk = customer_sk
UNION ALL
SELECT (SELECT coalesce(max(customer_sk), 0) FROM dim_customer) + row_number() OVER (ORDER BY customer_id, starts),
       customer_id, starts, ends, ends IS NULL, segment, score, district
FROM versions
WHERE head_sk IS NULL
