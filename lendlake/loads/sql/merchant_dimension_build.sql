WITH latest AS (
    SELECT * FROM dim_merchant WHERE sector <> 'N/A'
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY merchant_sk DESC) = 1
), members AS (
    SELECT row_number() OVER (ORDER BY merchant_sk) AS n, merchant_id AS source_id, merchant_name, sector, mdr
    FROM latest
    UNION ALL
    SELECT 0, NULL, 'No merchant', 'N/A', 0::DECIMAL(5, 4)
)
SELECT n + 1 AS merchant_sk, printf('COM%04d', n) AS merchant_id, * EXCLUDE (n) FROM members
