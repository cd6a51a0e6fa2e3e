-- Rounds in whole numbers: cents for amounts, and hundredths of a percent for growth.
WITH months AS (
    SELECT strftime(cal_date, '%Y-%m') AS month_label, (sum(amount) * 100)::HUGEINT AS cents,
           lag(cents) OVER (ORDER BY month_label) AS earlier
    FROM fact_transactions JOIN dim_calendar USING (date_sk)
    GROUP BY 1
), figures AS (
    SELECT month_label, cents, sign(cents) * ((abs(cents) + 50) // 100) AS whole,
           sign(cents - earlier) * sign(earlier)
               * ((20000 * abs(cents - earlier) + abs(earlier)) // nullif(2 * abs(earlier), 0)) AS growth
    FROM months
)
SELECT month_label,
       format('{}{:t.},{:02d}', if(cents < 0, '-', ''), (abs(cents) // 100)::BIGINT, (abs(cents) % 100)::INT)
           AS amount_text,
       format('{}{:t.}', if(whole < 0, '-', ''), abs(whole)::BIGINT) AS whole_amount_text,
       format('{}{:t.},{:02d}', if(growth < 0, '-', ''), (abs(growth) // 100)::BIGINT, (abs(growth) % 100)::INT)
           AS growth_text
FROM figures
