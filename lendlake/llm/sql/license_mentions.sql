WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM ($lower_case_texts)
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
mentions AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license'
                THEN 'gpl' END AS label
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN mentions USING (doc_id)
GROUP BY ALL
