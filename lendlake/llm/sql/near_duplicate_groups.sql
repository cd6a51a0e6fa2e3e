WITH RECURSIVE worded AS ($spaced_words),
shingled AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingled),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other, 2 * count(*) = a.n_shingles + b.n_shingles AS is_same
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id,
       (SELECT count(*) FROM shingled WHERE shingled.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = reach.doc_id AND is_same), doc_id) AS representative_id
FROM reach GROUP BY doc_id
