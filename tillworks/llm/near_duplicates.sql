WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
           ) AS words
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts
), shingles AS (
    SELECT DISTINCT row_no,
           string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
               AS shingle
    FROM places
    QUALIFY place = 1 OR place + 4 <= n
), sizes AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
), shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM sizes
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
