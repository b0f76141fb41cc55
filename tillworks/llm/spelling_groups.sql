-- Two words are near if deleting a letter from one gives the other, or deleting the same place makes them equal.
WITH RECURSIVE words AS MATERIALIZED (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents)
    WHERE length(run) >= 7 GROUP BY word HAVING n >= 2
), shortened AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT s.word, rest FROM shortened s JOIN words w ON w.word = rest
    UNION SELECT rest, s.word FROM shortened s JOIN words w ON w.word = rest
), formed AS MATERIALIZED (
    SELECT w.word, w.n, count(other) AS n_near,
           if(max(o.n) >= 10 * w.n, first(other ORDER BY o.n DESC, other), NULL) AS form,
           if(max(o.n) >= 10 * w.n, max(o.n), NULL) AS form_n
    FROM words w LEFT JOIN near USING (word) LEFT JOIN words o ON o.word = other GROUP BY w.word, w.n
), rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT f.word, root FROM formed f JOIN rooted r ON r.word = f.form
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
