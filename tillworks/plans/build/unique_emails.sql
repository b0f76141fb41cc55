WITH logins AS (
    SELECT customer_id,
           concat(replace(lower(replace(name, 'İ', 'i' || chr(775))), ' ', ''),
                  regexp_replace(phone_number, '[^0-9]', '', 'g')) AS box,
           CASE WHEN contains(email, '@') THEN lower(split_part(email, '@', -1)) ELSE 'post.example' END AS host
    FROM shoppers
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY box, host ORDER BY customer_id) - 1 AS suffix_no FROM logins
)
SELECT customer_id, concat(box, '_' || nullif(suffix_no, 0), '@', host) AS login_email, suffix_no FROM ranked
