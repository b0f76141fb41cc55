WITH names AS (
    SELECT subcategory, min(product_id) AS first_product,
           regexp_replace(lower(subcategory), '[^a-z \t\n\r\f\v]', '', 'g') AS letters
    FROM products WHERE subcategory IS NOT NULL GROUP BY subcategory
), singular AS (
    SELECT *, regexp_replace(CASE WHEN letters LIKE '%ies' THEN left(letters, -3) || 'ys'
                                  WHEN letters LIKE '%s' AND letters NOT LIKE '%ss' THEN left(letters, -1)
                                  ELSE letters END, '[^a-z]', '', 'g') AS word
    FROM names
), coded AS (
    SELECT *, upper(left(left(word, 1) || translate(substr(word, 2), 'aeiou', ''), 4)) AS base_code FROM singular
)
SELECT subcategory, base_code,
       concat(base_code, nullif(row_number() OVER (PARTITION BY base_code ORDER BY first_product), 1)) AS code
FROM coded
