WITH goods AS (
    SELECT entry_no, category, subcategory, shelf_life_text, len(goods) AS listed,
           unnest(goods) AS good, generate_subscripts(goods, 1) AS good_no,
           CASE WHEN len(variants) > 0 THEN variants
                ELSE [{'name': 'N/A', 'multiplier': 1::DECIMAL(5, 2)}] END AS kinds
    FROM master_catalogue
), items AS (
    SELECT *, unnest(kinds) AS kind, generate_subscripts(kinds, 1) AS kind_no FROM goods
)
SELECT printf('PR_%s_%04d', store_id, row_number() OVER (PARTITION BY store_id ORDER BY entry_no, good_no, kind_no))
           AS product_id,
       store_id, i.category, subcategory, good.name AS product_name, kind.name AS "variant",
       round(good.cost * kind.multiplier, 2)::DECIMAL(18, 2) AS cost_price,
       CASE WHEN shelf_life_text = 'Indefinite' THEN 1000
            WHEN regexp_full_match(shelf_life_text, '[0-9]{1,6} \S+')
            THEN try_cast(split_part(shelf_life_text, ' ', 1) AS INT)
                 * CASE split_part(shelf_life_text, ' ', 2)
                       WHEN 'weeks' THEN 7 WHEN 'months' THEN 30 WHEN 'years' THEN 365 ELSE 1 END
       END AS shelf_life
FROM stores s
JOIN items i ON good_no <= listed - CASE store_size WHEN 'Large' THEN 1 WHEN 'Medium' THEN 3 ELSE 4 END
