WITH paths AS (
    SELECT DISTINCT store_id, category, subcategory, product_name, "variant",
           [store_id, category, subcategory, product_name, "variant"] AS steps
    FROM products WHERE list_count([store_id, category, subcategory, product_name, "variant"]) = 5
), nodes AS (
    SELECT node, pow((1 + ('0x' || left(md5(array_to_string(node, '|')), 8))::BIGINT) / 4294967296,
                     [1.5, 4.5, 3.5][len(node) - 2]) AS weight
    FROM (SELECT DISTINCT unnest([steps[:3], steps[:4], steps]) AS node FROM paths)
), chances AS (
    SELECT node, weight / sum(weight) OVER (PARTITION BY node[:-2]) AS chance FROM nodes
)
SELECT paths.* EXCLUDE (steps), s.chance AS subcategory_prob, p.chance AS product_prob, v.chance AS variant_prob,
       s.chance * p.chance * v.chance AS path_prob
FROM paths JOIN chances s ON s.node = steps[:3] JOIN chances p ON p.node = steps[:4] JOIN chances v ON v.node = steps
