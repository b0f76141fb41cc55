WITH cells AS (
    SELECT visit_id, unnest(['income', 'family_size', 'discount_flag', 'cart_size']) AS name,
           unnest([income, family_size, discount_flag, cart_size]) AS v
    FROM cart_visits
)
SELECT a.name AS column_a, b.name AS column_b, regr_count(a.v, b.v)::BIGINT AS pairs,
       if(isfinite(corr(a.v, b.v)), corr(a.v, b.v), NULL) AS correlation
FROM cells a JOIN cells b USING (visit_id) GROUP BY 1, 2
