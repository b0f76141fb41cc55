WITH levels AS (
    SELECT visit_id, cart_size, unnest(range(7)) AS factor,
           unnest([family_size::VARCHAR, ((income >= 50000)::INT + (income >= 100000)::INT)::VARCHAR,
                   monthname(visit_date), dayname(visit_date), store_location, holiday,
                   discount_flag::VARCHAR]) AS level
    FROM cart_visits
), effects AS (
    SELECT factor, level, avg(cart_size) / (SELECT nullif(avg(cart_size), 0) FROM cart_visits) - 1 AS effect
    FROM levels GROUP BY factor, level
), scored AS (
    SELECT visit_id, 8 * (1 + coalesce(sum(effect), 0)) AS raw_score
    FROM levels LEFT JOIN effects USING (factor, level) GROUP BY visit_id
)
SELECT *, greatest(1, trunc(round(raw_score, 6)))::INT AS score FROM scored
