WITH carried AS (
    SELECT store_id, category,
           (SELECT first(season ORDER BY entry_no) FROM master_catalogue m
            WHERE m.category = p.category AND season IS NOT NULL) AS own_season
    FROM (SELECT DISTINCT store_id, category FROM products WHERE store_id IS NOT NULL AND category IS NOT NULL) p
), weighted AS (
    SELECT store_id, calendar_day, category,
           (CASE WHEN own_season IS NULL THEN 1 WHEN season IN ('Winter', 'Summer') THEN 1.75 ELSE 1.5 END
            * if(list_contains(boosted_categories, category), 1.4, 1))::DOUBLE AS weight
    FROM carried JOIN {{year_days}} ON own_season IS NULL OR own_season = season
    WHERE NOT (category = 'Freezer Treats' AND season = 'Winter')
      AND NOT (category = 'Keepsakes' AND day_type <> 'holiday')
)
SELECT *, weight / sum(weight) OVER (PARTITION BY store_id, calendar_day) AS probability FROM weighted
