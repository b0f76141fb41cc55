SELECT day_kind, count(*) AS baskets, sum(lines)::BIGINT AS lines, avg(size) AS mean_size, median(size) AS median_size,
       max(size) AS max_size, avg(coalesce(worth, 0)) AS mean_value
FROM {{baskets_by_day_kind}} GROUP BY day_kind
