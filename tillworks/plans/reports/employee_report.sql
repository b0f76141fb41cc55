WITH labelled AS (
    SELECT unnest(['store_id', 'department', 'role', 'gender']) AS section,
           unnest([store_id, department, role, gender]) AS label, hourly_rate
    FROM employees
)
SELECT section, label, count(*) AS employees, count(*) / sum(count(*)) OVER (PARTITION BY section) AS share,
       avg(hourly_rate) FILTER (WHERE isfinite(hourly_rate)) AS mean_hourly_rate
FROM labelled WHERE label IS NOT NULL GROUP BY section, label
