WITH bands(youngest, oldest, of_shoppers, of_employees) AS (
    VALUES (18, 22, 0.22, 0.25), (23, 30, 0.20, 0.30), (31, 40, 0.14, 0.20),
           (41, 50, 0.16, 0.10), (51, 60, 0.12, 0.10), (61, 70, 0.14, 0.05)
), planned AS (
    SELECT unnest(['shoppers', 'employees']) AS population, range::INT AS age,
           unnest([of_shoppers, of_employees]) / (oldest - youngest + 1) AS part
    FROM bands JOIN range(18, 71) ON range BETWEEN youngest AND oldest
), persons AS (
    SELECT 'shoppers' AS population, age, 1 AS person FROM shoppers UNION ALL SELECT 'employees', age, 1 FROM employees
)
SELECT population, age, part / sum(part) OVER (PARTITION BY population) AS planned_share, count(person) AS people,
       count(person) / nullif(sum(count(person)) OVER (PARTITION BY population), 0) AS actual_share
FROM planned LEFT JOIN persons USING (population, age) GROUP BY population, age, part
