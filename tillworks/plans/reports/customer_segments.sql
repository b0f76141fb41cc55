WITH scores AS (
    SELECT customer_id,
           (1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
    FROM {{customer_purchase_patterns}} WHERE last_visit IS NOT NULL
), segments AS (
    SELECT customer_id, recency_score, frequency_score, spend_score,
           coalesce((100 * recency_score + 10 * frequency_score + spend_score)::VARCHAR, 'inactive') AS segment
    FROM shoppers LEFT JOIN scores USING (customer_id)
)
SELECT *, count(*) OVER (PARTITION BY segment) AS segment_size FROM segments
