WITH texts AS (
    SELECT file_name, line_no,
           fields[list_position(names, 'customer_id')] AS customer_id,
           fields[list_position(names, 'name')] AS name,
           fields[list_position(names, 'age')] AS age,
           fields[list_position(names, 'gender')] AS gender,
           fields[list_position(names, 'phone_number')] AS phone_number,
           fields[list_position(names, 'email')] AS email,
           fields[list_position(names, 'address')] AS address,
           fields[list_position(names, 'recurring')] AS recurring,
           fields[list_position(names, 'membership')] AS membership
    FROM {{landed_records}} WHERE starts_with(file_name, 'customers/') AND complete
)
SELECT *, 'existing' AS origin FROM shoppers
UNION ALL
SELECT customer_id, name, try_cast(age AS INT), gender, phone_number, email, address, recurring,
       try_cast(membership AS INT), 'inserted'
FROM texts
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
  AND (age IS NULL OR regexp_full_match(age, '-?[0-9]+') AND try_cast(age AS INT) IS NOT NULL)
  AND (membership IS NULL OR regexp_full_match(membership, '-?[0-9]+') AND try_cast(membership AS INT) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) = 1
