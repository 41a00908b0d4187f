SELECT product_name, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS rows,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT value) > 1 AS is_conflict
FROM asset_valuations GROUP BY 1, 2 HAVING count(*) > 1
