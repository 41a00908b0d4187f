WITH u AS (
  SELECT product_name, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
  FROM asset_valuations v
  WHERE NOT EXISTS (SELECT 1 FROM asset_products p WHERE p.product_name = v.product_name)
  GROUP BY product_name
)
SELECT u.product_name, u.rows, u.first_date, u.last_date,
       (SELECT CASE WHEN count(DISTINCT p.product_name) = 1 THEN min(p.product_name) END
        FROM asset_products p WHERE lower(trim(p.product_name)) = lower(trim(u.product_name))) AS close_match
FROM u
