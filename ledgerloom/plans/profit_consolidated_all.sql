-- needs: asset_profits, asset_values
WITH months AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS first_day_of_month
  FROM (SELECT min(first_day_of_month) AS lo, max(first_day_of_month) AS hi FROM asset_values)
),
matched AS (
  SELECT p.first_day_of_month, p.profit
  FROM asset_profits p JOIN asset_products ap ON ap.product_name = p.entity_name
  WHERE TRUE
)
SELECT m.first_day_of_month,
       CAST((SELECT coalesce(sum(x.profit), 0) FROM matched x WHERE x.first_day_of_month <= m.first_day_of_month)
            AS DECIMAL(18,2)) AS profit_accumulated
FROM months m
