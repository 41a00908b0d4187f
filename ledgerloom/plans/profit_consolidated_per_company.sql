-- needs: asset_profits, asset_values
WITH spans AS (
  SELECT ap.company_name AS k, min(v.first_day_of_month) AS lo, max(v.first_day_of_month) AS hi
  FROM asset_values v JOIN asset_products ap ON ap.product_name = v.entity_name
  WHERE ap.company_name IS NOT NULL GROUP BY 1
),
spine AS (SELECT k, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS first_day_of_month FROM spans),
matched AS (
  SELECT ap.company_name AS k, p.first_day_of_month, p.profit
  FROM asset_profits p JOIN asset_products ap ON ap.product_name = p.entity_name
)
SELECT s.first_day_of_month, s.k AS company_name,
       CAST((SELECT coalesce(sum(x.profit), 0) FROM matched x
             WHERE x.k = s.k AND x.first_day_of_month <= s.first_day_of_month) AS DECIMAL(18,2)) AS profit_accumulated
FROM spine s
