-- needs: asset_monthly_gain
WITH entity AS (
  SELECT DISTINCT 'company' AS scope, product_name, company_name AS name FROM asset_products
  UNION SELECT DISTINCT 'underlying', product_name, underlying_product_name FROM asset_products
  UNION SELECT DISTINCT 'asset', entity_name, entity_name FROM asset_monthly_gain
  UNION SELECT DISTINCT 'portfolio', entity_name, 'Total Portfolio' FROM asset_monthly_gain
), monthly AS (
  SELECT scope, name AS entity_name, first_day_of_month,
         CAST(sum(gain) AS DOUBLE) / CAST(sum(opening_value + inflow) AS DOUBLE) AS monthly_return
  FROM asset_monthly_gain g JOIN entity e ON e.product_name = g.entity_name
  WHERE name IS NOT NULL AND opening_value + inflow > 0 GROUP BY 1, 2, 3
), grown AS (
  SELECT *, product(1 + monthly_return) OVER (PARTITION BY scope, entity_name ORDER BY first_day_of_month) AS growth_index FROM monthly
)
SELECT *, growth_index / greatest(1, max(growth_index) OVER (PARTITION BY scope, entity_name ORDER BY first_day_of_month)) - 1 AS drawdown
FROM grown
