-- needs: asset_values, asset_cashflows
WITH r AS (
  SELECT entity_name, first_day_of_month, value FROM asset_values
  WHERE first_day_of_month NOT BETWEEN DATE '2023-06-01' AND DATE '2023-10-01'
  UNION ALL
  SELECT v.entity_name, g.m, v.value
  FROM asset_values v,
       (SELECT CAST(unnest(generate_series(DATE '2023-06-01', DATE '2023-10-01', INTERVAL 1 MONTH)) AS DATE) AS m) g
  WHERE v.first_day_of_month = DATE '2023-05-01'
)
SELECT r.first_day_of_month, r.entity_name, r.value,
       CAST(coalesce(c.inflow, 0) AS DECIMAL(18,2)) AS inflow,
       CAST(coalesce(c.outflow, 0) AS DECIMAL(18,2)) AS outflow
FROM r LEFT JOIN asset_cashflows c ON c.entity_name = r.entity_name AND c.first_day_of_month = r.first_day_of_month
