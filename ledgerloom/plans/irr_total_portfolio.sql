-- needs: asset_values, asset_cashflows, profit_consolidated_all
WITH v AS (SELECT first_day_of_month, sum(value) AS v FROM asset_values GROUP BY 1),
r AS (
  SELECT first_day_of_month, v FROM v
  UNION ALL
  SELECT g.m, v.v
  FROM v, (SELECT CAST(unnest(generate_series(DATE '2023-06-01', DATE '2023-10-01', INTERVAL 1 MONTH)) AS DATE) AS m) g
  WHERE v.first_day_of_month = DATE '2023-05-01'
),
f AS (SELECT first_day_of_month, sum(inflow) AS i, sum(outflow) AS o FROM asset_cashflows GROUP BY 1)
SELECT 'Total Portfolio' AS entity_name, r.first_day_of_month,
       CAST(r.v + coalesce(p.profit_accumulated, 0) AS DECIMAL(18,2)) AS value,
       CAST(coalesce(f.i, 0) AS DECIMAL(18,2)) AS inflow,
       CAST(coalesce(f.o, 0) AS DECIMAL(18,2)) AS outflow
FROM r
LEFT JOIN profit_consolidated_all p ON p.first_day_of_month = r.first_day_of_month
LEFT JOIN f ON f.first_day_of_month = r.first_day_of_month
