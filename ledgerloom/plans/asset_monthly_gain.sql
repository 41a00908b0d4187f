-- needs: asset_values, asset_cashflows
WITH one AS (
  SELECT entity_name, first_day_of_month, max(value) AS v
  FROM asset_values GROUP BY 1, 2 HAVING count(*) = 1 AND count(value) = 1
)
SELECT c.entity_name, c.first_day_of_month, p.v AS opening_value, c.v AS closing_value,
       CAST(coalesce(f.inflow, 0) AS DECIMAL(18,2)) AS inflow, CAST(coalesce(f.outflow, 0) AS DECIMAL(18,2)) AS outflow,
       CAST(c.v - p.v - coalesce(f.inflow, 0) + coalesce(f.outflow, 0) AS DECIMAL(18,2)) AS gain,
       CASE WHEN p.v + coalesce(f.inflow, 0) > 0
            THEN CAST(c.v - p.v - coalesce(f.inflow, 0) + coalesce(f.outflow, 0) AS DOUBLE)
                 / CAST(p.v + coalesce(f.inflow, 0) AS DOUBLE) END AS simple_return
FROM one c
JOIN one p ON p.entity_name = c.entity_name AND p.first_day_of_month = CAST(c.first_day_of_month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN asset_cashflows f ON f.entity_name = c.entity_name AND f.first_day_of_month = c.first_day_of_month
