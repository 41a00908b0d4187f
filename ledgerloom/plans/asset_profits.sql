-- needs: asset_values, asset_cashflows
WITH last AS (SELECT entity_name, max(first_day_of_month) AS l FROM asset_values GROUP BY 1)
SELECT last.l AS first_day_of_month, last.entity_name,
       CAST(sum(c.outflow - c.inflow) AS DECIMAL(18,2)) AS profit
FROM last JOIN asset_cashflows c ON c.entity_name = last.entity_name
WHERE last.l < (SELECT max(first_day_of_month) FROM asset_values)
GROUP BY 1, 2
