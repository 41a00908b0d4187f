-- needs: monthly_periodic_asset_portfolio
WITH c AS (
  SELECT month_start, account_currency, CAST(sum(end_balance_amount_pounds) AS DECIMAL(18,2)) AS pounds_total
  FROM monthly_periodic_asset_portfolio WHERE account_family = 'Stock Market' GROUP BY 1, 2
),
m AS (SELECT month_start, sum(pounds_total) AS total FROM c GROUP BY 1)
SELECT c.month_start, c.account_currency, c.pounds_total,
       CAST(c.pounds_total AS DOUBLE) / CAST(nullif(m.total, 0) AS DOUBLE) AS share
FROM c JOIN m ON m.month_start = c.month_start
