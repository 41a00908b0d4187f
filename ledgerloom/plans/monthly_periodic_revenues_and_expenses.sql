-- needs: monthly_periodic_revenues, monthly_periodic_expenses
WITH r AS (
  SELECT date, CAST(sum(end_balance_amount_pounds) AS DECIMAL(18,2)) AS p, CAST(sum(end_balance_amount_euros) AS DECIMAL(18,2)) AS e
  FROM monthly_periodic_revenues GROUP BY date
),
x AS (
  SELECT date, CAST(sum(end_balance_amount_pounds) AS DECIMAL(18,2)) AS p, CAST(sum(end_balance_amount_euros) AS DECIMAL(18,2)) AS e
  FROM monthly_periodic_expenses GROUP BY date
)
SELECT r.date, r.p AS revenues_pounds, x.p AS expenses_pounds, r.e AS revenues_euros, x.e AS expenses_euros
FROM r LEFT JOIN x ON x.date = r.date
