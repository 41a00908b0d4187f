-- needs: monthly_periodic_revenues_and_expenses
SELECT date,
       CAST(revenues_pounds - coalesce(expenses_pounds, 0) AS DECIMAL(18,2)) AS net_pounds,
       CAST(revenues_pounds - coalesce(expenses_pounds, 0) AS DOUBLE) / CAST(nullif(revenues_pounds, 0) AS DOUBLE) AS savings_rate
FROM monthly_periodic_revenues_and_expenses
