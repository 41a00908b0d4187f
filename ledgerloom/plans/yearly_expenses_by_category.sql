-- needs: monthly_periodic_expenses
SELECT CAST(year(date) AS INTEGER) AS year, father_account_name,
       CAST(sum(end_balance_amount_pounds) AS DECIMAL(18,2)) AS pounds_total,
       CAST(sum(end_balance_amount_euros) AS DECIMAL(18,2)) AS euros_total,
       count(DISTINCT account_name) AS accounts
FROM monthly_periodic_expenses GROUP BY 1, 2
