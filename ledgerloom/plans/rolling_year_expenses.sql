-- needs: monthly_periodic_expenses
WITH k AS (SELECT DISTINCT father_account_name, date FROM monthly_periodic_expenses)
SELECT k.father_account_name, k.date,
       CAST((SELECT sum(e.end_balance_amount_pounds) FROM monthly_periodic_expenses e
             WHERE e.father_account_name IS NOT DISTINCT FROM k.father_account_name
               AND e.date > last_day(CAST(k.date - INTERVAL 12 MONTH AS DATE)) AND e.date <= k.date) AS DECIMAL(18,2)) AS trailing_12m_pounds,
       CAST((SELECT sum(e.end_balance_amount_euros) FROM monthly_periodic_expenses e
             WHERE e.father_account_name IS NOT DISTINCT FROM k.father_account_name
               AND e.date > last_day(CAST(k.date - INTERVAL 12 MONTH AS DATE)) AND e.date <= k.date) AS DECIMAL(18,2)) AS trailing_12m_euros
FROM k
