-- needs: monthly_movements, account_dimension, euro_exchange_rates
WITH names AS (SELECT DISTINCT account_name FROM accounts WHERE father_account_id IS NOT NULL),
months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE)) AS date
  FROM (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM transactions)
),
bal AS (
  SELECT n.account_name, mo.date,
         CAST(sum(coalesce(m.mv, 0)) OVER (PARTITION BY n.account_name ORDER BY mo.date) AS DECIMAL(18,2)) AS b
  FROM names n CROSS JOIN months mo
  LEFT JOIN monthly_movements m ON m.account_name = n.account_name AND m.date = mo.date
)
SELECT 'Accounting App' AS ledger_book_name, bal.date, d.account_id,
       CASE WHEN d.account_family = 'Stock Market' AND d.account_currency = 'Euro'
            THEN MULC(bal.b, r.ratio_to_gbp) ELSE bal.b END AS end_balance_amount_pounds,
       CASE WHEN d.account_family = 'Stock Market' AND d.account_currency = 'Euro'
            THEN bal.b ELSE DIVC(bal.b, r.ratio_to_gbp) END AS end_balance_amount_euros,
       RUN_TS AS created_date, 'SYSTEM' AS created_by
FROM bal
LEFT JOIN account_dimension d ON upper(d.account_name) = upper(bal.account_name)
LEFT JOIN euro_exchange_rates r ON r.date = bal.date
