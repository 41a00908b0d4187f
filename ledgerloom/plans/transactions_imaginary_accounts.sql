-- needs: flow_fact, account_dimension
SELECT f.transaction_date, last_day(f.transaction_date) AS transaction_month_end,
       s.account_name AS from_account_name, d.account_name AS to_account_name,
       f.transaction_amount_euros, f.transaction_amount_pounds
FROM flow_fact f
JOIN account_dimension s ON s.account_id = f.from_account_id
JOIN account_dimension d ON d.account_id = f.to_account_id
WHERE (d.account_name IN ('Envelope Holidays', 'Envelope Car', 'Envelope Gifts', 'Envelope Repairs',
                          'Envelope Health', 'Envelope Education')
       OR s.account_type_name = 'Revenue' OR d.account_type_name = 'Expense')
  AND s.account_name NOT IN ('Groceries', 'Card Clearing', 'Suspense')
