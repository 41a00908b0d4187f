WITH l AS (
  SELECT le.*, t.transaction_date, et.entry_type_name
  FROM ledger_entries le
  JOIN transactions t ON t.transaction_id = le.transaction_id
  LEFT JOIN entry_types et ON et.entry_type_id = le.entry_type_id
)
SELECT a.account_id, a.account_name,
       count(l.transaction_id) AS legs,
       count(DISTINCT l.transaction_id) AS transactions,
       min(l.transaction_date) AS first_date, max(l.transaction_date) AS last_date,
       CAST(coalesce(sum(CASE WHEN upper(l.entry_type_name) = 'DEBIT' THEN l.amount END), 0) AS DECIMAL(18,2)) AS debit_total,
       CAST(coalesce(sum(CASE WHEN upper(l.entry_type_name) = 'CREDIT' THEN l.amount END), 0) AS DECIMAL(18,2)) AS credit_total
FROM accounts a LEFT JOIN l ON l.account_id = a.account_id
GROUP BY a.account_id, a.account_name
