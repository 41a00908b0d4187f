WITH memo AS (
  SELECT transaction_id, transaction_date,
         regexp_replace(trim(split_part(upper(transaction_description), ' -- ', 1), ' '), '^(CARD PAYMENT TO |DD )', '') AS words
  FROM transactions
)
SELECT nullif(trim(regexp_replace(words, '( ON [0-9]{2}| REF [0-9]{6}| [0-9]{6})$', ''), ' '), '') AS payee,
       count(*) AS purchases,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS total_amount,
       count(DISTINCT account_id) AS accounts,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM ledger_entries
JOIN memo USING (transaction_id)
JOIN entry_types USING (entry_type_id)
JOIN accounts USING (account_id)
JOIN account_types USING (account_type_id)
WHERE upper(entry_type_name) = 'DEBIT' AND upper(account_type_name) = 'EXPENSE'
GROUP BY 1
