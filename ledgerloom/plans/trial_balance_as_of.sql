-- needs: ledger_legs
SELECT l.account_id, a.account_name, aty.account_type_name,
       CAST(coalesce(sum(CASE WHEN upper(l.entry_type_name) = 'DEBIT' THEN l.amount END), 0) AS DECIMAL(18,2)) AS debit_total,
       CAST(coalesce(sum(CASE WHEN upper(l.entry_type_name) = 'CREDIT' THEN l.amount END), 0) AS DECIMAL(18,2)) AS credit_total,
       CAST(coalesce(sum(l.signed), 0) AS DECIMAL(18,2)) AS signed_balance
FROM ledger_legs l
JOIN accounts a ON a.account_id = l.account_id
LEFT JOIN account_types aty ON aty.account_type_id = a.account_type_id
WHERE l.transaction_date <= DATE '2024-06-30'
GROUP BY 1, 2, 3
