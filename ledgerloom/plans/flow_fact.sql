-- needs: journal_flows, account_dimension, euro_exchange_rates
SELECT f.transaction_date, f.transaction_description,
       s.account_id AS from_account_id, d.account_id AS to_account_id,
       CASE WHEN d.account_currency = 'Euro' THEN f.amount ELSE DIVC(f.amount, r.ratio_to_gbp) END AS transaction_amount_euros,
       CASE WHEN d.account_currency = 'Euro' THEN MULC(f.amount, r.ratio_to_gbp) ELSE f.amount END AS transaction_amount_pounds,
       RUN_TS AS created_date, 'SYSTEM' AS created_by
FROM journal_flows f
JOIN account_dimension s ON s.account_name = f.from_account_name
JOIN account_dimension d ON d.account_name = f.to_account_name
LEFT JOIN euro_exchange_rates r ON r.date = f.transaction_date
