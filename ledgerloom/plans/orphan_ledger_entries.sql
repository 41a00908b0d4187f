SELECT le.transaction_id, le.account_id, le.entry_type_id, le.amount,
       CASE WHEN NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = le.transaction_id) THEN 'no_transaction'
            WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = le.account_id) THEN 'no_account'
            WHEN NOT EXISTS (SELECT 1 FROM entry_types e WHERE e.entry_type_id = le.entry_type_id) THEN 'no_entry_type'
            WHEN NOT EXISTS (SELECT 1 FROM accounts a JOIN account_types aty ON aty.account_type_id = a.account_type_id
                             WHERE a.account_id = le.account_id) THEN 'no_account_type'
       END AS reason
FROM ledger_entries le
WHERE NOT EXISTS (
  SELECT 1 FROM transactions t, accounts a, entry_types e, account_types aty
  WHERE t.transaction_id = le.transaction_id AND a.account_id = le.account_id
    AND e.entry_type_id = le.entry_type_id AND aty.account_type_id = a.account_type_id)
