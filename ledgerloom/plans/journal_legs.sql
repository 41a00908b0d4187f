SELECT le.transaction_id, t.transaction_date, t.transaction_description, le.account_id, a.account_name,
       a.father_account_id, aty.account_type_name, et.entry_type_name, le.amount
FROM ledger_entries le
JOIN transactions t ON le.transaction_id = t.transaction_id
JOIN accounts a ON le.account_id = a.account_id
JOIN entry_types et ON le.entry_type_id = et.entry_type_id
JOIN account_types aty ON a.account_type_id = aty.account_type_id
