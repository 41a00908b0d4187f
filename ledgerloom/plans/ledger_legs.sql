SELECT le.transaction_id, t.transaction_date, le.account_id, a.account_name, aty.account_type_name,
       et.entry_type_name, le.amount,
       CASE WHEN upper(et.entry_type_name) = 'CREDIT' AND coalesce(upper(aty.account_type_name) <> 'REVENUE', TRUE)
            THEN -le.amount ELSE le.amount END AS signed
FROM ledger_entries le
JOIN transactions t ON le.transaction_id = t.transaction_id
JOIN accounts a ON le.account_id = a.account_id
JOIN entry_types et ON le.entry_type_id = et.entry_type_id
LEFT JOIN account_types aty ON a.account_type_id = aty.account_type_id
