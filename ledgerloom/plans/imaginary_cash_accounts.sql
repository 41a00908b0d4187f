-- needs: gl_monthly_accumulating_snapshot, account_dimension
SELECT s.date, month(s.date)::BIGINT AS month_number, strftime(s.date, '%B') AS month_name, strftime(s.date, '%b') AS short_month_name, CAST(isoyear(s.date) AS VARCHAR) AS year, CAST(isoyear(s.date) AS VARCHAR) || strftime(s.date, '%m') AS yyyymm, d.account_name, d.account_type_name, d.is_physical, d.is_archived, d.father_account_name, d.father_account_type_name, d.father_account_is_physical, d.father_account_is_archived, s.end_balance_amount_pounds, s.end_balance_amount_euros
FROM gl_monthly_accumulating_snapshot s JOIN account_dimension d ON d.account_id = s.account_id
WHERE d.account_name IN ('Envelope Holidays', 'Envelope Car', 'Envelope Gifts', 'Envelope Repairs',
                         'Envelope Health', 'Envelope Education', 'Envelope Emergency', 'Envelope Home')
