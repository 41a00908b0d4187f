-- needs: journal_legs
SELECT last_day(transaction_date) AS date, account_name,
       CAST(sum(CASE WHEN upper(entry_type_name) = 'CREDIT' AND upper(account_type_name) <> 'REVENUE'
                     THEN -amount ELSE amount END) AS DECIMAL(18,2)) AS mv
FROM journal_legs
WHERE father_account_id IS NOT NULL
GROUP BY 1, 2
