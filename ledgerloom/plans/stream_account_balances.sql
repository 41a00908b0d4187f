-- needs: ledger_legs
SELECT account_id, CAST(coalesce(sum(signed), 0) AS DECIMAL(18,2)) AS balance, count(*) AS legs,
       max(transaction_date) AS last_date
FROM ledger_legs GROUP BY account_id
