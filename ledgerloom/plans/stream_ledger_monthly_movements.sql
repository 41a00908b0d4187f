-- needs: ledger_legs
SELECT account_id, last_day(transaction_date) AS month_end, CAST(coalesce(sum(signed), 0) AS DECIMAL(18,2)) AS movement,
       count(*) AS legs
FROM ledger_legs GROUP BY 1, 2
