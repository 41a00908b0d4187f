-- needs: ledger_legs
WITH d AS (
  SELECT account_id, transaction_date AS date, CAST(coalesce(sum(signed), 0) AS DECIMAL(18,2)) AS day_movement
  FROM ledger_legs GROUP BY 1, 2
)
SELECT d.account_id, d.date, d.day_movement,
       CAST((SELECT sum(e.day_movement) FROM d e WHERE e.account_id = d.account_id AND e.date <= d.date) AS DECIMAL(18,2)) AS balance
FROM d
