-- needs: account_walks, ledger_legs
WITH ends AS (
  SELECT account_id, father IS NULL AS ok FROM account_walks
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY len(ids) DESC) = 1
),
own AS (
  SELECT l.account_id, last_day(l.transaction_date) AS month_end, coalesce(sum(l.signed), 0) AS mv
  FROM ledger_legs l JOIN ends e ON e.account_id = l.account_id AND e.ok
  GROUP BY 1, 2
),
pairs AS (
  SELECT w.account_id AS descendant, w.cur AS ancestor
  FROM account_walks w JOIN ends e ON e.account_id = w.account_id AND e.ok
)
SELECT p.ancestor AS account_id, o.month_end,
       CAST(coalesce(sum(o.mv) FILTER (WHERE p.descendant = p.ancestor), 0) AS DECIMAL(18,2)) AS own_movement,
       CAST(sum(o.mv) AS DECIMAL(18,2)) AS rolled_movement
FROM pairs p JOIN own o ON o.account_id = p.descendant
GROUP BY 1, 2
